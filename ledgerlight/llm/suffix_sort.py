"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only the suffixes at positions sampled by the cover are ranked up front. Any two suffixes reach sampled positions
after a common shift of less than ``PERIOD`` bytes, so one rank comparison breaks a tie however long their common
prefix is. The suffix array is yielded one bucket at a time and is never fully materialised.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlight.llm.arrays import eight_byte_windows

_PERIOD_BITS = 5
PERIOD = 1 << _PERIOD_BITS
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)
BUCKET_SUFFIXES = 1 << 15

_TWO_PERIODS_OF_COVER = np.add.outer([0, PERIOD], DIFFERENCE_COVER).ravel()
_COVER_INDEX = np.searchsorted(_TWO_PERIODS_OF_COVER, np.arange(2 * PERIOD))
_IS_COVERED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)), _TWO_PERIODS_OF_COVER
)
_COMMON_SHIFT = (_IS_COVERED_AFTER[:, None] & _IS_COVERED_AFTER[None, :]).argmax(axis=2)
# For each pair of residues, the cover index of the first after applying their common shift.
_SHIFTED_COVER_INDEX = _COVER_INDEX[np.arange(PERIOD)[:, None] + _COMMON_SHIFT].ravel()
# Stable sorts are faster for short keys, and for the nearly sorted keys produced when the mean group size is below this.
_SMALL_GROUPS = 32


class _PartialOrder:
    """Items sorted up to unresolved ties. ``first`` marks the start of each group of equal items.

    ``tied`` holds the indices of the unresolved items, ``rivals`` their values, and ``groups`` their group IDs.
    """

    def __init__(self, items: np.ndarray, is_group_start: np.ndarray):
        self.items, self.first = items, is_group_start
        self._narrow(np.arange(len(items)), items, np.append(is_group_start, True))

    def refine(self, keys: np.ndarray) -> None:
        """Sort the tied items by ``keys``, which must increase from one group to the next."""
        order = np.argsort(
            keys,
            stable=keys.itemsize <= 2
            or int(self.groups[-1]) * _SMALL_GROUPS > len(keys),
        )
        keys = keys[order]
        sorted_items = self.rivals[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        self.items[self.tied], self.first[self.tied] = sorted_items, is_boundary[:-1]
        self._narrow(self.tied, sorted_items, is_boundary)

    def _narrow(
        self, indices: np.ndarray, items: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self.tied, self.rivals, start_flags = (
            indices[tied_idx],
            items[tied_idx],
            is_boundary[tied_idx].astype(np.int64),
        )
        start_flags[:1] = 0
        self.groups = start_flags.cumsum()


class SuffixSorter:
    """Sorts and compares the suffixes of a text given as a byte array."""

    def __init__(self, text: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES):
        num_periods = len(text) // PERIOD + 2
        self._text = np.zeros((num_periods + 2) * PERIOD, np.uint8)
        self._text[: len(text)] = text
        self._windows = eight_byte_windows(self._text)
        self._bucket_suffixes = bucket_suffixes
        self._ranks = self._rank_sample(
            np.add.outer(np.arange(num_periods) * PERIOD, DIFFERENCE_COVER)
            .astype(np.int32)
            .ravel()
        )

    def sorted_buckets(
        self, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffixes at ``starts`` in sorted order, one bucket at a time.

        Each bucket is paired with the indices of the suffixes that share their first ``length`` bytes with the
        preceding suffix. ``length`` must be at least 8.
        """
        for bucket in self._buckets(starts):
            order = self._sort_by_prefix(bucket)
            matched_bytes = PERIOD if length >= PERIOD else 0
            match_idx = (
                np.flatnonzero(~order.first)
                if matched_bytes
                else np.arange(1, len(bucket))
            )
            while len(order.tied):
                self._split_at_pivots(order)
            for depth in range(matched_bytes, length, 8):
                windows = self._windows[min(depth, length - 8) :]
                match_idx = match_idx[
                    windows[order.items[match_idx]]
                    == windows[order.items[match_idx - 1]]
                ]
            yield order.items, match_idx

    def _buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        prefixes = self._text.take(starts).astype(np.uint16) << 8 | self._text[1:].take(
            starts
        )
        counts = np.bincount(prefixes)
        offsets = np.cumsum(counts) - counts
        _, first_prefixes, bucket_ids = np.unique(
            offsets // self._bucket_suffixes, return_index=True, return_inverse=True
        )
        order = np.argsort(bucket_ids.astype(np.uint16).take(prefixes), kind="stable")
        return (
            starts.take(idx).astype(np.int64)
            for idx in np.split(order, offsets[first_prefixes[1:]])
            if len(idx)
        )

    def _sort_by_prefix(self, bucket: np.ndarray) -> _PartialOrder:
        """Sort by the first ``PERIOD`` bytes. Each pass packs the group ID and as many bytes as fit into a 64-bit key."""
        order = _PartialOrder(bucket, np.arange(len(bucket)) == 0)
        depth = 0
        while len(order.tied) and depth < PERIOD:
            group_ids = order.groups.view(np.uint64)
            width = min(PERIOD - depth, (64 - int(group_ids[-1]).bit_length()) // 8)
            next_bytes = self._windows[depth:][order.rivals].byteswap(inplace=True)
            order.refine(group_ids << 8 * width | next_bytes >> 64 - 8 * width)
            depth += width
        return order

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because shifting a sampled position by a multiple of ``PERIOD`` gives another sampled position.
        """
        size = len(sample)
        prefix_orders = map(self._sort_by_prefix, self._buckets(sample))
        parts = [
            (_sample_index(part.items).astype(np.int32), part.first)
            for part in prefix_orders
        ]
        order = _PartialOrder(*map(np.concatenate, zip(*parts)))
        ranks = np.empty(size, np.int32)
        changed_idx = np.arange(size, dtype=np.int32)
        step = len(DIFFERENCE_COVER)
        while True:
            ranks[order.items[changed_idx]] = np.maximum.accumulate(
                changed_idx * order.first[changed_idx]
            )
            if not len(changed_idx := order.tied):
                return ranks
            tied_items = order.rivals.astype(np.int64)
            next_ranks = np.where(
                tied_items + step < size,
                ranks.take(tied_items + step, mode="clip"),
                -1 - tied_items,
            )
            order.refine(ranks[tied_items].astype(np.int64) * 2 * size + next_ranks)
            step *= 2

    def _split_at_pivots(self, order: _PartialOrder) -> None:
        """Run one quicksort partition step on all tied groups at once, comparing suffixes by sample rank."""
        suffixes, group_ids = order.rivals, order.groups
        group_sizes = np.bincount(group_ids)
        pivots = suffixes.take(np.cumsum(group_sizes) - 1 - (group_sizes >> 1)).take(
            group_ids
        )
        comparison = np.sign(
            self._rank_against(suffixes, pivots) - self._rank_against(pivots, suffixes)
        )
        order.refine(
            (3 * group_ids + comparison + 1).astype(
                np.min_scalar_type(3 * len(group_sizes))
            )
        )

    def _rank_against(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return each suffix's rank after the shift that moves it and its counterpart in ``others`` into the cover."""
        cover_idx = _SHIFTED_COVER_INDEX.take(
            (suffixes & PERIOD - 1) << _PERIOD_BITS | others & PERIOD - 1
        )
        return self._ranks.take(
            (suffixes >> _PERIOD_BITS) * len(DIFFERENCE_COVER) + cover_idx
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (positions >> _PERIOD_BITS) * len(DIFFERENCE_COVER) + _COVER_INDEX.take(
        positions & PERIOD - 1
    )
