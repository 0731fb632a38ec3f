"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % num_lanes``. All lanes advance in lockstep and share one stream of 32-bit
words. A checkpoint stores the lane states and the stream offset, so each segment can be decoded independently.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

STEPS_PER_SEGMENT = 256
SEGMENTS_PER_BLOCK = 4

_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION = 20


class CorruptBlockError(ValueError):
    """Raised when a segment does not decode to the tokens that were written."""


class Checkpoint(NamedTuple):
    """A segment's stream offset, its initial lane states, and the CRC-32 of its token ids as 32-bit integers."""

    position: int
    states: bytes
    crc32: int


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every id with a nonzero count gets at least 1."""
    seen = counts > 0
    total = 1 << max(_MIN_PRECISION, int(seen.sum()).bit_length() + 2)
    frequencies = (counts / max(counts.sum(), 1) * (total - seen.sum())).astype(
        np.int64
    ) + seen
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class Codec:
    """Encodes and decodes blocks of token ids using a single frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._precision = int(frequencies.sum()).bit_length() - 1
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.uint32), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a non-empty block of token ids and return the stream and its checkpoints."""
        num_lanes = -(-len(ids) // (STEPS_PER_SEGMENT * SEGMENTS_PER_BLOCK))
        steps = np.pad(
            ids, (0, -len(ids) % num_lanes), constant_values=self._frequency.argmax()
        ).reshape(-1, num_lanes)
        states = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        output_words, snapshots, words_written = [], [], 0
        for step in reversed(range(len(steps))):
            symbols = steps[step].astype(np.intp)
            frequency = self._frequency[symbols]
            renorm_lanes = np.flatnonzero(states >> 63 - self._precision >= frequency)
            output_words.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= 32
            words_written += len(renorm_lanes)
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << self._precision) + remainder + self._first_slot[symbols]
            )
            if step % STEPS_PER_SEGMENT == 0:
                segment = ids[step * num_lanes : (step + STEPS_PER_SEGMENT) * num_lanes]
                snapshots.append(
                    (
                        words_written,
                        states.astype("<u8").tobytes(),
                        zlib.crc32(segment.astype("<u4")),
                    )
                )
        checkpoints = [
            Checkpoint(words_written - words_after, *rest)
            for words_after, *rest in reversed(snapshots)
        ]
        return np.concatenate(output_words[::-1]).tobytes(), checkpoints

    def decode(
        self,
        stream: bytes,
        checkpoints: Sequence[Checkpoint],
        block_size: int,
        token_range: range,
    ) -> np.ndarray:
        """Return a non-empty range of a block's ``block_size`` token ids, decoding only the overlapping segments."""
        words = np.frombuffer(stream, "<u4")
        segment_size = len(checkpoints[0].states) // 8 * STEPS_PER_SEGMENT
        indices = range(
            token_range.start // segment_size,
            (token_range.stop - 1) // segment_size + 1,
        )
        segments = [
            self._segment(
                words, checkpoints[i], min(segment_size, block_size - i * segment_size)
            )
            for i in indices
        ]
        return np.concatenate(segments)[token_range.start % segment_size :][
            : len(token_range)
        ]

    def _segment(
        self, words: np.ndarray, checkpoint: Checkpoint, num_tokens: int
    ) -> np.ndarray:
        states = np.frombuffer(checkpoint.states, "<u8")
        position = checkpoint.position
        steps = np.empty((-(-num_tokens // len(states)), len(states)), "<u4")
        for step in steps:
            slots = states & (1 << self._precision) - 1
            step[:] = self._id_of_slot[slots.view(np.int64)]
            symbols = step.astype(np.intp)
            states = (
                self._frequency[symbols] * (states >> self._precision)
                + slots
                - self._first_slot[symbols]
            )
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError("the stream of a block ends too early")
            states[renorm_lanes] = (
                states[renorm_lanes] << 32
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        ids = steps.ravel()[:num_tokens]
        if zlib.crc32(ids) != checkpoint.crc32:
            raise CorruptBlockError("the checksum of a segment does not match")
        return ids
