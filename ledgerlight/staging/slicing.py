"""Slice a feed by state: take the first rows of each selected state, up to an equal share of a record limit."""

import logging
from dataclasses import dataclass
from math import ulp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.ranking import number_rows
from ledgerlight.schema import ARRIVAL_COLUMNS
from ledgerlight.staging.records import with_arrival_columns

log = logging.getLogger(__name__)

# Accuracy of percentile_approx. The relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
# If the quota exceeds this fraction of a state's rows, a full sort is cheaper than pruning first.
_MAX_PREFIX_FRACTION = 0.1


@dataclass(frozen=True)
class StateSlice:
    """State filter and record limit for a load. ``None`` means all states or no limit, respectively.

    Slicing applies to raw rows, so unusable rows and duplicate ids count toward their state's quota.
    """

    states: tuple[str, ...] | None = None
    max_records: int | None = None

    def __post_init__(self):
        if isinstance(self.states, str) or (
            self.states is not None and not self.states
        ):
            raise ValueError(
                "states must be a non-empty list of state codes, or None for all states"
            )

    @property
    def wanted(self) -> list[str] | None:
        """The selected state codes, uppercased, deduplicated and sorted."""
        return (
            None
            if self.states is None
            else sorted({state.upper() for state in self.states})
        )

    @property
    def state_count(self) -> int:
        """The number of states that share the record limit, or 1 if there is no state filter."""
        return len(self.wanted) if self.wanted else 1

    @property
    def quota(self) -> int | None:
        """The row limit per state, at least 1. Unused quota is not redistributed."""
        return (
            None
            if self.max_records is None
            else max(1, self.max_records // self.state_count)
        )

    def has_state(self, state: Column | str = "recipient_state") -> Column:
        """Return a predicate that matches the slice's states, ignoring the quota."""
        return F.upper(state).isin(self.wanted) if self.wanted else F.lit(True)


FULL_FEED = StateSlice()
# The slice used by the built-in queries. Jobs apply it only when explicitly requested.
PILOT_SLICE = StateSlice(("TX", "NY"), 250_000)


def take_slice(feed: DataFrame, state_slice: StateSlice) -> DataFrame:
    """Filter the feed to the rows in the slice."""
    return with_arrival_columns(feed).filter(slice_condition(feed, state_slice))


def slice_condition(feed: DataFrame, state_slice: StateSlice) -> Column:
    """Build a predicate on the state and arrival columns that matches exactly the feed rows in the slice.

    Only those columns are sorted, and only for the earliest rows of states that exceed their quota. Each such
    state's cutoff is then embedded in the predicate, so the wide rows are never shuffled. If every quota is full,
    predicate pushdown also lets a Parquet scan skip everything after the last cutoff.
    """
    state_col = _slice_state(feed, state_slice.wanted)
    condition = state_col.isNotNull()
    if state_slice.quota is None:
        return condition
    arrivals_df = (
        with_arrival_columns(feed)
        .filter(condition)
        .select(state_col.alias("state"), *ARRIVAL_COLUMNS)
    )
    over_quota = {
        state: count
        for state, count in _count_rows_by_state(arrivals_df).items()
        if count > state_slice.quota
    }
    if not over_quota:
        return condition
    for state, count in sorted(over_quota.items()):
        log.warning(
            "The slice keeps only the first %d of the %d rows of %s",
            state_slice.quota,
            count,
            state,
        )
    candidates_df = _prune_to_prefix(
        arrivals_df.filter(F.col("state").isin(*over_quota)),
        over_quota,
        state_slice.quota,
    )
    ranked_df = number_rows(candidates_df, ARRIVAL_COLUMNS, ["state"])
    cutoffs = (
        ranked_df.filter(F.col("position") == state_slice.quota)
        .select("state", *ARRIVAL_COLUMNS)
        .collect()
    )
    for cutoff in cutoffs:
        condition &= (state_col != cutoff["state"]) | _arrived_at_or_before(cutoff[1:])
    if len(cutoffs) == state_slice.state_count:
        condition &= _arrived_at_or_before(max(cutoff[1:] for cutoff in cutoffs))
    return condition


def _count_rows_by_state(df: DataFrame) -> dict[str, int]:
    """Count the rows per selected state. The slice's state list bounds the size of the collected result."""
    return dict(df.groupBy("state").count().collect())


def _prune_to_prefix(
    df: DataFrame, state_counts: dict[str, int], quota: int
) -> DataFrame:
    """Prune each large state, without sorting, to a prefix that contains its first ``quota`` rows.

    The upper bound is an approximate quantile of the first non-constant arrival column. It allows for the sketch's
    maximum rank error, so no row within the quota is ever dropped.
    """
    quota_fractions = {
        state: quota / count
        for state, count in state_counts.items()
        if quota / count <= _MAX_PREFIX_FRACTION
    }
    if not quota_fractions:
        return df
    is_large = F.col("state").isin(*quota_fractions)
    ranges = (
        df.filter(is_large)
        .agg(*(F.array(F.min(name), F.max(name)) for name in ARRIVAL_COLUMNS))
        .first()
    )
    order_col, max_value = next(
        (name, high)
        for name, (low, high) in zip(ARRIVAL_COLUMNS, ranges)
        if low != high
    )
    quantile = F.percentile_approx(
        order_col,
        max(quota_fractions.values()) + 2 / _SKETCH_ACCURACY,
        _SKETCH_ACCURACY,
    ).alias("reach")
    upper_bound = (
        df.filter(is_large)
        .groupBy("state")
        .agg(quantile)
        .agg(F.max("reach"))
        .first()[0]
    )
    # The sketch uses floating point, so add one ULP to cover rounding of values above 2^53.
    return df.filter(
        ~is_large
        | (F.col(order_col) <= min(max_value, upper_bound + int(ulp(upper_bound))))
    )


def _arrived_at_or_before(cutoff: tuple[int, ...]) -> Column:
    """Match rows up to and including ``cutoff``, column by column because struct comparisons cannot be pushed down."""
    condition = F.lit(True)
    for name, value in reversed(list(zip(ARRIVAL_COLUMNS, cutoff))):
        condition = (F.col(name) < value) | ((F.col(name) == value) & condition)
    return condition


def slice_positions(feed: DataFrame, slices: dict[str, StateSlice]) -> DataFrame:
    """Return the rows in each named slice, with ``run``, ``state`` and ``position``. All slices share one sort."""
    if not all(state_slice.wanted for state_slice in slices.values()):
        raise ValueError("every slice must name its states")
    states = sorted(
        {state for state_slice in slices.values() for state in state_slice.wanted}
    )
    matching_df = (
        with_arrival_columns(feed)
        .withColumn("state", _slice_state(feed, states))
        .filter(F.col("state").isNotNull())
    )
    quotas = [state_slice.quota for state_slice in slices.values()]
    if None not in quotas:
        matching_df = _prune_to_prefix(
            matching_df, _count_rows_by_state(matching_df), max(quotas)
        )

    def is_in_slice(state_slice: StateSlice) -> Column:
        max_position = (
            F.col("group_size")
            if state_slice.quota is None
            else F.lit(state_slice.quota)
        )
        return F.col("state").isin(state_slice.wanted) & (
            F.col("position") <= max_position
        )

    slice_names = F.array_compact(
        F.array(
            *(
                F.when(is_in_slice(state_slice), name)
                for name, state_slice in slices.items()
            )
        )
    )
    return number_rows(matching_df, ARRIVAL_COLUMNS, ["state"]).withColumn(
        "run", F.explode(slice_names)
    )


def _slice_state(feed: DataFrame, states: list[str] | None) -> Column:
    """Return the state whose quota a row counts toward: uppercased but not trimmed, or null if not selected."""
    if states is None:
        return F.lit("all")
    state_col = (
        F.upper("recipient_state")
        if "recipient_state" in feed.columns
        else F.lit(None).cast("string")
    )
    return F.when(state_col.isin(states), state_col)
