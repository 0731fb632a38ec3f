"""The first step of a run: load or revise staging, and account for every input row in the ``run_log``."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.incremental.revisions import (
    filter_applicable_revisions,
    merge_revisions,
)
from ledgerlight.plans.history import RunJournal, RowCounts, get_loaded_states
from ledgerlight.plans.quarantine import stage_with_quarantine
from ledgerlight.session import run_concurrently
from ledgerlight.staging.load import replace_staging
from ledgerlight.staging.records import usable_id, with_arrival_columns
from ledgerlight.staging.slicing import FULL_FEED, StateSlice, slice_condition

log = logging.getLogger(__name__)


class _FilterCounts(NamedTuple):
    """Number of input rows remaining after each filter."""

    read: int
    in_states: int
    in_quota: int
    usable: int


def load_slice(
    journal: RunJournal,
    source: DataFrame,
    state_slice: StateSlice = FULL_FEED,
    quarantine: bool = False,
    rows_read: int | None = None,
) -> RowCounts:
    """Overwrite staging with the full source or a slice of it.

    If the reader has already filtered out other states, pass its unfiltered record count as ``rows_read``.
    """
    warehouse = journal.warehouse
    in_slice = slice_condition(source, state_slice)
    load = stage_with_quarantine if quarantine else replace_staging
    write = partial(load, warehouse, with_arrival_columns(source).filter(in_slice))
    _, filter_counts = run_concurrently(
        warehouse.spark, [write, partial(_count_rows, source, state_slice, in_slice)]
    )
    if rows_read is not None:
        filter_counts = filter_counts._replace(read=rows_read)
    return _record_row_counts(
        journal,
        "load",
        state_slice,
        filter_counts,
        stored=warehouse.staging.read().count(),
    )


def apply_slice_revisions(journal: RunJournal, revisions: DataFrame) -> DataFrame:
    """Merge revisions for the states in the last load, ignoring its row budget, and return the applicable ones.

    A revision counts as stored if it is in staging after the merge, so a rerun logs the same counts.
    """
    warehouse = journal.warehouse
    state_slice = StateSlice(get_loaded_states(warehouse))
    in_slice = slice_condition(revisions, state_slice)
    merge = partial(merge_revisions, warehouse, revisions.filter(in_slice))
    _, filter_counts = run_concurrently(
        warehouse.spark, [merge, partial(_count_rows, revisions, state_slice, in_slice)]
    )
    applicable_revisions = filter_applicable_revisions(revisions.filter(in_slice))
    revision_keys = applicable_revisions.select("record_id", "revision_seq").distinct()
    stored = (
        warehouse.staging.read()
        .filter("revision_seq IS NOT NULL")
        .join(revision_keys, revision_keys.columns, "left_semi")
    )
    _record_row_counts(journal, "revise", state_slice, filter_counts, stored.count())
    return applicable_revisions


def _count_rows(
    feed: DataFrame, state_slice: StateSlice, in_slice: Column
) -> _FilterCounts:
    """Count the rows passing each filter in a separate column-pruned scan, so counts stay exact under task retries."""
    in_states = slice_condition(feed, StateSlice(state_slice.states))
    predicates = (
        F.lit(True),
        in_states,
        in_slice,
        in_slice & usable_id(feed).isNotNull(),
    )
    return _FilterCounts(
        *with_arrival_columns(feed).agg(*map(F.count_if, predicates)).first()
    )


def _record_row_counts(
    journal: RunJournal,
    mode: str,
    state_slice: StateSlice,
    filter_counts: _FilterCounts,
    stored: int,
) -> RowCounts:
    counts = RowCounts(
        rows_outside=filter_counts.read - filter_counts.in_states,
        rows_over_quota=filter_counts.in_states - filter_counts.in_quota,
        rows_skipped=filter_counts.in_quota - filter_counts.usable,
        rows_stored=stored,
        rows_ignored=filter_counts.usable - stored,
    )
    journal.wrote_staging(mode, state_slice, counts)
    log.info(
        "Read %d rows: %d outside, %d over quota, %d unusable, %d stored, %d ignored",
        filter_counts.read,
        *counts
    )
    return counts
