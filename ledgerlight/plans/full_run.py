"""End-to-end pipeline from feed to staging, model and report files, with a check suite after each layer."""

from functools import partial

from pyspark.sql import DataFrame

from ledgerlight.model.facts import rejected_payments
from ledgerlight.model.star import StarModel, rebuild_model, update_model
from ledgerlight.plans.audited_loads import load_slice, apply_slice_revisions
from ledgerlight.plans.history import RunJournal, model_is_current, run_log
from ledgerlight.plans.quarantine import rejected_revisions, reconcile_row_counts
from ledgerlight.quality import suites
from ledgerlight.quality.checks import QualityGateError
from ledgerlight.reports.export import export_reports
from ledgerlight.reports.standard import StandardReports
from ledgerlight.session import run_concurrently
from ledgerlight.sources.landed_files import scan_files
from ledgerlight.staging.slicing import FULL_FEED, StateSlice
from ledgerlight.storage.scratch import materialize, release_materialized
from ledgerlight.storage.warehouse import Warehouse

# Checks that can fail because of bad source data, as opposed to a defect in the pipeline or its tables.
SOURCE_CHECKS = (
    suites.AMOUNT_VALID,
    suites.STATE_SELECTED,
    suites.PAYMENT_COUNT_MATCHES_STAGING,
    suites.TOTAL_POSITIVE,
    suites.CONCENTRATION_IN_RANGE,
)


def load_landed_source(
    files: DataFrame, state_slice: StateSlice = FULL_FEED
) -> DataFrame:
    """Parse landed files into a source for ``run``, materialized because a run reads it more than once."""
    return materialize(scan_files(files).filter(state_slice.has_state()))


def run(
    source: DataFrame | None,
    warehouse: Warehouse,
    output_dir: str,
    state_slice: StateSlice = FULL_FEED,
    reuse_staging: bool = False,
    quarantine: bool = False,
    rows_read: int | None = None,
) -> None:
    """Fully refresh staging, the model and the reports from the source feed or a slice of it.

    A failed critical check raises ``QualityGateError``. Layers already written are kept and downstream layers are
    untouched. Check results are always saved to ``check_log``, and the slice and row counts to ``run_log``.

    With ``reuse_staging``, the run starts from the existing staging table and needs no source or slice. With
    ``quarantine``, rows that cannot be loaded are quarantined and ``SOURCE_CHECKS`` failures do not stop the run.
    ``rows_read`` is the source row count before any state filter applied by the reader.
    """
    journal = RunJournal(warehouse, SOURCE_CHECKS if quarantine else ())
    if reuse_staging:
        _require_staging(warehouse)
        _record_and_check_model(journal, rebuild_model(warehouse))
    else:
        counts = load_slice(journal, source, state_slice, quarantine, rows_read)
        journal.check(
            "staging",
            suites.check_staging(warehouse.staging.read(), state_slice.states),
        )
        _record_and_check_model(journal, rebuild_model(warehouse))
        if quarantine:
            reconcile_row_counts(warehouse, counts.in_slice)
    _write_reports(journal, output_dir)


def revise(
    revisions: DataFrame, warehouse: Warehouse, output_dir: str, strict: bool = False
) -> None:
    """Merge revisions into a warehouse and refresh its model and reports.

    A warehouse loaded from a slice accepts only revisions for its states, regardless of its record limit. Revised
    records that violate payment table constraints go to ``rejected_revisions``; with ``strict`` they fail the run.
    The model is updated incrementally if it was current and rebuilt otherwise, so an interrupted run can safely
    be retried.
    """
    if run_log(warehouse).read().isEmpty():
        _require_staging(warehouse)
    journal = RunJournal(warehouse, () if strict else SOURCE_CHECKS)
    was_current = model_is_current(warehouse)
    applied_revisions = apply_slice_revisions(journal, revisions)
    journal.check("staging", suites.check_staging(warehouse.staging.read(), None))

    changed_df = materialize(warehouse.staging.rows_of(applied_revisions))
    rejected_revisions(warehouse).upsert(
        rejected_payments(changed_df), remove=changed_df
    )
    _record_and_check_model(
        journal,
        (
            update_model(warehouse, changed_df)
            if was_current
            else rebuild_model(warehouse)
        ),
    )
    release_materialized(changed_df)
    _write_reports(journal, output_dir)


def _require_staging(warehouse: Warehouse) -> None:
    if warehouse.staging.read().isEmpty():
        raise QualityGateError(0, "staging is empty", observed=0)


def _record_and_check_model(journal: RunJournal, model: StarModel) -> None:
    warehouse = journal.warehouse
    run_checks = partial(
        journal.check, "model", suites.check_model(model, warehouse.staging.read())
    )
    run_concurrently(warehouse.spark, [journal.wrote_model, run_checks])


def _write_reports(journal: RunJournal, output_dir: str) -> None:
    model = StarModel.read(journal.warehouse)
    export_reports(
        StandardReports.from_model(model, journal.warehouse.staging.read()), output_dir
    )
    journal.check("reports", suites.check_outputs(model.payment, output_dir))
