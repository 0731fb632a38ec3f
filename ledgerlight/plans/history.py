"""Audit logs for a warehouse's runs: check results, slices and row counts."""

from collections.abc import Collection
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlight.quality.checks import Check, enforce, log_results
from ledgerlight.schema import AMOUNT
from ledgerlight.staging.slicing import StateSlice
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse


def check_log(warehouse: Warehouse) -> Table:
    """Return the table of check results for all runs on this warehouse."""
    return warehouse.table(
        "check_log",
        "run_id string, layer string, check_number int, check_name string, severity string, observed double, "
        "passed boolean, checked_at timestamp",
    )


class RowCounts(NamedTuple):
    """A run's input row counts by outcome. Each row is counted once, in the first field that applies."""

    rows_outside: int
    rows_over_quota: int
    rows_skipped: int
    rows_stored: int
    rows_ignored: int

    @property
    def in_slice(self) -> int:
        """Number of rows in the slice's states and within its quota."""
        return self.rows_skipped + self.rows_stored + self.rows_ignored


def run_log(warehouse: Warehouse) -> Table:
    """Return the log of load and revision runs, with staging size after each. Null states or max_records mean all."""
    count_columns = ", ".join(
        f"{name} bigint" for name in ("rows_read", *RowCounts._fields, "staging_rows")
    )
    return warehouse.table(
        "run_log",
        f"run_number int, mode string, states array<string>, max_records bigint, {count_columns}, "
        "staging_amount decimal(38, 2), staging_version bigint, run_id string, written_at timestamp",
    )


def _model_log(warehouse: Warehouse) -> Table:
    """Return the log of completed model builds, each with the number of the staging run it was built from."""
    return warehouse.table(
        "model_log", "run_number int, run_id string, written_at timestamp"
    )


def _last_run(log: Table) -> Row | None:
    return log.read().orderBy(F.desc("run_number")).first()


def _last_run_number(log: Table) -> int:
    return last_run["run_number"] if (last_run := _last_run(log)) else 0


def get_loaded_states(warehouse: Warehouse) -> tuple[str, ...] | None:
    """Return the states of the last load, or ``None`` if it covered all states or no run has been logged."""
    last_run = _last_run(run_log(warehouse))
    return tuple(last_run["states"]) if last_run and last_run["states"] else None


def model_is_current(warehouse: Warehouse) -> bool:
    """Return whether the model was completed after the last staging run and staging is unchanged since."""
    last_run = _last_run(run_log(warehouse))
    staging = warehouse.staging
    if last_run is None or last_run["run_number"] != _last_run_number(
        _model_log(warehouse)
    ):
        return False
    return (last_run["staging_version"], last_run["staging_rows"]) == (
        staging.version(),
        staging.read().count(),
    )


@dataclass(frozen=True)
class RunJournal:
    """Audit log writer for one run. A failed critical check stops the run unless it is listed in ``tolerated``."""

    warehouse: Warehouse
    tolerated: Collection[Check] = ()
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def check(self, layer: str, results_df: DataFrame) -> None:
        """Store, log and enforce the results of a check suite."""
        audit_columns = {
            "run_id": F.lit(self.run_id),
            "layer": F.lit(layer),
            "checked_at": F.current_timestamp(),
        }
        log = check_log(self.warehouse)
        log.append(results_df.withColumns(audit_columns))
        results = (
            log.read()
            .filter((F.col("run_id") == self.run_id) & (F.col("layer") == layer))
            .collect()
        )
        log_results(sorted(results, key=lambda result: result["check_number"]))
        tolerated_numbers = {check.number for check in self.tolerated}
        enforce(
            result
            for result in results
            if result["check_number"] not in tolerated_numbers
        )

    def wrote_staging(
        self, mode: str, state_slice: StateSlice, counts: RowCounts
    ) -> None:
        """Record this run's staging write in ``run_log``."""
        log = run_log(self.warehouse)
        staging = self.warehouse.staging
        totals = staging.read().selectExpr(
            "count(*) AS staging_rows", f"coalesce(sum({AMOUNT}), 0) AS staging_amount"
        )
        self._append(
            log,
            totals,
            run_number=_last_run_number(log) + 1,
            mode=mode,
            states=state_slice.wanted,
            max_records=state_slice.max_records,
            rows_read=sum(counts),
            staging_version=staging.version(),
            **counts._asdict(),
        )

    def wrote_model(self) -> None:
        """Record a completed model build in ``model_log``."""
        single_row_df = self.warehouse.spark.range(1, numPartitions=1)
        self._append(
            _model_log(self.warehouse),
            single_row_df,
            run_number=_last_run_number(run_log(self.warehouse)),
        )

    def _append(self, log: Table, row: DataFrame, **column_values: object) -> None:
        column_values |= {"run_id": self.run_id, "written_at": F.current_timestamp()}
        log.append(
            row.withColumns(
                {name: F.lit(value) for name, value in column_values.items()}
            )
        )
