"""Define, evaluate and enforce data quality checks. Results are table rows; only ``enforce`` raises."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CRITICAL = "critical"
WARNING = "warning"
INFO = "info"


@dataclass(frozen=True)
class Check:
    """A named expectation on one observed metric. By default the metric is a violation count and must be 0."""

    number: int
    name: str
    severity: str = CRITICAL
    passes: Callable[[Column], Column] = lambda observed: observed == 0

    def result(self, observed: Column) -> Column:
        """Build the result row as a struct. A pass condition that evaluates to null counts as a failure."""
        return F.struct(
            F.lit(self.number).alias("check_number"),
            F.lit(self.name).alias("check_name"),
            F.lit(self.severity).alias("severity"),
            observed.alias("observed"),
            F.coalesce(self.passes(observed), F.lit(False)).alias("passed"),
        )


class QualityGateError(ValueError):
    """Raised when a critical check fails, so that downstream layers are not built."""

    def __init__(self, check_number: int, check_name: str, observed: float | None):
        super().__init__(f"[FAIL] {check_name}: observed {observed}")
        self.check_number = check_number
        self.check_name = check_name


def measure(
    df: DataFrame, metrics: Mapping[Check, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all checks in a single aggregation of ``df``, returning one row per check and ``by`` group."""
    aliases = {check: f"observed_{index}" for index, check in enumerate(metrics)}
    metrics_df = df.groupBy(*by).agg(
        *(metrics[check].alias(name) for check, name in aliases.items())
    )
    return metrics_df.select(
        *by,
        F.inline(
            F.array(*(check.result(F.col(name)) for check, name in aliases.items()))
        ),
    )


def expect_no_rows(check: Check, violations_df: DataFrame) -> DataFrame:
    """Evaluate a check using the row count of ``violations_df`` as its observed value."""
    return measure(violations_df, {check: F.count("*")})


def log_results(results: Iterable[Row]) -> None:
    """Log passed checks at INFO level and failed checks at WARNING level."""
    for result in results:
        level, outcome = (
            (logging.INFO, "passed")
            if result["passed"]
            else (logging.WARNING, "failed")
        )
        log.log(
            level,
            "%s (%s) %s: %s",
            result["check_name"],
            result["severity"],
            outcome,
            result["observed"],
        )


def enforce(results: Iterable[Row]) -> None:
    """Raise ``QualityGateError`` for the lowest-numbered critical check that failed. Warnings never stop a run."""
    for result in sorted(results, key=lambda row: row["check_number"]):
        if result["severity"] == CRITICAL and not result["passed"]:
            raise QualityGateError(
                result["check_number"], result["check_name"], result["observed"]
            )
