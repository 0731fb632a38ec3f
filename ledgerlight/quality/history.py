"""Track staging checks over time, with one set of results per delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.money import safe_divide
from ledgerlight.operators.joins import lookup_join
from ledgerlight.quality import suites
from ledgerlight.staging.records import stage, usable_id
from ledgerlight.storage.tables import Table
from ledgerlight.storage.warehouse import Warehouse

# Deliveries are not filtered by state, so the state check does not apply.
_TRACKED_CHECKS = (
    suites.ID_PRESENT,
    suites.ID_UNIQUE,
    suites.AMOUNT_VALID,
    suites.MANUFACTURER_PRESENT,
    suites.RECIPIENT_KEY_BUILDABLE,
    suites.FLAGGED_ROWS,
)


def _history_table(warehouse: Warehouse) -> Table:
    schema = "delivery_id bigint, check_number int, observed bigint, passed boolean, staged_rows bigint"
    return warehouse.table("check_history", schema)


def record_delivery_checks(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Stage and check each new delivery independently in a single job, and append the results to the history."""
    history = _history_table(warehouse)
    pending_df = lookup_join(deliveries, history.read(), ["delivery_id"], "left_anti")
    results_df = suites.check_staging(
        stage(pending_df, by=["delivery_id"], parse_first=True), by=["delivery_id"]
    )
    # Left join from the deliveries to keep those with no usable rows.
    expected_df = (
        pending_df.groupBy("delivery_id")
        .agg(F.count_distinct(usable_id(pending_df)).alias("staged_rows"))
        .withColumn(
            "check_number",
            F.explode(F.lit([check.number for check in _TRACKED_CHECKS])),
        )
    )
    all_results_df = expected_df.join(
        results_df, ["delivery_id", "check_number"], "left"
    )
    history.append(all_results_df.fillna({"observed": 0, "passed": True}))


def check_trend(warehouse: Warehouse) -> DataFrame:
    """Return the stored check results, each with its ``rate`` per staged row and the previous delivery's rate."""
    window = Window.partitionBy("check_number").orderBy("delivery_id")
    rates = (
        _history_table(warehouse)
        .read()
        .withColumn("rate", safe_divide("observed", "staged_rows"))
    )
    return rates.withColumn("previous_rate", F.lag("rate").over(window))
