"""Manufacturer and recipient dimensions, built from all staged rows, including those rejected from the fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions import keys
from ledgerlight.functions.rules import accepted_amount
from ledgerlight.model.facts import aggregate_spend
from ledgerlight.operators.dedup import keep_first
from ledgerlight.schema import ARRIVAL_COLUMNS, MANUFACTURER_SCHEMA, RECIPIENT_SCHEMA


@dataclass(frozen=True)
class _DimensionSpec:
    """A dimension's columns, key first, and the expressions for those not copied directly from staging."""

    columns: list[str]
    derived: dict[str, Callable[[], Column]]

    def sightings(self, staging: DataFrame) -> DataFrame:
        return staging.withColumns(
            {name: derive() for name, derive in self.derived.items()}
        )

    def rows(self, staging: DataFrame, latest: bool) -> DataFrame:
        key = self.columns[:1]
        order = [F.desc(name) if latest else F.asc(name) for name in ARRIVAL_COLUMNS]
        records = (
            self.sightings(staging)
            .dropna(subset=key)
            .select(*self.columns, *ARRIVAL_COLUMNS)
        )
        return keep_first(records, key, order).drop(*ARRIVAL_COLUMNS)

    def accounts(
        self,
        staging: DataFrame,
        measures: Sequence[Column],
        group_by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Aggregate measures and first-seen attributes by key and ``group_by``, including the null key."""
        key, *attributes = self.columns
        amount = accepted_amount()
        arrival = F.struct(*ARRIVAL_COLUMNS)
        aggs = [
            F.count(amount).alias("payment_count"),
            F.sum(amount).alias("total_amount"),
            *measures,
        ]
        first_seen = (F.min_by(name, arrival).alias(name) for name in attributes)
        return self.sightings(staging).groupBy(key, *group_by).agg(*first_seen, *aggs)

    def totals_with(self, attribute: str, staging: DataFrame) -> DataFrame:
        """Return payment totals per key with the first-seen value of ``attribute``.

        Aggregating strings forces a sort aggregate in Spark, so rows are first reduced by a hash aggregate that uses
        the string columns as grouping keys.
        """
        key, (*source_cols, position_col), amount = (
            self.columns[0],
            ARRIVAL_COLUMNS,
            accepted_amount(),
        )
        aggs = {"payment_count": F.count(amount), "total_amount": F.sum(amount)}
        return (
            self.sightings(staging)
            .groupBy(key, attribute, *source_cols)
            .agg(
                F.min(position_col).alias(position_col),
                *(expr.alias(name) for name, expr in aggs.items())
            )
            .groupBy(key)
            .agg(
                F.min_by(attribute, F.struct(*ARRIVAL_COLUMNS)).alias(attribute),
                *(F.sum(n).alias(n) for n in aggs)
            )
            .dropna(subset=key)
        )


_MANUFACTURER_DIM = _DimensionSpec(
    MANUFACTURER_SCHEMA.names,
    {
        "manufacturer_id": keys.manufacturer_key,
        "manufacturer_name": keys.manufacturer_label,
    },
)
_RECIPIENT_DIM = _DimensionSpec(
    RECIPIENT_SCHEMA.names,
    {
        "recipient_id": keys.recipient_key,
        "recipient_type": keys.recipient_type,
        "recipient_npi": lambda: F.col("covered_recipient_npi"),
        "recipient_name": keys.recipient_label,
        "primary_specialty": lambda: F.col("covered_recipient_specialty_1"),
    },
)


def manufacturers(staging: DataFrame, latest: bool = False) -> DataFrame:
    """Return one row per manufacturer key, with attributes from its first staged row (last if ``latest``)."""
    return _MANUFACTURER_DIM.rows(staging, latest)


def recipients(staging: DataFrame, latest: bool = False) -> DataFrame:
    """Return one row per clinician or hospital, with attributes from its first staged row (last if ``latest``)."""
    return _RECIPIENT_DIM.rows(staging, latest)


def accounts(
    dimension: DataFrame, payments: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``payment_count`` and ``total_amount`` to a dimension, with one row per key and ``group_by`` group.

    A key without payments has count 0 and a null total. Payments are aggregated before the join, so a high-volume
    payer or recipient does not skew it.
    """
    key = dimension.columns[0]
    return dimension.join(
        aggregate_spend(payments, key, *group_by), key, "left"
    ).fillna(0, ["payment_count"])


def aggregate_by_manufacturer(staging: DataFrame, *measures: Column) -> DataFrame:
    """Return manufacturers with payment totals and extra ``measures``, in one pass over staging with no join."""
    return _MANUFACTURER_DIM.accounts(staging, measures)


def aggregate_by_recipient(staging: DataFrame, *measures: Column) -> DataFrame:
    """Return recipients with payment totals and extra ``measures``, in one pass over staging with no join."""
    return _RECIPIENT_DIM.accounts(staging, measures).dropna(subset=["recipient_id"])


def manufacturer_totals_with(attribute: str, staging: DataFrame) -> DataFrame:
    """Return payment totals per manufacturer with a single attribute, without sorting the staged rows."""
    return _MANUFACTURER_DIM.totals_with(attribute, staging)


def recipient_totals_with(attribute: str, staging: DataFrame) -> DataFrame:
    """Return payment totals per recipient with a single attribute, without sorting the staged rows."""
    return _RECIPIENT_DIM.totals_with(attribute, staging)


def recipient_spend(
    staging: DataFrame, group_by: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Aggregate payments by recipient and ``group_by``, and attach the recipient dimension's attributes.

    Equivalent to joining the fact to the dimension, but in one pass over staging. The window runs over aggregated
    rows, not individual payments. Payments without a recipient are grouped under a null key, with null attributes.
    """
    key, *attributes = RECIPIENT_SCHEMA.names
    totals = _RECIPIENT_DIM.accounts(
        staging, [*measures, F.min(F.struct(*ARRIVAL_COLUMNS)).alias("since")], group_by
    )
    arrival_window = Window.partitionBy(key).orderBy("since")
    first_seen = {
        name: F.when(F.col(key).isNotNull(), F.first(name).over(arrival_window))
        for name in attributes
    }
    return (
        totals.withColumns(first_seen).drop("since").filter(F.col("payment_count") > 0)
    )
