"""Detail lost when dimensions keep only first-seen values: attribute conflicts, location history and specialties."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlight.functions.keys import manufacturer_key, recipient_key
from ledgerlight.functions.text import ascii_upper
from ledgerlight.schema import ARRIVAL_COLUMNS, SPECIALTY_SLOTS

SPECIALTY_COLUMNS = [f"covered_recipient_specialty_{slot}" for slot in SPECIALTY_SLOTS]

# Staging columns that are expected to be constant for a given dimension key.
TRACKED_ATTRIBUTES = {
    "manufacturer": ["manufacturer_name", "manufacturer_state", "manufacturer_country"],
    "recipient": [
        "covered_recipient_npi",
        "recipient_city",
        "recipient_state",
        "recipient_zip_code",
        "covered_recipient_specialty_1",
    ],
}


def attribute_conflicts(staging: DataFrame) -> DataFrame:
    """Return one row per dimension key and attribute with multiple distinct staged values. Null counts as a value."""

    def pack_attributes(dimension: str, key: Column) -> Column:
        values = F.array(*TRACKED_ATTRIBUTES[dimension])
        return F.struct(
            F.lit(dimension).alias("dimension"),
            key.alias("key_value"),
            values.alias("values"),
        )

    dim_structs = F.array(
        pack_attributes("manufacturer", manufacturer_key()),
        pack_attributes("recipient", recipient_key()),
    )
    # Most rows for a key have identical attributes, so count each combination before exploding by attribute.
    variants = (
        staging.select(
            F.inline(dim_structs), F.struct(*ARRIVAL_COLUMNS).alias("arrival")
        )
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_value", "dimension", "values")
        .agg(F.count("*").alias("rows"), F.min("arrival").alias("arrival"))
    )
    names = F.map_from_arrays(
        F.lit(list(TRACKED_ATTRIBUTES)), F.lit(list(TRACKED_ATTRIBUTES.values()))
    )
    attributes = F.explode(
        F.map_from_arrays(names[F.col("dimension")], "values")
    ).alias("attribute", "value")
    return (
        variants.select("dimension", "key_value", attributes, "rows", "arrival")
        .groupBy("dimension", "key_value", "attribute", "value")
        .agg(F.sum("rows").alias("rows"), F.min("arrival").alias("arrival"))
        .groupBy("dimension", "key_value", "attribute")
        .agg(
            F.min_by("value", "arrival").alias("kept_value"),
            F.count("*").alias("distinct_values"),
            (F.sum("rows") - F.min_by("rows", "arrival")).alias("rows_differing"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def location_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of recipient locations, each valid from its first date until the next one starts.

    The last row for a date determines that day's location. The windows run over these daily rows, so partition size
    is bounded by the number of dates, regardless of how many payments a recipient has.
    """
    location = F.struct("recipient_state", "recipient_city")
    daily_locations = (
        staging.withColumn("recipient_id", recipient_key())
        .dropna(
            subset=[
                "recipient_id",
                "date_of_payment",
                "recipient_state",
                "recipient_city",
            ]
        )
        .groupBy("recipient_id", "date_of_payment")
        .agg(F.max_by(location, F.struct(*ARRIVAL_COLUMNS)).alias("place"))
        .withColumns(
            {
                name: ascii_upper(f"place.{name}")
                for name in ("recipient_state", "recipient_city")
            }
        )
    )
    date_window = Window.partitionBy("recipient_id").orderBy("date_of_payment")
    version_window = Window.partitionBy("recipient_id").orderBy("version")
    return (
        daily_locations.withColumn(
            "moved", ~location.eqNullSafe(F.lag(location).over(date_window))
        )
        .withColumn("version", F.count_if("moved").over(date_window).cast("int"))
        .groupBy("recipient_id", "version", "recipient_state", "recipient_city")
        .agg(
            F.min("date_of_payment").alias("valid_from"),
            F.count("*").alias("days_seen"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "recipient_id",
            "version",
            "recipient_state",
            "recipient_city",
            "valid_from",
            "valid_to",
            "days_seen",
        )
    )


def listed_specialties(staging: DataFrame) -> DataFrame:
    """Return one row per recipient and specialty listed in any of its records. Requires all ``SPECIALTY_COLUMNS``."""
    specialty_lists = (
        staging.select(
            recipient_key().alias("recipient_id"),
            F.array(*SPECIALTY_COLUMNS).alias("listed"),
            *ARRIVAL_COLUMNS,
        )
        .filter(F.col("recipient_id").isNotNull())
        .groupBy("recipient_id", "listed")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*ARRIVAL_COLUMNS)).alias("arrival"),
        )
    )
    # Keep null specialties until the end: if slot 1 is null in a recipient's first row, it has no primary specialty.
    in_first_slot = F.col("specialty").eqNullSafe(F.col("listed")[0])
    specialties = (
        specialty_lists.withColumn("specialty", F.explode(F.array_distinct("listed")))
        .groupBy("recipient_id", "specialty")
        .agg(
            F.min(F.array_position("listed", F.col("specialty")))
            .cast("int")
            .alias("first_slot"),
            F.sum("records").alias("record_count"),
            F.min(F.when(in_first_slot, F.col("arrival"))).alias("led_since"),
        )
    )
    is_primary = F.col("led_since").eqNullSafe(
        F.min("led_since").over(Window.partitionBy("recipient_id"))
    )
    return (
        specialties.withColumn("is_primary", is_primary)
        .drop("led_since")
        .dropna(subset=["specialty"])
    )
