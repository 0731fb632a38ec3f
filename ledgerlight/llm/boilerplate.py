"""Removing the lines that many different sites share, such as menus, cookie notices and licence footers.

A line's spread is its number of distinct sites, so what one site repeats on all its pages stays. Lines are compared
without the blanks, tabs and carriage returns at their ends, by a 64-bit hash.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlight.llm.documents import fingerprint
from ledgerlight.operators.joins import lookup_join
from ledgerlight.storage.scratch import materialize, release_materialized

MIN_SITES = 5
# Maximum number of boilerplate lines to inline in the query plan sent to every task. Above this, a join is used.
MAX_INLINE_LINES = 20_000

_TRIMMED = r"btrim(line, ' \t\r')"
_LINE_HASH = f"xxhash64({_TRIMMED})"
_MARGIN_STANDARD_ERRORS = 6


def find_cross_site_lines(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    precision: int = 10,
) -> DataFrame:
    """Return ``line_hash``, the ``sites`` count and an ``exact`` flag for lines on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of ``2 ** precision`` registers per line, and the aggregation merges them,
    so even a very frequent line costs only one sketch per task. Lines whose estimate is within the error margin of
    the threshold are counted exactly. Blank lines are never boilerplate, and all rows with a null site count as one
    site. ``first_doc`` is the smallest ``doc_id`` containing the line.
    """
    lines_df = docs_df.select(
        "doc_id",
        F.xxhash64(site_col).alias("site"),
        F.explode(_split_lines(F.col("text"))).alias("line"),
    )
    occurrences_df = materialize(
        lines_df.filter(f"{_TRIMMED} != ''").selectExpr(
            f"{_LINE_HASH} AS line_hash", "site", "doc_id"
        )
    )
    error_margin = max(
        2,
        math.ceil(_MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites),
    )
    first_doc = F.min("doc_id").alias("first_doc")
    estimates_df = materialize(
        occurrences_df.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
            first_doc,
        )
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    exact_counts_df = (
        occurrences_df.join(
            estimates_df.filter(~is_above_margin), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site").alias("sites"),
            first_doc,
            F.lit(True).alias("exact"),
        )
        .filter(F.col("sites") >= min_sites)
    )
    result_df = materialize(
        exact_counts_df.unionByName(
            estimates_df.filter(is_above_margin).withColumn("exact", F.lit(False))
        )
    )
    release_materialized(occurrences_df, estimates_df)
    return result_df


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    spare_first: bool = False,
    inline_lines: int = MAX_INLINE_LINES,
) -> DataFrame:
    """Remove every occurrence of the lines found by ``find_cross_site_lines``, leaving other lines unchanged.

    An article syndicated across many sites consists of such lines and would be removed entirely. With ``spare_first``,
    each line is kept in the rows with the smallest id containing it. Rows with a null id are never exempt.

    Returns one row per input row with ``document``, ``n_lines`` and ``n_removed``. The ``document`` struct holds all
    input columns with the cleaned text, which avoids column name collisions. Null text stays null and has zero lines,
    and text that is all boilerplate becomes empty. Duplicate rows do not increase site counts, and rows with null or
    duplicate ids are cleaned independently. Text is never truncated. Empty input returns an empty DataFrame.
    """
    exempt_doc_id = F.when(F.lit(spare_first), F.col("first_doc")).alias("spared_in")
    boilerplate_df = find_cross_site_lines(docs_df, min_sites, site_col).select(
        "line_hash", exempt_doc_id
    )
    df = docs_df.select(
        F.struct("*").alias("document"), _split_lines(F.col("text")).alias("lines")
    )
    boilerplate_rows = boilerplate_df.withColumn(
        "spared_hash", F.xxhash64("line_hash", "spared_in")
    ).take(inline_lines + 1)
    df = (
        _remove_lines_inline(df, boilerplate_rows)
        if len(boilerplate_rows) <= inline_lines
        else _remove_lines_by_join(df, boilerplate_df)
    )
    return df.select(
        F.col("document")
        .withField("text", F.array_join("kept", "\n"))
        .alias("document"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        .cast("long")
        .alias("n_removed"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _remove_lines_inline(df: DataFrame, boilerplate_rows: list[Row]) -> DataFrame:
    def build_in_predicate(expr: str, hashes: list[int]) -> str:
        literals = ", ".join(f"{hash_value}L" for hash_value in hashes)
        return f"{expr} IN ({literals})" if hashes else "false"

    exempt_hashes = [
        row.spared_hash for row in boilerplate_rows if row.spared_in is not None
    ]
    is_boilerplate = build_in_predicate(
        _LINE_HASH, [row.line_hash for row in boilerplate_rows]
    )
    is_exempt = build_in_predicate(
        f"xxhash64({_LINE_HASH}, document.doc_id)", exempt_hashes
    )
    return df.withColumn(
        "kept", F.expr(f"filter(lines, line -> NOT ({is_boilerplate}) OR {is_exempt})")
    )


def _remove_lines_by_join(df: DataFrame, boilerplate_df: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "fingerprint"]
    keyed_df = df.withColumns(
        {
            "doc_id": F.col("document.doc_id"),
            "fingerprint": fingerprint(F.col("document.text")),
        }
    )
    removals_df = (
        keyed_df.select(*join_keys, F.posexplode("lines").alias("place", "line"))
        .selectExpr(*join_keys, "place", f"{_LINE_HASH} AS line_hash")
        .join(boilerplate_df, "line_hash")
        .filter("(doc_id = spared_in) IS NOT TRUE")
        .groupBy(*join_keys)
        .agg(F.collect_set("place").alias("unwanted"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "unwanted"
    )
    retained_lines = F.coalesce(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "lines"
    )
    return lookup_join(keyed_df, removals_df, join_keys).withColumn(
        "kept", retained_lines
    )
