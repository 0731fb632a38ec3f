"""Column expressions and joins shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so input columns cannot collide with intermediate ones."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def fingerprint(text: Column) -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id``, including null, appears more than once. Does not read the text column."""
    return not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to the materialized ``excluded`` on ``doc_id`` and ``fingerprint``, preserving all columns."""
    condition = docs["doc_id"].eqNullSafe(excluded["doc_id"]) & (
        fingerprint(docs["text"]) == excluded["fingerprint"]
    )
    return docs.join(excluded, condition, "left_anti")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )
