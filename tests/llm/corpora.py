"""Small synthetic corpora for tests."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir, create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint",
    "variant",
    "document",
    "lines",
    "kept",
    "prediction",
    "score",
    "count",
    "ids",
    "a.b",
)


def generate_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate seeded random words. Texts from different seeds share no shingles or long substrings."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"new{mark}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


# Null, empty, blank and very long texts, duplicate rows, an id with two texts, null ids, and multi-byte characters.
EDGE_CASE_ROWS = [
    (-7, None),
    (900, ""),
    (901, " \t\n\x0b"),
    (902, generate_text("long", 40_000)),
    (903, generate_text("twice", 40)),
    (903, generate_text("twice", 40)),
    (904, generate_text("first", 30)),
    (904, generate_text("second", 30)),
    (None, generate_text("twice", 40)),
    (None, None),
    (2**62, "Ünï\x00code 😀 é İ ΟΔΟΣ 漢字 　 <|endoftext|> it's " * 4),
]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return create_df(spark, schema, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, even with nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)


def read_document_texts(dataset: str) -> list[tuple[int, str | None]]:
    """Read the ``(doc_id, text)`` pairs from a test dataset."""
    table = pq.read_table(f"{get_data_dir(dataset)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
