"""Five-stage pipeline that turns raw documents into training tokens. Each stage consumes the previous one's output.

Every stage except the last preserves its input columns, including extra columns of any name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.boilerplate import remove_boilerplate
from ledgerlight.llm.chunk_reuse import encode_documents
from ledgerlight.llm.decontamination import drop_contaminated
from ledgerlight.llm.language_id import filter_by_language, train_language_model
from ledgerlight.llm.near_duplicates import drop_near_duplicates
from ledgerlight.llm.tokenizer import tokenizer_path
from ledgerlight.sources.dataset import read_table
from ledgerlight.storage.scratch import materialize, release_materialized


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the labelled rows.

    Null texts and texts without letters are dropped. Unlabelled rows are classified like any other. If no row has a
    label, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    The earliest document containing a line keeps it, so one copy of a widely reprinted article remains in the corpus.
    ``n_chars`` is recomputed for modified texts. Other rows, including null and empty texts, pass through unchanged.
    """
    is_modified = F.col("n_removed") > 0
    text = F.col("document.text")
    document = F.col("document")
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.when(is_modified, F.length(text)).otherwise(document["n_chars"]),
        )
    retained_docs = F.when(~is_modified | text.rlike(r"\S"), F.array(document))
    return remove_boilerplate(docs, spare_first=True).select(F.inline(retained_docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster and one copy of repeated rows.

    Texts without words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and ``decoded`` text for each row. A null text has no tokens."""
    return encode_documents(docs, tokenizer_path(), decode=True).drop("reused_bytes")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
