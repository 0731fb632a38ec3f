"""Queries that run each corpus operator on a data directory's full tables, reducing large outputs to counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.llm.boilerplate import remove_boilerplate
from ledgerlight.llm.chunk_reuse import encode_documents
from ledgerlight.llm.credentials import MIN_CREDENTIAL_SCORE, RULES, find_credentials
from ledgerlight.llm.decontamination import find_benchmark_items
from ledgerlight.llm.documents import in_fold
from ledgerlight.llm.language_id import identify_languages, train_language_model
from ledgerlight.llm.near_duplicates import group_near_duplicates
from ledgerlight.llm.repeated_passages import remove_repeated_passages
from ledgerlight.llm.suffix_tree_model import score_documents, train_suffix_tree
from ledgerlight.llm.token_files import read_token_files, write_token_files
from ledgerlight.llm.tokenizer import tokenizer_path
from ledgerlight.llm.vector_search import quantize, top_inner_products
from ledgerlight.sources.dataset import read_table
from ledgerlight.storage.scratch import create_scratch_dir


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's standalone secrets, plus ``spans`` that include linked parts.

    A standalone secret's span covers the full match, so the span of an assignment starts at its label.
    """
    standalone_kinds = [
        rule.kind for rule in RULES if rule.weight >= MIN_CREDENTIAL_SCORE
    ]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def build_span(finding: Column) -> Column:
        start = F.when(
            finding["kind"].isin(standalone_kinds), finding["match_start"]
        ).otherwise(finding["start"])
        rule_position = F.array_position(
            F.lit([rule.kind for rule in RULES]), finding["kind"]
        )
        formatted = F.concat_ws(":", finding["kind"], start, finding["end"])
        return F.struct(
            start.alias("start"),
            rule_position.alias("rule"),
            formatted.alias("written"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, build_span))["written"], ","
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in standalone_kinds
        ),
        F.sha2(format_spans(filter_findings(*standalone_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines shared by five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("document.doc_id", "n_lines", "n_removed", "document.text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    token_dir = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), token_dir, tokenizer_path(), end_id=1
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    shares = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    mixture = F.array_join(shares, ",").alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(docs, benchmark).drop("fingerprint")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, return the top 20 other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(), decode=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests, "reused_bytes")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=7)
    model = train_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.8
    ).drop("fingerprint")
