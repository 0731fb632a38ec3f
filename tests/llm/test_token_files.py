import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerlight.llm import queries
from ledgerlight.llm.rans import Codec, CorruptBlockError, scale_frequencies
from ledgerlight.llm.token_files import read_token_files, write_token_files
from ledgerlight.llm.tokenizer import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_document_texts,
)
from tests.support import get_data_dir

SKEWED_IDS = np.random.default_rng(1).zipf(1.3, 200_001) % 70_000


def build_codec(ids):
    return Codec(scale_frequencies(np.bincount(ids)))


def get_reference_token_ids(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        yield doc_id, np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        ).tobytes()


@pytest.mark.parametrize(
    "ids", [np.array([5]), np.full(3000, 9), np.arange(1025), SKEWED_IDS], ids=len
)
def test_codec_round_trips_token_ids(ids):
    codec = build_codec(ids)
    assert np.array_equal(
        codec.decode(*codec.encode(ids), len(ids), range(len(ids))), ids
    )


def test_encoded_size_is_within_one_percent_of_entropy():
    counts = np.unique_counts(SKEWED_IDS).counts
    stream, _ = build_codec(SKEWED_IDS).encode(SKEWED_IDS)
    assert 8 * len(stream) < 1.01 * -(counts @ np.log2(counts / len(SKEWED_IDS)))


def test_corruption_is_detected_and_isolated_to_its_segment():
    codec = build_codec(SKEWED_IDS)
    n_tokens = len(SKEWED_IDS)
    stream, checkpoints = codec.encode(SKEWED_IDS)
    # Deliberately corrupt the stream by zeroing its first 40 bytes.
    corrupted = bytes(40) + stream[40:]
    with pytest.raises(CorruptBlockError):
        codec.decode(corrupted, checkpoints, n_tokens, range(10))
    assert np.array_equal(
        codec.decode(corrupted, checkpoints, n_tokens, range(60_000, n_tokens)),
        SKEWED_IDS[60_000:],
    )


def test_edge_case_rows_round_trip_in_order_across_sorted_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 37 % 101, generate_text(i, 30)) for i in range(101)),
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path(),
        end_id=1,
        block_tokens=500,
    )

    result_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in result_rows) == sort_rows(
        get_reference_token_ids(rows)
    )
    assert [row.start for row in result_rows] == np.cumsum(
        [0, *(row.n_tokens for row in result_rows[:-1])]
    ).tolist()
    ordered_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.doc_id for row in result_rows] == ordered_ids
    files = sorted(Path(tmp_path, "blocks").glob("*.parquet"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in doc_ids
    ] == ordered_ids

    filtered_rows = (
        read_token_files(spark, str(tmp_path), between=(17, 42))
        .orderBy("start")
        .collect()
    )
    assert filtered_rows == [row for row in result_rows if row.doc_id in range(17, 43)]


def test_empty_table_writes_empty_files_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path(), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path(), end_id=1
        )


def test_round_trip_query_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, ids in sorted(get_reference_token_ids(read_document_texts("sf0.001"))):
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sort_rows(
        queries.token_file_round_trip(spark, get_data_dir("sf0.001")).collect()
    ) == sort_rows(expected)
