import hashlib
import random
import re
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgerlight.llm import queries, repeated_passages, suffix_shards
from ledgerlight.llm.repeated_passages import remove_repeated_passages
from ledgerlight.llm.suffix_shards import ShardLevel, shard_texts, plan_levels
from ledgerlight.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_document_texts,
)
from tests.support import get_data_dir


def remove_passages_brute_force(rows, length=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + length]] < doc_id
            ):
                keep_mask[start : start + length] = bytes(length)
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(text, keep_mask))


def run_passage_removal(spark, rows, **options):
    result_rows = remove_repeated_passages(documents(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"a" * 700,
        b"\0" * 99,
        b"abcab" * 150 + b"\0",
        generate_text(1, 60).encode() * 3,
        random.Random(1).randbytes(900),
    ],
    ids=["single", "one letter", "zeros", "periodic", "repeated prose", "random"],
)
def test_sorts_suffixes_regardless_of_common_prefix_length(text):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_suffixes=50)
    buckets = list(sorter.sorted_buckets(np.arange(len(text)), 45))
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert [start for bucket, _ in buckets for start in bucket] == suffix_array
    matches = [
        (bucket[i - 1], bucket[i])
        for bucket, match_indices in buckets
        for i in match_indices
    ]
    expected = [
        (a, b)
        for a, b in pairwise(suffix_array)
        if text[a : a + 45] == text[b : b + 45]
    ]
    assert [pair for pair in matches if max(pair) + 45 <= len(text)] == expected


def test_sharding_assigns_each_suffix_once_and_colocates_equal_substrings(monkeypatch):
    monkeypatch.setattr(suffix_shards, "_BATCH_BYTES", 700)
    texts = [
        generate_text(1, 300),
        "short",
        "z" * 900,
        "shifted " + generate_text(1, 300),
    ]
    batch = pa.record_batch({"doc_id": range(4), "variant": [0] * 4, "text": texts})
    levels = [ShardLevel(14, range(8), crowded=b"\x0f"), ShardLevel(50, range(8, 16))]
    assigned, partition_by_substring = [], {}
    for chunk in pa.Table.from_batches(shard_texts([batch], levels, 50)).to_pylist():
        assert chunk["shard"] >= 4
        for start in range(len(chunk["text"]) - 49):
            partition = chunk["shard"], chunk["part"]
            assert (
                partition_by_substring.setdefault(
                    chunk["text"][start : start + 50], partition
                )
                == partition
            )
            assigned.append((chunk["doc_id"], chunk["position"] + start))
    assert sorted(assigned) == [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - 49)
    ]


def test_duplicate_requires_fifty_byte_match_in_single_earlier_document(spark):
    text = generate_text(1, 40)[:100]
    rows = [
        (1, text[:60]),
        (2, text[60:]),
        (3, f"<{text[:50]}>"),
        (4, f"<{text[1:50]}|"),
        (5, text[30:90]),
    ]
    assert [
        (doc_id, spans)
        for doc_id, _, spans, _ in run_passage_removal(spark, rows)
        if spans
    ] == [(3, [(1, 51)])]


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, generate_text("second", 30) + generate_text("long", 900)),
        (904, generate_text("long", 20)),
        (1, "é" * 90),
    ]
    rows += [(2, "a" + "é" * 25 + "è"), (3, generate_text("self", 20) * 2)]
    assert run_passage_removal(spark, rows) == sort_rows(
        remove_passages_brute_force(rows)
    )


def test_skewed_passages_add_shard_levels_and_match_brute_force(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 3)} {generate_text('hot', 12)} {generate_text(-doc_id, 3)}",
        )
        for doc_id in range(1, 900)
    ]
    levels = plan_levels(
        documents(spark, rows).selectExpr("doc_id", "text", "0L AS variant"), 50, 20_000
    )
    assert len(levels) > 1
    assert run_passage_removal(spark, rows, shard_bytes=20_000) == sort_rows(
        remove_passages_brute_force(rows)
    )


def test_custom_passage_length_and_empty_table(spark):
    rows = [(doc_id, generate_text(doc_id % 3, 6, "ab")) for doc_id in range(6)]
    assert run_passage_removal(spark, rows, length=14, shard_bytes=300) == sort_rows(
        remove_passages_brute_force(rows, 14)
    )
    assert run_passage_removal(spark, []) == []


def test_passage_dedup_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_passages_brute_force(
            read_document_texts("sf0.001")
        )
    ]
    assert sort_rows(
        queries.passage_dedup(spark, get_data_dir("sf0.001")).collect()
    ) == sort_rows(expected)


def test_duplicates_across_batches_are_removed_without_extra_sorting(monkeypatch):
    text, sort_input_sizes = generate_text(1, 200), []

    def counting_sorter(data):
        sort_input_sizes.append(len(data))
        return SuffixSorter(data)

    def find_duplicates(doc_ids):
        sort_input_sizes.clear()
        batches = [
            pa.record_batch({"doc_id": [doc_id], "variant": [0], "text": [text]})
            for doc_id in doc_ids
        ]
        packed_batches = repeated_passages._pack(
            batches, [ShardLevel(14, range(1))], 50
        )
        spans = pa.Table.from_batches(
            repeated_passages._search_shards(packed_batches, 50, 1 << 20)
        ).to_pylist()
        removed = {
            (row["doc_id"], row["position"] + offset)
            for row in spans
            for offset in range(row["size"])
        }
        return removed, sum(sort_input_sizes)

    monkeypatch.setattr(repeated_passages, "SuffixSorter", counting_sorter)
    _, baseline_bytes = find_duplicates([1])
    assert find_duplicates([3, 1, 2]) == (
        {(doc_id, offset) for doc_id in (2, 3) for offset in range(len(text))},
        baseline_bytes,
    )
