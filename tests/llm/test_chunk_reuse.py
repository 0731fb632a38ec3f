import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlight.llm import queries
from ledgerlight.llm import tokenizer as batch_tokenizer
from ledgerlight.llm.chunk_reuse import decode_documents, encode_documents, split_chunks
from ledgerlight.llm.tokenizer import BatchTokenizer, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_document_texts,
)
from tests.support import get_data_dir

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "　",
    "'s",
    "'",
    "ll",
    ".",
    ",",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "the",
    "ing",
    "A",
    "12",
    "e",
    "́",
    "̣",
    "ᄀ",
    "ᅡ",
    "Σ",
    "İ",
    "😀",
    "мир",
]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 400)))
        for _ in range(count)
    ]
    return [
        *random_texts,
        generate_text(1, 900).replace(" ", ""),
        "a" * 3000,
        "".join(rng.choices(" \n ", k=2000)) + "x",
    ]


def encode_with_reference(rows, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def assert_encoding_matches_reference(tokenizer_json):
    texts = generate_adversarial_texts(150)
    encoder = BatchTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:100], texts[50:], texts[:9]):
        actual = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("memo_bytes", [0, 1 << 20])
def test_memoized_encoding_matches_reference(monkeypatch, name, memo_bytes):
    monkeypatch.setattr(batch_tokenizer, "_MEMO_BYTES", memo_bytes)
    assert_encoding_matches_reference(Path(tokenizer_path(name)).read_text())


def test_encodes_whole_texts_when_tokenizer_does_not_split_on_words():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encoding_matches_reference(tokenizer.to_str())


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 3000, "abcdé😀")
    texts = [passage, "", f"{generate_text(2, 77)} {passage} {generate_text(3, 5)}"]
    standalone, empty, embedded = split_chunks(pa.array(texts), 256)
    assert [
        b"".join(chunks).decode() for chunks in (standalone, empty, embedded)
    ] == texts
    assert len(standalone) > 20 and set(standalone[2:-1]) <= set(embedded)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunk_boundary_repair_matches_reference_on_adversarial_and_edge_cases(
    spark, name
):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_adversarial_texts(400))]
    actual = encode_documents(
        documents(spark, rows), tokenizer_path(name), decode=True, chunk_bytes=64
    )
    assert sort_rows(actual.drop("reused_bytes").collect()) == sort_rows(
        encode_with_reference(rows, name)
    )


@pytest.mark.parametrize(
    ("shared_bytes", "least", "most"), [(1 << 20, 11_000, 14_000), (3000, 1500, 3000)]
)
def test_reuses_shared_chunks_up_to_size_limit_without_changing_results(
    spark, shared_bytes, least, most
):
    rows = [
        (doc_id, f"{generate_text(doc_id, 50)} {generate_text('shared', 2000)}")
        for doc_id in range(3)
    ]
    encoded = encode_documents(
        documents(spark, rows),
        tokenizer_path(),
        chunk_bytes=256,
        shared_bytes=shared_bytes,
    )
    actual = encoded.join(
        decode_documents(encoded, tokenizer_path()), "doc_id"
    ).collect()
    assert sort_rows((*row[:3], row.decoded) for row in actual) == sort_rows(
        encode_with_reference(rows, TOKENIZERS[0])
    )
    assert all(least < row.reused_bytes <= most for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(documents(spark, []), tokenizer_path(), decode=True).collect()
        == []
    )


def test_bpe_round_trip_matches_reference(spark):
    expected = [
        (
            doc_id,
            num_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, num_tokens, ids, decoded in encode_with_reference(
            read_document_texts("sf0.001"), TOKENIZERS[0]
        )
    ]
    actual = queries.bpe_round_trip(spark, get_data_dir("sf0.001")).drop("reused_bytes")
    assert sort_rows(actual.collect()) == sort_rows(expected)
