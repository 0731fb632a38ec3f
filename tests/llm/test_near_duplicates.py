import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlight.llm import near_duplicates
from ledgerlight.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ledgerlight.llm.similarity_sketch import sketch
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
)


def find_near_duplicates_brute_force(rows, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (
            overlap := len(shingle_sets[i] & shingle_sets[j])
        ):
            if 100 * overlap >= 80 * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), min(
            member_ids, default=None
        ) == doc_id


def groups(spark, rows, width=4):
    return sort_rows(
        group_near_duplicates(documents(spark, rows), width)
        .drop("fingerprint")
        .collect()
    )


@pytest.mark.parametrize("unit", [1, 10, 400])
def test_sketch_has_no_empty_bins_and_estimates_jaccard_similarity(unit):
    hashes = (
        np.random.default_rng(unit)
        .integers(2**63, size=(200, 3 * unit))
        .astype(np.uint64)
    )
    offsets = np.arange(201) * 2 * unit
    left_sketches, right_sketches = (
        sketch(sets.ravel(), offsets, 128)
        for sets in (hashes[:, :-unit], hashes[:, unit:])
    )
    assert left_sketches.max() < np.iinfo(np.uint64).max
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(2 / 9 / 128)


def test_handles_edge_cases_short_texts_and_exact_threshold(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two  WORDS"),
        (2, "two words"),
        (3, "two words more"),
        (4, "É"),
        (5, "é"),
    ]
    rows += [
        (6, generate_text(6, 13)),
        (7, generate_text(6, 11)),
        (8, generate_text(8, 103)),
        (9, generate_text(8, 82)),
        (10, generate_text("long", 39_000)),
    ]
    actual = groups(spark, rows)
    assert actual == sort_rows(find_near_duplicates_brute_force(rows, 4))
    assert {
        doc_id: canonical_id
        for doc_id, _, canonical_id, is_canonical in actual
        if not is_canonical
    } == {2: 1, 7: 6, 902: 10, None: 903}


def test_skewed_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_NODES", 8)
    rng = random.Random(1)
    original = generate_text("original", 120)
    passage = generate_text("passage", 100)
    texts = [
        replace_words(original, *rng.sample(range(120), rng.randint(1, 7)))
        for _ in range(150)
    ]
    # Pairs that match only each other, with little more overlap than they have with the rest of the bucket.
    texts += [
        replace_words(
            replace_words(original, 10, 30, 50, 70, mark=n // 2), 90, 100, 110, mark=n
        )
        for n in range(40)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(5, 60))}" for seed in range(100)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)) + texts[:1] * 100))
    assert groups(spark, rows) == sort_rows(find_near_duplicates_brute_force(rows, 4))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (950, replace_words(generate_text("first", 30), 0)),
        (1, generate_text("second", 29)),
    ]
    duplicate_rows = {
        (None, generate_text("twice", 40)),
        (904, generate_text("second", 30)),
        rows[-2],
    }
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert sort_rows(deduplicated.collect()) == sort_rows(
        documents(spark, set(rows) - duplicate_rows).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, []) == []
