import pytest

from ledgerlight.llm import queries
from ledgerlight.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from ledgerlight.sources.dataset import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import get_data_dir

# Synthetic test languages. The first two have overlapping alphabets.
ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cc": "абвгдежзик"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_multilingual_text(**word_counts: int) -> str:
    return " ".join(
        generate_text(("sample", lang), count, ALPHABETS[lang])
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(lang, 3000, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    rows += [
        (2, generate_text(2, 50), None),
        (None, None, "aa"),
        (3, "12 34", "digits"),
    ]
    return train_language_model(documents(spark, rows, LABELLED_SCHEMA))


def test_learns_only_labels_with_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 140, "aa": 60},
        {"cc": 100, "aa": 60, "bb": 40},
        {"aa": 2000, "cc": 1},
    ]
    rows = [
        (doc_id, generate_multilingual_text(**word_counts))
        for doc_id, word_counts in enumerate(mixtures)
    ]
    predictions = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    expected = [
        {"aa": 1},
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.5, "aa": 0.3, "bb": 0.2},
        {"aa": 1},
    ]
    assert [dict(row.languages) for row in predictions] == [
        pytest.approx(proportions, abs=0.03) for proportions in expected
    ]
    assert [(row.lang_pred, row.score) for row in predictions] == [
        pytest.approx(row.languages[0]) for row in predictions
    ]


def test_handles_edge_cases_ties_and_non_alphabetic_text(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 = 15 😀"),
        (2, "abc абв " * 50),
        (3, "abc 1 2 3"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    has_letter = [(doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(has_letter)
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    scores = {row.doc_id: row.score for row in predictions}
    assert (scores[2], scores[3]) == pytest.approx((0.5, 0.25), abs=0.01)


def test_filter_keeps_target_languages_and_preserves_columns(spark, model):
    rows = [
        (1, generate_multilingual_text(aa=50)),
        (None, generate_multilingual_text(aa=9)),
        (2, generate_multilingual_text(cc=50)),
        (3, generate_multilingual_text(aa=50, bb=50)),
        (4, None),
    ]
    filtered = filter_by_language(documents(spark, rows), model, wanted=["aa", "bb"])
    assert sort_rows(filtered.collect()) == sort_rows(
        documents(spark, rows[:2]).collect()
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        documents(spark, [(1, "abc")]), empty_model
    ).collect() == [(1, "und", 0.0, [])]


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    labels = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out)
