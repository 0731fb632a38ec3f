import duckdb
import pytest

from ledgerlight.llm.decontamination import drop_contaminated, find_benchmark_items
from ledgerlight.plain_sql import load_plain_sql
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def items(spark, rows):
    return documents(spark, rows, "item_id long, text string")


def collect_contamination(spark, rows, benchmark, **options):
    matches = find_benchmark_items(
        documents(spark, rows), items(spark, benchmark), **options
    )
    return sort_rows(
        matches.select(
            "doc_id", "item_id", "item_shingles", "shared_shingles"
        ).collect()
    )


@pytest.mark.parametrize(
    "index_bytes", [1 << 26, 150_000], ids=["one index", "several passes"]
)
def test_detects_items_of_all_sizes_at_threshold_but_not_below(spark, index_bytes):
    sizes = dict(enumerate([5, 10, 15, 20, 30, 35, 60, 65, 125, 400] * 10))
    benchmark = [
        (item_id, generate_text(item_id, size + 4)) for item_id, size in sizes.items()
    ]

    def build_overlapping_text(item_id: int, num_shingles: int) -> str:
        return f"{generate_text(('before', item_id), 700)} {generate_text(item_id, num_shingles + 4)} {generate_text(('after', item_id), 300)}"

    rows = [
        (item_id, build_overlapping_text(item_id, size * 4 // 5))
        for item_id, size in sizes.items()
    ]
    rows += [
        (-1 - item_id, build_overlapping_text(item_id, size * 4 // 5 - 1))
        for item_id, size in sizes.items()
    ]
    expected = sort_rows(
        (item_id, item_id, size, size * 4 // 5) for item_id, size in sizes.items()
    )
    assert (
        collect_contamination(spark, rows, benchmark, index_bytes=index_bytes)
        == expected
    )


def test_detects_scattered_shingles_and_ignores_case_and_punctuation(spark):
    words = generate_text("item", 24).split()
    scattered_text = " ".join(
        f"{' '.join(words[start : start + 5])} {generate_text(start, 200)}"
        for start in range(20)
    )
    rows = [(1, scattered_text), (2, '"' + ",\n".join(words).upper() + '!"')]
    assert collect_contamination(spark, rows, [(7, " ".join(words))]) == [
        (1, 7, 20, 20),
        (2, 7, 20, 20),
    ]


def test_detects_short_items_inside_longer_texts(spark):
    benchmark = [
        (num_words, generate_text(num_words, num_words)) for num_words in range(1, 6)
    ]
    filler = generate_text("filler", 301)
    expected = []
    rows = [
        (0, " apart ".join(generate_text(3, 3).split())),
        (1, generate_text(4, 3)),
        (2, f"{filler} x{generate_text(1, 1)}"),
    ]
    for item_id, text in benchmark:
        for doc_text in (
            text,
            f"{text} {filler}",
            f"{filler} {text.upper()}!",
            f"{filler} {text} {filler}",
        ):
            expected.append((len(rows), item_id, 1, 1))
            rows.append((len(rows), doc_text))
    assert collect_contamination(spark, rows, benchmark) == sort_rows(expected)

    with duckdb.connect() as conn:
        conn.register(
            "documents", documents(spark, rows).select("doc_id", "text").toArrow()
        )
        conn.register(
            "benchmark", items(spark, benchmark).select("item_id", "text").toArrow()
        )
        assert sort_rows(
            row[:4] for row in conn.sql(load_plain_sql("benchmark_leaks")).fetchall()
        ) == sort_rows(expected)


def test_handles_edge_case_documents_and_items(spark):
    long_text_suffix = " ".join(generate_text("long", 40_000).split()[-14:])
    benchmark = [
        (1, None),
        (2, ""),
        (3, "Two words"),
        (4, long_text_suffix),
        *[(None, generate_text("twice", 14))] * 2,
    ]
    benchmark.append((5, generate_text("second", 14)))
    rows = [*EDGE_CASE_ROWS, (1, "two words."), (2, "more than these two words here")]
    expected_matches = [
        (1, 3, 1, 1),
        (902, 4, 10, 10),
        *[(903, None, 10, 10)] * 2,
        (None, None, 10, 10),
        (904, 5, 10, 10),
    ]
    expected_matches.append((2, 3, 1, 1))
    assert collect_contamination(spark, rows, benchmark) == sort_rows(expected_matches)

    contaminated_texts = (generate_text("twice", 40), generate_text("second", 30))
    clean_rows = [
        row
        for row in rows
        if row[0] not in (1, 2, 902) and row[1] not in contaminated_texts
    ]
    decontaminated = drop_contaminated(documents(spark, rows), items(spark, benchmark))
    assert sort_rows(decontaminated.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_empty_inputs_return_no_matches(spark):
    assert collect_contamination(spark, [], [(1, generate_text(1, 9))]) == []
    assert collect_contamination(spark, EDGE_CASE_ROWS, []) == []
