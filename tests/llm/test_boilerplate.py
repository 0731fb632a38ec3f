import pytest

from ledgerlight.llm.boilerplate import find_cross_site_lines, remove_boilerplate
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("inline_lines", [0, 100], ids=["joined", "listed"])
def test_removes_only_lines_meeting_site_threshold(spark, inline_lines):
    changed = {
        (1, "menu\nstory\n\nown footer\ntwo sites\nmenu", "a"): (
            "story\n\nown footer\ntwo sites",
            2,
        ),
        (1, " menu\r\n\ntwo sites", "b"): ("\ntwo sites", 1),
        (None, "menu", None): ("", 1),
    }
    unchanged = [(2, "own footer\n", "a")] * 5 + [
        (doc_id, text, "c") for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (
            (doc_id, cleaned, source, *["extra"] * len(CONFLICTING_COLUMN_NAMES)),
            0 if text is None else text.count("\n") + 1,
            num_removed,
        )
        for (doc_id, text, source), (cleaned, num_removed) in [
            *changed.items(),
            *((row, (row[1], 0)) for row in unchanged),
        ]
    ]
    actual = remove_boilerplate(
        documents(spark, [*changed, *unchanged], SCHEMA), 3, inline_lines=inline_lines
    )
    assert sort_rows(
        (tuple(row.document), row.n_lines, row.n_removed) for row in actual.collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("inline_lines", [0, 100], ids=["joined", "listed"])
def test_spare_first_keeps_line_in_earliest_document(spark, inline_lines):
    cleaned_by_row = {
        (-1, "menu\nown words", "a"): "menu\nown words",
        (4, "menu\nreprint\nin two lines", "a"): "reprint\nin two lines",
        (5, "reprint\nin two lines\nwith a remark", "b"): "with a remark",
        (None, "menu\nreprint\nnobody's line", "c"): "",
        (None, "nobody's line", "d"): "",
        (6, None, None): None,
    }
    docs = documents(spark, [*cleaned_by_row] * 2, SCHEMA)
    actual = remove_boilerplate(docs, 2, spare_first=True, inline_lines=inline_lines)
    expected = [(doc_id, text) for (doc_id, _, _), text in cleaned_by_row.items()] * 2
    assert sort_rows(
        actual.select("document.doc_id", "document.text").collect()
    ) == sort_rows(expected)


def test_default_threshold_is_five_sites(spark):
    expected = [f"story {site}" + "\non four sites" * (site < 4) for site in range(5)]
    rows = [
        (site, f"{text}\nlicence footer", f"site {site}")
        for site, text in enumerate(expected)
    ]
    actual = remove_boilerplate(documents(spark, rows, SCHEMA))
    assert sorted(row.document.text for row in actual.collect()) == expected


def test_counts_are_exact_near_threshold_with_low_precision_sketches(spark):
    site_counts = [1, 20, *range(95, 106), 900]
    rows = [
        (site, "\n".join(f"line {n}" for n in site_counts if site < n), f"site {site}")
        for site in range(900)
    ]
    actual = find_cross_site_lines(
        documents(spark, rows * 2, SCHEMA), min_sites=100, precision=7
    ).collect()
    assert sorted(row.sites for row in actual if row.exact) == list(range(100, 106))
    assert [row.sites for row in actual if not row.exact] == [
        pytest.approx(900, rel=0.3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [], SCHEMA)).collect() == []
