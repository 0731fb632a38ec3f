import pytest

import corpus_pipeline
from ledgerlight.storage.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tests.support import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(
        spark, "item_id long, text string", [(1, generate_text("question", 20))]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = [
        *(
            (doc_id, f"{generate_text(doc_id, 80)}\nall rights reserved")
            for doc_id in range(1, 13)
        ),
        *EDGE_CASE_ROWS,
    ]
    texts += [
        (20, "12 34 56"),
        (21, "all rights reserved"),
        (22, replace_words(generate_text(3, 80), 40)),
    ]
    texts += [(23, f"{generate_text(23, 500)} {generate_text('question', 20)}")]
    rows = [
        (doc_id, text, doc_id and "en", doc_id and f"site {doc_id}", len(text or ""))
        for doc_id, text in texts
    ]
    docs = input_docs = documents(spark, rows, SCHEMA)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in previous_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert dropped_ids == {
        "language_id": {-7, 20, 900, 901, None},
        "line_dedup": {21},
        "near_dedup": {22, 903, None},
        "decontamination": {23},
    }
    assert docs.filter("doc_id = 5").select("text", "n_chars").collect() == [
        (generate_text(5, 80), len(generate_text(5, 80)))
    ]
    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokenized_rows) == docs.count()
    (decoded,) = (row.decoded for row in tokenized_rows if row.doc_id == 5)
    assert decoded.replace(" ", "").replace("</w>", " ").strip() == generate_text(5, 80)


def test_strip_boilerplate_keeps_one_copy_of_syndicated_article(spark, folder):
    article = f"{generate_text('opening', 40)}\n{generate_text('ending', 40)}"
    docs = documents(
        spark,
        [(n, article, "en", f"site {n}", len(article)) for n in range(7, 40)],
        SCHEMA,
    )
    result_df = corpus_pipeline.strip_boilerplate(spark, docs, folder)
    assert result_df.select("doc_id", "text", "n_chars").collect() == [
        (7, article, len(article))
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(None,) * 5] * 2, [(None, 0, b"", "")])],
    ids=["no rows", "only nulls"],
)
def test_pipeline_handles_empty_and_all_null_input(spark, folder, rows, expected):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == expected
