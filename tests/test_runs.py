from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlight.__main__ import main
from ledgerlight.model.star import StarModel
from ledgerlight.plans import full_run, queries
from ledgerlight.plans.audited_loads import load_slice, apply_slice_revisions
from ledgerlight.plans.full_run import load_landed_source, revise, run
from ledgerlight.plans.history import RunJournal, check_log, model_is_current, run_log
from ledgerlight.plans.quarantine import (
    RowCountMismatchError,
    quarantine_table,
    rejected_revisions,
    reconcile_row_counts,
)
from ledgerlight.schema import AMOUNT
from ledgerlight.sources.dataset import read_table
from ledgerlight.staging.load import append_staging
from ledgerlight.staging.queries import flagged_source_trace
from ledgerlight.staging.slicing import PILOT_SLICE, StateSlice
from tests.support import (
    get_data_dir,
    feed,
    read_landed_records,
    get_reference_sql_result,
    make_revision,
    rows_of,
)


def create_feed_dir(
    path: Path, rows: list[dict], states: set[str] | None = None
) -> str:
    """Create a data directory for a run's SQL, using the given rows as the feed, optionally filtered by state."""
    path.mkdir()
    filtered_rows = [
        row
        for row in rows
        if states is None or (row.get("recipient_state") or "").upper() in states
    ]
    for table in ("payment_feed", "prior_feed", "payment_revisions"):
        schema = pq.read_schema(f"{get_data_dir('sf0.01')}/{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(
                filtered_rows if table == "payment_feed" else [], schema
            ),
            path / f"{table}.parquet",
        )
    return str(path)


@pytest.fixture(scope="module")
def published():
    return pq.read_table(f"{get_data_dir('sf0.01')}/payment_feed.parquet").to_pylist()


def test_flagged_records_are_traced_to_source_file_fields(spark, tmp_path):
    source_records = [
        (file_id, record_number, dict(zip(header, record)))
        for file_id, (header, *records) in read_landed_records(
            get_data_dir("sf0.1")
        ).items()
        for record_number, record in enumerate(records, 1)
    ]
    rows = [
        {**fields, "feed_seq": feed_seq}
        for feed_seq, (_, _, fields) in enumerate(source_records)
    ]
    flagged_records = get_reference_sql_result(
        create_feed_dir(tmp_path / "landed", rows),
        "row_flags",
        "record_id, feed_seq, dq_flags",
    )
    expected = [
        (record_id, name, value, flags, *source_records[feed_seq][:2])
        for record_id, feed_seq, flags in flagged_records.to_numpy()
        for name, value in source_records[feed_seq][2].items()
    ]
    assert expected
    assert rows_of(flagged_source_trace(spark, get_data_dir("sf0.1"))) == sorted(
        expected
    )


def test_empty_staging_is_reported_as_failure(spark, tmp_path, published):
    result_df = queries.reuse_staging_run(
        spark, create_feed_dir(tmp_path / "slice", published, {"WY"})
    )
    assert rows_of(result_df) == [
        ("failed", 0, "staging is empty", None, None, None, None, None)
    ]


@pytest.mark.parametrize(
    ("row", "check", "written"),
    [
        ({"recipient_state": "tx"}, "staging.state in selected", {"staging"}),
        (
            {"recipient_state": "TX", "program_year": "2012"},
            "final.payment count",
            {"staging", "payment"},
        ),
    ],
)
def test_failed_quality_gate_blocks_downstream_writes(
    spark, warehouse, output_dir, row, check, written
):
    with pytest.raises(ValueError, match=check):
        run(feed(spark, row), warehouse, output_dir, PILOT_SLICE)
    assert {
        name for name in ("staging", "payment") if Path(warehouse.path, name).exists()
    } == written
    assert not Path(output_dir).exists()


def test_quarantine_accounts_for_every_row(spark, warehouse, output_dir):
    rows = [
        {"id": " ", "amount": "x"},
        {"id": "a", "amount": "x"},
        {"id": "a"},
        {"id": " a"},
    ]
    feed_df = feed(spark, *rows, {"id": "b", "amount": "-1"}, {"id": "b"})
    run(feed_df, warehouse, output_dir, quarantine=True)
    assert rows_of(
        quarantine_table(warehouse).read(), "feed_seq", "record_id", "outcome"
    ) == [
        (1, " ", "no_record_id"),
        (2, "a", "no_amount"),
        (4, " a", "repeat"),
        (5, "b", "rejected"),
        (6, "b", "repeat"),
    ]
    assert check_log(warehouse).read().count() == 16
    with pytest.raises(RowCountMismatchError):
        reconcile_row_counts(warehouse, rows_read=3)


def test_run_with_quarantine_still_fails_on_missing_reports(
    spark, warehouse, output_dir, monkeypatch
):
    monkeypatch.setattr(full_run, "export_reports", lambda *_: None)
    with pytest.raises(ValueError, match="outputs present"):
        run(feed(spark, {}), warehouse, output_dir, quarantine=True)


def test_run_without_slice_accounts_for_every_landed_record(
    spark, warehouse, output_dir
):
    data_dir = get_data_dir("sf0.01")
    run(
        load_landed_source(read_table(spark, data_dir, "feed_files")),
        warehouse,
        output_dir,
        quarantine=True,
    )
    record_count = sum(len(rows) - 1 for rows in read_landed_records(data_dir).values())
    assert (
        warehouse.payment.read().count() + quarantine_table(warehouse).read().count()
        == record_count
    )
    assert rows_of(run_log(warehouse).read(), "states", "max_records", "rows_read") == [
        (None, None, record_count)
    ]


def test_run_log_counts_reconcile_and_revisions_reuse_state_filter(spark, warehouse):
    texas = {"recipient_state": "tx"}
    ohio = {"recipient_state": "OH"}
    rows = [{"id": "a", "amount": amount, **texas} for amount in ("x", "2", "3")]
    feed_df = feed(spark, *rows, texas, ohio, {"recipient_state": " TX"}, {})
    load_slice(RunJournal(warehouse), feed_df)
    load_slice(RunJournal(warehouse), feed_df, StateSlice(("TX", "NY"), 6))
    revisions = [make_revision(1, "a", "5", day=2, **texas)] * 2 + [
        make_revision(2, "a", "90", day=3, **ohio)
    ]
    revisions += [
        make_revision(3, "b", "7", **texas),
        make_revision(4, None, "1", **texas),
    ]
    apply_slice_revisions(RunJournal(warehouse), feed(spark, *revisions))
    apply_slice_revisions(
        RunJournal(warehouse), feed(spark, make_revision(5, "a", "60", day=1, **texas))
    )
    assert rows_of(
        run_log(warehouse).read().drop("staging_version", "run_id", "written_at")
    ) == [
        (1, "load", None, None, 7, 0, 0, 1, 5, 1, 5, 6),
        (2, "load", ["NY", "TX"], 6, 7, 3, 1, 1, 1, 1, 1, 2),
        (3, "revise", ["NY", "TX"], None, 5, 1, 0, 1, 2, 1, 2, 12),
        (4, "revise", ["NY", "TX"], None, 1, 0, 0, 0, 0, 1, 2, 12),
    ]


def test_revise_respects_slice_and_writes_only_changed_payments(
    spark, warehouse, output_dir
):
    texas = {"recipient_state": "TX", "ndc_1": "x"}
    rows = ({"id": record_id, "profile": record_id, **texas} for record_id in "abc")
    run(feed(spark, *rows), warehouse, output_dir, StateSlice(("TX",)))
    original_files = set(warehouse.payment.read().inputFiles())
    revisions = [
        make_revision(1, "a", "5", ndc_2="y"),
        make_revision(2, "b", "-1"),
        make_revision(3, "d", "7", ndc_1="x"),
    ]
    revisions = [revision | {"recipient_state": "TX"} for revision in revisions]
    revise(
        feed(spark, *revisions, make_revision(4, "e", "9", recipient_state="CA")),
        warehouse,
        output_dir,
    )

    assert original_files < set(warehouse.payment.read().inputFiles())
    assert rows_of(warehouse.payment.read(), "record_id", "payment_amount") == [
        ("a", 5),
        ("c", 1),
        ("d", 7),
    ]
    assert rows_of(rejected_revisions(warehouse).read(), "record_id") == [("b",)]
    stored_dfs, rebuilt_dfs = vars(StarModel.read(warehouse)), vars(
        StarModel.from_staging(warehouse.staging.read())
    )
    for name in stored_dfs:
        assert rows_of(stored_dfs[name].drop("payment_product_id")) == rows_of(
            rebuilt_dfs[name].drop("payment_product_id")
        )
    assert len(set(rows_of(stored_dfs["payment_product"], "payment_product_id"))) == 3

    assert model_is_current(warehouse)
    append_staging(warehouse, feed(spark, {"id": "outside any run"}))
    assert not model_is_current(warehouse)


def test_cli_end_to_end(spark, tmp_path, capsys, caplog):
    source_path = tmp_path / "payments.csv"
    source_path.write_text(
        f"Record_ID,Recipient_State,{AMOUNT.title()}\n1,TX,11\n2,NY,25\n3,TX,32\n4,CA,47\n5,TX,50\n"
    )
    path_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "reports"),
    ]
    assert main(["run", "--reuse-staging", *path_args]) == 1
    assert (
        main(
            [
                "run",
                "--source",
                str(source_path),
                "--states",
                "tx",
                "--max-records",
                "2",
                *path_args,
            ]
        )
        == 0
    )
    assert "21.50" in capsys.readouterr().out
    assert "first 2 of the 3 rows of TX" in caplog.text
    assert "Read 5 rows: 2 outside, 1 over quota, 0 unusable, 2 stored" in caplog.text
    revisions_df = feed(spark, make_revision(1, "3", "-7", recipient_state="TX"))
    revisions_df.drop("feed_seq").write.parquet(str(tmp_path / "revisions"))
    assert main(["revise", str(tmp_path / "revisions"), "--strict", *path_args]) == 1
    totals_sql = f"SELECT concat((SELECT sum({AMOUNT}) FROM staging), ' and ', sum(payment_amount)) AS both FROM payment"
    assert main(["sql", totals_sql, *path_args[:2]]) == 0
    assert "4.00 and 43.00" in capsys.readouterr().out
    assert main(["revise", str(tmp_path / "revisions"), *path_args]) == 0
    assert main(["sql", totals_sql, *path_args[:2]]) == 0
    assert "4.00 and 11.00" in capsys.readouterr().out
    assert (
        main(
            [
                "extract",
                str(source_path),
                "--states",
                "ny",
                "CA",
                "--output",
                str(tmp_path / "extract"),
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "extract")["record_id"].to_pylist()) == [
        "2",
        "4",
    ]
    assert (
        main(
            [
                "query",
                "load_counts",
                get_data_dir("sf0.001"),
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 1
