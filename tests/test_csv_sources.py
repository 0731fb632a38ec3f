import csv
import gzip
import io
import json
import random
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F

from ledgerlight.schema import AMOUNT, KNOWN_SOURCES, MAPPED_SOURCES
from ledgerlight.sources.csv_feed import read_csv_feed
from ledgerlight.sources.landed_files import (
    check_headers,
    read_landing_folder,
    scan_files,
)
from ledgerlight.sources.queries import csv_scan, header_contract_check
from ledgerlight.staging.extract import extract_states
from ledgerlight.staging.records import stage
from ledgerlight.storage.scratch import materialize
from tests.support import get_data_dir, create_df, read_landed_records, rows_of

# Synthetic and deliberately malformed: ragged records, an empty line and an invalid UTF-8 byte.
MESSY_CSV = (
    b"Record_ID,Recipient_City,Number_of_Payments_Included_in_Total_Amount\n"
    b'007,"Comma, ""quote""\nand break",1\n'
    b"\n"
    b'2,"ends in backslash\\",2,surplus\n'
    b"3\n"
    b"4, bad \xff byte ,"
)
MESSY_COLUMNS = (
    "feed_seq",
    "record_id",
    "recipient_city",
    "number_of_payments_included_in_total",
)
MESSY_ROWS = [
    (1, "007", 'Comma, "quote"\nand break', "1"),
    (2, "2", "ends in backslash\\", "2"),
    (3, "3", None, None),
    (4, "4", " bad \ufffd byte ", ""),
]


def landed(spark, *files):
    rows = [(file_id, *file) for file_id, file in enumerate(files, 1)]
    return create_df(spark, "file_id long, file_name string, content binary", rows)


def generate_malformed_csv(seed: int, size: int) -> str:
    """Generate random synthetic CSV text, much of it with malformed quoting."""
    return "".join(random.Random(seed).choices([*'"",,,a é😀\\\n', "\r\n"], k=size))


def parse_with_csv_module(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@pytest.mark.parametrize("block_size", [1, 1 << 20])
def test_scans_plain_and_gzip_landed_files(spark, block_size):
    files_df = landed(
        spark,
        ("a.csv", MESSY_CSV),
        ("b.csv.gz", gzip.compress(MESSY_CSV)),
        ("c.csv.gz", b""),
        ("d.csv", b"id\n"),
    )
    records_df = scan_files(files_df, block_size=block_size)
    assert rows_of(records_df, "file_id", *MESSY_COLUMNS) == [
        (file_id, *row) for file_id in (1, 2) for row in MESSY_ROWS
    ]


def test_each_file_is_parsed_with_its_own_header(spark):
    duplicate_column_csv = b"RECIPIENT_STATE,Extra,record_id,Record_Id\nTX,e,lost,1"
    files_df = landed(
        spark, ("a.csv", duplicate_column_csv), ("b.csv", b"record_id\n2")
    )
    records_df = (
        scan_files(files_df)
        .select("record_id", "recipient_state", "unknown_fields")
        .orderBy("file_id")
    )
    assert [tuple(row) for row in records_df.collect()] == [
        ("1", "TX", {"extra": "e"}),
        ("2", None, None),
    ]


def test_raw_payload_of_flagged_record_contains_only_its_source_fields(spark):
    files_df = landed(
        spark,
        (
            "a.csv",
            f"Record_ID,Extra,{AMOUNT},Recipient_City,Recipient_State\n 1,e,-5,".encode(),
        ),
    )
    payload = stage(scan_files(files_df)).first()["raw_payload"]
    assert json.loads(payload) == {
        "record_id": " 1",
        "extra": "e",
        AMOUNT: "-5",
        "recipient_city": "",
    }


def test_raw_payload_keeps_last_present_value_for_duplicate_columns(spark):
    text = f"record_id,{AMOUNT},Recipient_City,Extra,recipient_city,extra\n1,-5,a,b\n2,-5,a,b,,d,surplus\n3,-5"
    staged_rows = rows_of(
        stage(scan_files(landed(spark, ("a.csv", text.encode())))),
        "record_id",
        "raw_payload",
    )
    assert [json.loads(payload) for _, payload in staged_rows] == [
        {"record_id": "1", AMOUNT: "-5", "recipient_city": "a", "extra": "b"},
        {"record_id": "2", AMOUNT: "-5", "recipient_city": "", "extra": "d"},
        {"record_id": "3", AMOUNT: "-5"},
    ]


def test_header_check_on_edge_case_files(spark):
    loadable_csv = f"zeta,record_id,Alpha,recipient_state,alpha,{AMOUNT}\n".encode()
    result_df = check_headers(
        landed(spark, ("a.csv", MESSY_CSV), ("b.csv", b""), ("c.csv", loadable_csv)),
        block_size=1,
    )
    assert rows_of(result_df.drop("missing_columns")) == [
        (1, 3, "", 1, 1, False),
        (2, 0, "", 0, 0, False),
        (3, 6, "alpha,zeta", 0, 0, True),
    ]


def test_csv_scan_matches_csv_module(spark):
    scanned_df = csv_scan(spark, get_data_dir("sf0.1"))
    expected = []
    for file_id, (header, *records) in read_landed_records(
        get_data_dir("sf0.1")
    ).items():
        for feed_seq, record in enumerate(records, 1):
            values = dict(zip(header, record))
            selected_values = [
                values.get(name) or None for name in scanned_df.columns[2:-1]
            ]
            expected.append(
                (
                    file_id,
                    feed_seq,
                    *selected_values,
                    sum(map(bool, record[: len(header)])),
                )
            )
    assert rows_of(scanned_df) == expected


def test_header_check_matches_csv_module(spark):
    expected = [
        (
            file_id,
            len(header),
            ",".join(sorted(set(MAPPED_SOURCES.values()) - set(header))),
            ",".join(sorted(set(header) - set(KNOWN_SOURCES))),
            sum(len(record) < len(header) for record in records),
            sum(len(record) > len(header) for record in records),
            {"record_id", "recipient_state", AMOUNT} <= set(header),
        )
        for file_id, (header, *records) in read_landed_records(
            get_data_dir("sf0.1")
        ).items()
    ]
    assert rows_of(header_contract_check(spark, get_data_dir("sf0.1"))) == expected


@pytest.mark.parametrize(
    "read",
    [read_csv_feed, lambda spark, path: scan_files(read_landing_folder(spark, path))],
)
def test_both_folder_readers_return_same_feed(spark, tmp_path, read):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbf" + MESSY_CSV)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(MESSY_CSV))
    (tmp_path / "C.CSV").write_bytes(MESSY_CSV)
    (tmp_path / "D.CSV.GZ").write_bytes(gzip.compress(MESSY_CSV))
    expected = [(file_id, *row) for file_id in (1, 2, 3, 4) for row in MESSY_ROWS]
    assert rows_of(read(spark, str(tmp_path)), "file_id", *MESSY_COLUMNS) == expected


def test_read_across_many_input_splits_matches_csv_module(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    columns = ("record_id", "recipient_city", "recipient_state")
    # Synthetic data: line breaks fall all around the split boundaries, and one record spans several splits.
    valid_records = [
        (str(n), generate_malformed_csv(n, n % 9), generate_malformed_csv(-n, n % 7))
        for n in range(1000)
    ] + [('a "line"\n' * 2000,)]
    texts = [
        f'\n\r\n"A\nb",Record_ID,Recipient_City,RECORD_ID\n1,5" needle,"l1\nl2",6" tube\n{generate_malformed_csv(1, 30_000)}x'
    ]
    for line_ending in ("\n", "\r\n"):
        csv.writer(text := io.StringIO(), lineterminator=line_ending).writerows(
            [columns, (), *valid_records]
        )
        texts.append(text.getvalue())
    texts.append("Record_ID\n" + "".join(f"{n}\n" for n in range(3000)))

    expected = []
    for file_id, text in enumerate(texts, 1):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        header, *records = parse_with_csv_module(text)
        rows = (dict(zip_longest(map(str.lower, header), record)) for record in records)
        expected += [
            (file_id, feed_seq, *map(row.get, columns))
            for feed_seq, row in enumerate(rows, 1)
        ]
    assert expected[0] == (1, 1, '6" tube', "l1\nl2", None)
    assert (
        rows_of(read_csv_feed(spark, str(tmp_path)), "file_id", "feed_seq", *columns)
        == expected
    )


def test_filter_stores_only_matching_rows_and_preserves_feed_seq(spark, tmp_path):
    (tmp_path / "a.csv").write_text("record_id,recipient_state\n1,NY\n2,TX\n")
    (tmp_path / "b.csv").write_text("recipient_state,record_id\nTX,3\n")
    filtered_df = read_csv_feed(
        spark, str(tmp_path), keep=F.col("recipient_state") == "TX"
    )
    stored_df = spark.read.parquet(*filtered_df.inputFiles())
    assert rows_of(stored_df, "file_id", "feed_seq", "record_id") == [
        (1, 2, "2"),
        (2, 1, "3"),
    ]


def test_extract_never_writes_records_from_other_states(
    spark, tmp_path, monkeypatch, caplog
):
    materialized_rows = []

    def materialize_spy(df):
        stored_df = materialize(df)
        materialized_rows.extend(stored_df.collect())
        return stored_df

    monkeypatch.setattr("ledgerlight.sources.csv_feed.materialize", materialize_spy)
    caplog.set_level("INFO", "ledgerlight")
    source_path = tmp_path / "a.csv"
    records = [
        'ZZ,"unwanted\nunwanted",CA',
        'ZZ,"two\nlines",tx',
        "TX,unwanted, TX",
        'ZZ,5" needle,TX',
        "ZZ,,TX",
    ]
    source_path.write_text(
        "\n".join(["Recipient_State,Recipient_City,Recipient_State", *records])
    )
    extract_df = extract_states(
        spark, str(source_path), ("TX", "ny"), str(tmp_path / "extract")
    )
    assert rows_of(extract_df, "feed_seq", "recipient_city") == [
        (2, "two\nlines"),
        (4, '5" needle'),
        (5, None),
    ]
    assert set(extract_df.columns) > set(KNOWN_SOURCES)
    assert materialized_rows and "unwanted" not in str(materialized_rows)
    assert "Read 5 records and kept 0 of NY, 3 of TX" in caplog.text


def test_unclosed_quote_exceeding_max_record_bytes_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text('record_id\n1\n"2\n' + "3\n" * 100)
    with pytest.raises(ValueError, match="Record 2 of file 1"):
        read_csv_feed(spark, str(tmp_path), max_record_bytes=100)
