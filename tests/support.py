"""Shared test helpers."""

import csv
import gzip
import io
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlight.plain_sql import load_plain_sql
from ledgerlight.schema import AMOUNT, MAPPED_SOURCES
from ledgerlight.storage.tables import KeyedTable, Table

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
_COLUMN_ALIASES = {
    "id": "record_id",
    "amount": AMOUNT,
    "profile": "covered_recipient_profile_id",
}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a feed DataFrame with the rows in the given order.

    Row keys are staging column names or the aliases ``id``, ``amount`` and ``profile``.
    An omitted id or amount gets a valid default.
    """
    source_rows = []
    for feed_seq, row in enumerate(rows, 1):
        values = {"feed_seq": feed_seq, "id": str(feed_seq), "amount": "1", **row}
        source_rows.append(
            {
                (_COLUMN_ALIASES | MAPPED_SOURCES).get(name, name): value
                for name, value in values.items()
            }
        )
    columns = list(dict.fromkeys(name for row in source_rows for name in row))
    types = {
        "feed_seq": "long",
        "revision_seq": "long",
        "delivery_id": "long",
        "received_at": "timestamp",
    }
    schema_ddl = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in columns)
    return create_df(
        spark, schema_ddl, [[row.get(name) for name in columns] for row in source_rows]
    )


def create_large_feed(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Create a 2,002-row Parquet feed with synthetic 512-character cities. The last two rows duplicate the first two ids."""
    city_expr = " || ".join(f"sha2(string(id * 4 + {i}), 512)" for i in range(4))
    columns = (
        "id AS feed_seq",
        "string(id % 2000) AS record_id",
        f"'1' AS {AMOUNT}",
        f"{city_expr} AS recipient_city",
    )
    spark.range(2002, numPartitions=2).selectExpr(*columns).write.parquet(
        path := str(output_dir / "feed")
    )
    return spark.read.parquet(path)


def make_revision(
    seq: int,
    record_id: str | None,
    amount: str | None,
    day: int | None = 1,
    **overrides,
) -> dict:
    """Build a change record for ``feed``, published on the given day of August 2026."""
    return {
        "feed_seq": seq,
        "revision_seq": seq,
        "received_at": datetime(2026, 7, 1, tzinfo=UTC),
        "id": record_id,
        "amount": amount,
        "change_type": "CHANGE",
        "payment_publication_date": day and f"8/{day}/2026",
        **overrides,
    }


def simulate_crash_before(method_name: str, table_name: str) -> AbstractContextManager:
    """Simulate a job crash just before an ``append``, ``replace`` or ``upsert`` on the named table."""
    table_class = KeyedTable if method_name == "upsert" else Table
    original_method = getattr(table_class, method_name)

    def crash_or_write(table: Table, *args, **kwargs) -> None:
        if Path(table.path).name == table_name:
            raise InterruptedError
        original_method(table, *args, **kwargs)

    return patch.object(table_class, method_name, crash_or_write)


@contextmanager
def task_figures(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of task metrics summed over the stages run in the block. It is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if sc.statusTracker().getStageInfo(stage_id).isDefined():
            stage = sc.statusStore().lastStageAttempt(stage_id)
            for name in (
                "shuffleWriteBytes",
                "outputBytes",
                "outputRecords",
                "resultSize",
                "numCompleteTasks",
            ):
                metrics[name] += getattr(stage, name)()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def read_landed_records(data_dir: str) -> dict[int, list[list[str]]]:
    """Parse each landed file with Python's csv module and return its header and records, keyed by file id."""
    records_by_file = {}
    for file in sorted(
        pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist(),
        key=lambda file: file["file_id"],
    ):
        content = (
            gzip.decompress(file["content"])
            if file["file_name"].endswith(".gz")
            else file["content"]
        )
        text = io.StringIO(content.decode("utf-8", "replace"), newline="")
        header, *records = [record for record in csv.reader(text) if record] or [[]]
        records_by_file[file["file_id"]] = [
            [column.lower() for column in header],
            *records,
        ]
    return records_by_file


def query_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def get_reference_sql_result(
    data_dir: str, query_name: str, columns: str = "*"
) -> pd.DataFrame:
    """Run the named reference SQL query in DuckDB and return the selected columns."""
    return query_duckdb(
        data_dir, f"SELECT {columns} FROM ({load_plain_sql(query_name)})"
    ).df()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding error."""
    expected = query_duckdb(data_dir, sql)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    actual_rows = sorted(
        (tuple(map(_to_naive_utc, row)) for row in actual.collect()), key=_row_sort_key
    )
    expected_rows = sorted(expected.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
