from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ledgerlight.storage.scratch import (
    materialize,
    release_materialized,
    get_checkpoint_dir,
)
from ledgerlight.storage.warehouse import Warehouse
from tests.support import create_df, rows_of

SCHEMA = "id string, year bigint"


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.staging.read().collect() == []
    assert warehouse.staging.read().columns == warehouse.staging.schema.names


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = warehouse.table("t", SCHEMA, ("year",))
    table.replace(create_df(spark, SCHEMA, [("a", 2021), ("b", 2022)]))
    table.replace(create_df(spark, SCHEMA, [("c", None)]))
    assert rows_of(table.read()) == [("c", None)]


def test_replace_rejects_directory_with_unmanaged_files(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    table.replace(create_df(spark, SCHEMA, [("a", 2021)]))
    unmanaged_file = Path(table.path, "notes.txt")
    unmanaged_file.write_text("not written by a job")
    with pytest.raises(FileExistsError, match="not replaced"):
        table.replace(table.empty())
    assert unmanaged_file.exists()


def test_replace_partition_overwrites_or_clears_only_target_partition(spark, warehouse):
    table = warehouse.table("t", SCHEMA, ("year",))
    table.replace(create_df(spark, SCHEMA, [("a", 2021), ("b", 2022), ("c", None)]))
    other_partition_files = {
        path for path in table.read().inputFiles() if "year=2022" not in path
    }
    table.replace_partition(
        2022, create_df(spark, SCHEMA, [("new", 2022), ("stray", 2021)])
    )
    assert rows_of(table.read()) == [("a", 2021), ("c", None), ("new", 2022)]
    table.replace_partition(2022, table.empty())
    assert rows_of(table.read()) == [("a", 2021), ("c", None)]
    assert other_partition_files <= set(table.read().inputFiles())


def test_upserts_deletes_and_snapshots(spark, tmp_path):
    table = replace(
        Warehouse(spark, str(tmp_path / "with space")).keyed_table(
            "t", SCHEMA, key="id"
        ),
        max_changes=3,
    )
    table.replace(create_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1)]))
    table.upsert(
        create_df(spark, SCHEMA, [("a", 3), ("d", 1), ("d", 2)]),
        remove=create_df(spark, "id string", [["b"]]),
    )
    table.upsert(create_df(spark, SCHEMA, [("a", None)]))
    assert rows_of(table.read()) == [("a", None), ("c", 1), ("d", 1), ("d", 2)]
    table.upsert(create_df(spark, SCHEMA, [("b", 9)]))
    table.append(create_df(spark, SCHEMA, [("e", 1)]))
    assert all("snapshot" in path for path in table.read().inputFiles())
    table.upsert(create_df(spark, SCHEMA, [("d", 5)]))
    assert (table.version(), rows_of(table.read())) == (
        4,
        [("a", None), ("b", 9), ("c", 1), ("d", 5), ("e", 1)],
    )
    table.replace(create_df(spark, SCHEMA, [("z", 1)]))
    assert (table.version(), rows_of(table.read())) == (0, [("z", 1)])


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, warehouse):
    table = warehouse.keyed_table("t", SCHEMA, key="id")
    table.replace(create_df(spark, SCHEMA, [("a", 1)]))
    writer_without_marker = create_df(spark, SCHEMA, [("a", 2)]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{table.path}/_changes/000000001")
    assert rows_of(table.read()) == [("a", 1)]
    table.upsert(create_df(spark, SCHEMA, [("b", 3)]))
    assert rows_of(table.read()) == [("a", 1), ("b", 3)]


def test_parquet_stats_cover_only_id_and_numeric_columns_without_breaking_filters(
    spark, warehouse
):
    schema = "record_id string, name string, year bigint"
    table = warehouse.table("t", schema)
    table.replace(
        create_df(spark, schema, [("a", "x", 2021), ("b", None, 2022)]).coalesce(1)
    )
    (path,) = Path(table.path).glob("*.parquet")
    assert [
        pq.read_metadata(path).row_group(0).column(n).is_stats_set for n in range(3)
    ] == [True, False, True]
    for condition, expected_id in {
        "name = 'x'": "a",
        "name IS NOT NULL": "a",
        "name IS NULL": "b",
    }.items():
        assert rows_of(table.read().filter(condition), "record_id") == [(expected_id,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        Path(get_checkpoint_dir(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_release_materialized_deletes_only_scratch_tables(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    table.replace(spark.range(5))
    table_df = table.read()
    scratch_df = materialize(spark.range(5))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (table_df, scratch_df)
    ]
    release_materialized(table_df, scratch_df)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
