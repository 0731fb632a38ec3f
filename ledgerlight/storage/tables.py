"""Parquet tables with a fixed schema. Each table supports only one writer at a time."""

from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlight.operators.joins import rows_with_keys, rows_without_keys
from ledgerlight.storage.filesystem import exists, find_files, replace_output
from ledgerlight.storage.parquet import create_parquet_writer

# Spark automatically broadcasts the keys of a change log up to this size.
SMALL_LOG_BYTES = 10 << 20

_SNAPSHOT = ".snapshot"


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files, optionally partitioned by one or more columns."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if not exists(self.spark, self.path):
            return self.empty()
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.read.schema(self.schema).parquet().limit(0)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        replace_output(self.spark, self._writer(df), self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(df).mode("append").save(self.path)

    def replace_partition(self, value: int, df: DataFrame) -> None:
        """Overwrite one partition with the matching rows of ``df``. Unlike a dynamic overwrite, this can empty it."""
        (partition_col,) = self.partition_by
        partition_df = (
            df.filter(F.col(partition_col) == value).to(self.schema).drop(partition_col)
        )
        replace_output(
            self.spark,
            create_parquet_writer(partition_df),
            f"{self.path}/{partition_col}={value:d}",
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = create_parquet_writer(
            df.selectExpr(*self.schema.names).to(self.schema)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table whose upsert cost scales with the size of the change rather than the table.

    Updated keys are spread across all files, so an in-place upsert would rewrite everything. Instead, each upsert
    writes a versioned directory under ``_changes``, and ``read`` takes a key's rows from the latest version that
    contains it. A version is visible only once it has a ``_SUCCESS`` marker, so an interrupted upsert leaves the
    table unchanged. Every ``max_changes`` upserts are compacted into a full snapshot to keep reads cheap.
    """

    key: str = field(kw_only=True)
    max_changes: int = field(default=24, kw_only=True)

    def version(self) -> int:
        """Return the number of upserts since the table was last overwritten."""
        commit_dirs = self._completed()
        return int(PurePosixPath(commit_dirs[-1]).stem) if commit_dirs else 0

    def read(self) -> DataFrame:
        """Return the current rows by merging the base data with the change log. Unchanged rows are not shuffled."""
        base_dir, change_dirs = self._layers()
        base_df = Table(self.spark, base_dir, self.schema).read()
        if not change_dirs:
            return base_df
        change_log_df = self._log(change_dirs)
        log_bytes = sum(
            sum(find_files(self.spark, change_dir, "part-*").values())
            for change_dir in change_dirs
        )
        if log_bytes <= SMALL_LOG_BYTES:
            unchanged_df = base_df.join(
                change_log_df.select(self.key), self.key, "left_anti"
            )
        else:
            unchanged_df = rows_without_keys(base_df, change_log_df, self.key)
        return self._latest(change_log_df).unionByName(unchanged_df)

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, filtering the base data and change log before merging."""
        base_dir, change_dirs = self._layers()
        base_df = Table(self.spark, base_dir, self.schema).read()
        if not change_dirs:
            return rows_with_keys(base_df, keys_df, self.key)
        history_df = self._log(change_dirs).unionByName(
            base_df.selectExpr("*", "false AS _removed", "0L AS _version")
        )
        return self._latest(rows_with_keys(history_df, keys_df, self.key))

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys have never been in the table. They replace nothing, so they bypass the change log."""
        base_dir, _ = self._layers()
        Table(self.spark, base_dir, self.schema).append(df)

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Atomically delete all existing rows whose keys are in ``df`` or ``remove``, and insert ``df``."""
        changes_df = (
            df.selectExpr(*self.schema.names)
            .to(self.schema)
            .withColumn("_removed", F.lit(False))
        )
        if remove is not None:
            tombstones_df = remove.select(self.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, f"{self.version() + 1:09d}")
        if len(self._layers()[1]) >= self.max_changes:
            self._commit(self.read(), f"{self.version():09d}{_SNAPSHOT}")

    def _log(self, change_dirs: list[str]) -> DataFrame:
        """Read the rows and tombstones in the change directories, tagging each with the ``_version`` that wrote it."""
        change_log_df = self.spark.read.schema(
            StructType(list(self.schema)).add("_removed", "boolean")
        ).parquet(*change_dirs)
        return change_log_df.withColumn(
            "_version",
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).cast("long"),
        )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        """Return the rows from each key's latest version, excluding tombstones."""
        version_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("_version"))
        )
        return (
            history_df.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _removed")
            .selectExpr(*self.schema.names)
        )

    def _commit(self, df: DataFrame, dir_name: str) -> None:
        writer = create_parquet_writer(df).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        replace_output(self.spark, writer, f"{self.path}/_changes/{dir_name}")

    def _completed(self) -> list[str]:
        success_markers = find_files(self.spark, self.path, "_changes/*/_SUCCESS")
        return sorted(marker.removesuffix("/_SUCCESS") for marker in success_markers)

    def _layers(self) -> tuple[str, list[str]]:
        """Return the base directory (latest snapshot or table root) and the change directories committed after it."""
        base_dir, change_dirs = self.path, []
        for commit_dir in self._completed():
            if commit_dir.endswith(_SNAPSHOT):
                base_dir, change_dirs = commit_dir, []
            else:
                change_dirs.append(commit_dir)
        return base_dir, change_dirs
