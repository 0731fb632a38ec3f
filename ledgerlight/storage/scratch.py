"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.session import setting
from ledgerlight.storage.filesystem import create_temp_dir
from ledgerlight.storage.parquet import create_parquet_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{get_checkpoint_dir(spark)}/ledgerlight-{label}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits, and return its path."""
    path = _generate_scratch_path(spark, label)
    create_temp_dir(spark, path)
    return path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write the rows to a scratch table and read them back, truncating their lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = _generate_scratch_path(spark, "step")
    cleanup = create_temp_dir(spark, path)
    create_parquet_writer(rows).options(**options).mode("append").save(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows for the duration of the context. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
