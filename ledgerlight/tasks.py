"""Helpers for running this package's Python functions on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.storage.filesystem import write_new_file
from ledgerlight.storage.scratch import create_scratch_dir

_PACKAGE = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it does not have to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{create_scratch_dir(spark, 'code')}/ledgerlight-{uuid4().hex}.zip"
        write_new_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    func: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    **kwargs,
) -> DataFrame:
    """Ship the package, then call ``func(batches, **kwargs)`` on each partition using ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(func, **kwargs), schema)
