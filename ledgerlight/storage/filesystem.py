"""File and directory helpers that use the Hadoop FileSystem API to support any URI that Spark can read."""

import re
from collections.abc import Callable, Iterable
from contextlib import closing

from pyspark.sql import DataFrameWriter, SparkSession

# Matches what Spark writes to an output directory: marker files, part files and partition directories.
_SPARK_OUTPUT_GLOB = "{_*,part-*,*=*}"
_COPY_BUFFER_BYTES = 1 << 20


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def _glob(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    filesystem, hadoop_path = _resolve_path(spark, f"{escaped_dir}/{pattern}")
    return filesystem.globStatus(hadoop_path) or ()


def find_files(spark: SparkSession, directory: str, pattern: str) -> dict[str, int]:
    """Map each path that matches a glob pattern under a directory to its size in bytes."""
    return {
        status.getPath().toString(): status.getLen()
        for status in _glob(spark, directory, pattern)
    }


def replace_output(
    spark: SparkSession, writer: DataFrameWriter, output_dir: str
) -> None:
    """Overwrite an entire output directory, regardless of the session's partition overwrite mode.

    Raises ``FileExistsError`` if it contains anything other than Spark output, so a mistyped path does not delete
    unrelated files.
    """
    if len(_glob(spark, output_dir, "[^.]*")) > len(
        _glob(spark, output_dir, _SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{output_dir} holds files that no job wrote, so it is not replaced"
        )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(output_dir)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def concat_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate files in order by streaming them into a new file. Fails if the destination already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(
        filesystem.create(hadoop_path, False, _COPY_BUFFER_BYTES)
    ) as output_stream:
        for part in parts:
            part_filesystem, part_path = _resolve_path(spark, part)
            with closing(
                part_filesystem.open(part_path, _COPY_BUFFER_BYTES)
            ) as input_stream:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    input_stream, output_stream, _COPY_BUFFER_BYTES
                )


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is deleted when the application exits. Fails if the path already exists.

    Returns a cleanup callback that deletes it immediately.
    """
    filesystem, hadoop_path = _resolve_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return lambda: filesystem.delete(hadoop_path, True)
