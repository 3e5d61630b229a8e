"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not cover."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lakeloom.errors import TargetError
from lakeloom.session import scratch_folder, unique_name

# Options for Spark's text and Parquet writers. The fastest compression level already gives most of the space savings.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
FAST_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog and the writers resolve relative paths differently."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match the glob `pattern`."""
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders. Fails if the file exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a newly written folder to `target`, which must not already exist."""
    file_system, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise TargetError(f"cannot move {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, purpose)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def require_writable(spark: SparkSession, folder: str) -> None:
    """Check write access to `folder` by creating and deleting a probe file. Raises `TargetError` on failure."""
    probe_path = f"{folder}/_trial-{unique_name()}"
    try:
        touch(spark, probe_path)
        file_system, hadoop_path = _resolve(spark, probe_path)
        file_system.delete(hadoop_path, False)
    except (Py4JJavaError, PySparkException) as error:
        raise TargetError(f"cannot write to {folder}") from error


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
