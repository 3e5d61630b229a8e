"""Spark session configuration and shared scratch directory helpers."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import TargetError

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_FILE_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

# Static settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    # A load generates a few hundred classes, which would be recompiled repeatedly at the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults tuned for these jobs. They do not affect results, and cluster settings take precedence.
DEFAULT_SETTINGS = {
    # Key-only rows compress so well that a partition becomes a straggler long before it reaches the default threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Prefer a shuffled hash join to a sort-merge join when runtime statistics show every partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Allow enough concurrent writers for all labels or edge types, so partitioned writes avoid a sort.
    MAX_FILE_WRITERS: "16",
    "spark.sql.session.timeZone": "UTC",
}

# Let AQE split skewed partitions even when the next operator would have reused the join's partitioning.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Delete each query's shuffle files as soon as it finishes.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed when converting wide rows.
CODEGEN_LIMIT_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_settings_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_restore_stacks: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "lakeloom",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and catalog normally come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_defaults(spark, DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in `defaults` that are not already set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Set the default `MAX_FILE_WRITERS` if unset, so externally created sessions do not sort and spill on write."""
    if spark.conf.get(MAX_FILE_WRITERS, None) is None:
        spark.conf.set(MAX_FILE_WRITERS, DEFAULT_SETTINGS[MAX_FILE_WRITERS])


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _shared_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `temporary_settings` in contexts that may overlap, for example across threads.

    Contexts are reference-counted per session, and the last one to exit restores all settings.
    """
    with _settings_lock:
        _restore_stacks.setdefault(spark, ExitStack()).enter_context(
            temporary_settings(spark, settings)
        )
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                _restore_stacks.pop(spark).close()


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies `SHUFFLE_CLEANUP_SETTINGS`."""
    return _shared_settings(spark, SHUFFLE_CLEANUP_SETTINGS)


def codegen_method_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that applies `CODEGEN_LIMIT_SETTINGS` unless the session already sets a limit."""
    return _shared_settings(spark, get_unset_defaults(spark, CODEGEN_LIMIT_SETTINGS))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def unique_name() -> str:
    return uuid.uuid4().hex[:12]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, which all executors share and which survives executor loss."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise TargetError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeloom-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lakeloom/{spark.sparkContext.applicationId}/{purpose}-{unique_name()}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
