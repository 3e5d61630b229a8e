"""Parquet datasets with atomic append, overwrite and upsert.

Spark cannot overwrite a path it is reading, and a failed overwrite loses the existing data. Each write therefore
goes to a new directory, `<root>/commit=<version>-<attempt>`, which becomes visible once its commit marker is written.
Nothing is ever deleted: readers ignore directories left by failed writes. A dataset supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, rank, struct
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.frames import create_local_df
from lakeloom.session import unique_name, enable_concurrent_writers
from lakeloom.sources import files

_COMMIT_MARKER = "_COMMITTED"


class CommitLog:
    """Tracks the versioned commit directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Return committed paths by ascending version, limited to versions earlier than `before` if given."""
        paths = [
            marker.rpartition("/")[0]
            for marker in files.glob_paths(
                self.spark, self.root, f"commit=*/{_COMMIT_MARKER}"
            )
        ]
        paths_by_version = {
            int(path.rpartition("commit=")[2].partition("-")[0]): path for path in paths
        }
        return {
            version: path
            for version, path in paths_by_version.items()
            if before is None or version < before
        }

    def latest(self) -> str | None:
        return next(reversed(self.folders().values()), None)

    def new_folder(self, version: int | None = None) -> str:
        """Return a unique path for writing `version` (default: the next version)."""
        if version is None:
            version = max(self.folders(), default=-1) + 1
        return f"{self.root}/commit={version:010d}-{unique_name()}"

    def commit(self, path: str) -> None:
        files.touch(self.spark, f"{path}/{_COMMIT_MARKER}")


class AppendDataset:
    """A dataset in which every write appends rows.

    Streaming jobs pass the batch id as `version` when writing and as `before` when reading. This makes retries
    idempotent: a batch replayed after a failure sees the same state as its first attempt and is not committed twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.commits = CommitLog(spark, root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, version: int | None = None) -> bool:
        """Write `df` atomically. Return False without writing if `version` is already committed."""
        if version is not None and version in self.commits.folders():
            return False
        path = self.commits.new_folder(version)
        enable_concurrent_writers(self.spark)
        df.write.options(**files.FAST_ZSTD_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(path)
        self.commits.commit(path)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(list(self.commits.folders(before).values())).drop("commit")

    def written_by(self, version: int) -> DataFrame:
        """Return the rows written by a single commit."""
        return self._scan([self.commits.folders()[version]]).drop("commit")

    def last_written(self, before: int | None = None) -> DataFrame:
        return self._scan(list(self.commits.folders(before).values())[-1:]).drop(
            "commit"
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", StringType())])
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.commits.root)
        return reader.parquet(*map(files.escape_glob, paths)).select(*schema.names)


class SnapshotDataset(AppendDataset):
    """A dataset in which every write replaces all rows."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.last_written(before)


class UpsertDataset(AppendDataset):
    """A merge-on-read dataset in which every write upserts rows by key.

    Most commits store only the changed rows. Every `FULL_EVERY` commits, the dataset is compacted into a full
    snapshot so that readers never need to scan earlier commits.
    """

    FULL_EVERY = 20

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, root, schema, partition_by)
        self.key = key

    def write(self, df: DataFrame, version: int | None = None) -> bool:
        commit_count = len(self.commits.folders())
        if commit_count and commit_count % self.FULL_EVERY == 0:
            df = self._overlaid(self.read(), df, df)
        return super().write(df, version)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, filtered to those matching `keys` if given."""
        paths = list(self.commits.folders(before).values())
        paths = paths[(len(paths) - 1) // self.FULL_EVERY * self.FULL_EVERY :]
        snapshot_df, changes_df = self._scan(paths[:1]).drop("commit"), self._scan(
            paths[1:]
        )
        if keys is not None:
            distinct_keys_df = keys.select(*self.key).distinct()
            snapshot_df, changes_df = (
                df.join(distinct_keys_df, list(self.key), "left_semi")
                for df in (snapshot_df, changes_df)
            )
        if len(paths) > 1:
            commit_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            snapshot_df = self._overlaid(
                snapshot_df,
                changes_df.withColumn("commit", commit_rank)
                .filter("commit = 1")
                .drop("commit"),
                changes_df,
            )
        return snapshot_df.select(*self.schema.names)

    def _overlaid(
        self, base_df: DataFrame, updates_df: DataFrame, update_keys_df: DataFrame
    ) -> DataFrame:
        """Upsert `updates_df` into `base_df`, using an anti join on the changed keys to avoid ranking the base rows."""
        replaced_keys_df = update_keys_df.select(struct(*self.key).alias("_replaced"))
        return base_df.join(
            replaced_keys_df, struct(*self.key) == col("_replaced"), "left_anti"
        ).unionByName(updates_df)
