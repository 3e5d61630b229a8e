"""Lakehouse layers, exposed as schemas and tables in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, when
from pyspark.sql.types import StructType

from lakeloom.errors import SourceError
from lakeloom.frames import map_concurrently, row_counts, create_local_df
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.session import scratch_folder, unique_name, enable_concurrent_writers
from lakeloom.sources import files
from lakeloom.sources.datasets import CommitLog

BRONZE = "bronze"
SILVER = "silver"
FRAMEWORK = "framework"
LAYERS = (BRONZE, SILVER, FRAMEWORK)

_DROPPED_MARKER = "_DROPPED"

RowCounts = dict[tuple[str, str], int]


@dataclass(frozen=True)
class StagedTable:
    """A new table version that is fully written but not visible until published."""

    layer: str
    table: str
    folder: str
    schema: StructType
    row_count: int


class Lakehouse:
    """Manages the bronze (raw data), silver (promoted data) and framework (logs and quarantined rows) layers.

    Tables are external and stored under `root`. A table is replaced by writing a new folder and then pointing the
    catalog at it, so a failed load leaves the previous version intact. `prefix` is prepended to each schema
    name and may include a catalog, as in `main.claims_`. Missing schemas are created.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.file_format = file_format
        self._options = files.FAST_ZSTD_OPTIONS if file_format == "parquet" else {}
        for layer in LAYERS:
            # Dropping a managed table deletes its folder, so keep user-created managed tables apart from our data.
            managed_location = f"{self.root}/managed/{layer}"
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {quote_sql_literal(managed_location)}"
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        file_format: str = "parquet",
    ) -> Lakehouse:
        """Open the lakehouse and register stored tables missing from the catalog, which may be session-scoped."""
        lake = cls(spark, root, prefix, file_format)
        for layer in LAYERS:
            for path in files.glob_paths(spark, f"{lake.root}/{layer}", "*"):
                table = path.rpartition("/")[2]
                folder = lake._commits(layer, table).latest()
                if (
                    folder
                    and not lake.exists(layer, table)
                    and not files.exists(spark, f"{folder}/{_DROPPED_MARKER}")
                ):
                    spark.catalog.createTable(
                        lake.name(layer, table), folder, file_format
                    )
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, isolated lakehouse in the scratch folder, for dry runs."""
        return cls(
            spark, scratch_folder(spark, "lakehouse"), prefix=f"trial_{unique_name()}_"
        )

    def name(self, layer: str, table: str) -> str:
        return f"{self.prefix}{layer}.{quoted(table)}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table. Raises `SourceError` if it does not exist, e.g. because an upstream stage has not run."""
        if not self.exists(layer, table):
            raise SourceError(f"{layer}.{table} has not been loaded")
        return self.spark.table(self.name(layer, table))

    def tables(self, layer: str, tables: Iterable[str]) -> dict[str, DataFrame]:
        return {table: self.read(layer, table) for table in tables}

    def row_counts(self, layer: str, tables: Iterable[str]) -> DataFrame:
        """Count the rows in each stored table, returning `table_name` and `row_count`."""
        return row_counts(self.spark, self.tables(layer, tables))

    def drop(self, layer: str, *tables: str) -> None:
        """Drop tables from the catalog if they exist. Files are kept, with a tombstone so that `open` skips them."""
        for table in tables:
            if self.exists(layer, table):
                self.spark.sql(f"DROP TABLE {self.name(layer, table)}")
                if folder := self._commits(layer, table).latest():
                    files.touch(self.spark, f"{folder}/{_DROPPED_MARKER}")

    def stage(self, layer: str, table: str, df: DataFrame) -> StagedTable:
        """Write a new, unpublished table version, counting rows during the write."""
        folder = self._commits(layer, table).new_folder()
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.format(
            self.file_format
        ).save(folder, **self._options)
        return StagedTable(layer, table, folder, df.schema, observation.get["rows"])

    def stage_split(
        self, df: DataFrame, routes: Mapping[tuple[str, str], Column]
    ) -> list[StagedTable]:
        """Stage several tables with the same schema in one pass. Each row must match exactly one condition in `routes`."""
        folder = f"{self.root}/staging/{unique_name()}"
        observation = Observation()
        count_exprs = (
            count_if(condition).alias(str(index))
            for index, condition in enumerate(routes.values())
        )
        route_index = coalesce(
            *(when(condition, index) for index, condition in enumerate(routes.values()))
        )
        observed_df = df.observe(observation, *count_exprs).withColumn(
            "share_no", route_index
        )
        enable_concurrent_writers(self.spark)
        observed_df.write.format(self.file_format).partitionBy("share_no").save(
            folder, **self._options
        )

        def stage_partition(index: int, layer: str, table: str) -> StagedTable:
            if not (row_count := observation.get.get(str(index))):
                return self.stage(
                    layer, table, create_local_df(self.spark, [], df.schema)
                )
            target_folder = self._commits(layer, table).new_folder()
            files.move(self.spark, f"{folder}/share_no={index}", target_folder)
            return StagedTable(layer, table, target_folder, df.schema, row_count)

        return [stage_partition(index, *target) for index, target in enumerate(routes)]

    def publish(self, staged: StagedTable) -> None:
        """Point the catalog at the staged version. The table is briefly unavailable only if its schema changes."""
        layer, table = staged.layer, staged.table
        commit_log = self._commits(layer, table)
        has_prior_commit = commit_log.latest() is not None
        commit_log.commit(staged.folder)
        if self.exists(layer, table):
            if (
                has_prior_commit
                and self.read(layer, table).schema.simpleString()
                == staged.schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name(layer, table)} SET LOCATION {quote_sql_literal(staged.folder)}"
                )
                return
            self.spark.sql(f"DROP TABLE {self.name(layer, table)}")
        self.spark.catalog.createTable(
            self.name(layer, table), staged.folder, self.file_format, staged.schema
        )

    def replace(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Create the table or replace its rows and schema. Returns the stored table."""
        self.publish(self.stage(layer, table, df))
        return self.read(layer, table)

    def replace_all(self, table_dfs: Mapping[tuple[str, str], DataFrame]) -> RowCounts:
        """Replace each `(layer, table)` and return the row counts. Nothing is published unless every write succeeds."""
        return self.publish_all(
            map_concurrently(
                self.spark, lambda key: self.stage(*key, table_dfs[key]), table_dfs
            )
        )

    def publish_all(self, staged_tables: Sequence[StagedTable]) -> RowCounts:
        map_concurrently(self.spark, self.publish, staged_tables)
        return {
            (staged.layer, staged.table): staged.row_count for staged in staged_tables
        }

    def superseded_folders(self, layer: str, table: str) -> list[str]:
        """Return the folders of a table's previous versions. The library never deletes them; a retention job may."""
        return list(self._commits(layer, table).folders().values())[:-1]

    def _commits(self, layer: str, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{layer}/{table}")
