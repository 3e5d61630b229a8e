"""Reader for an extract directory: one Parquet table per core entity, plus landed CSV lines and table grants."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.frames import map_concurrently
from lakeloom.model.insurance import CORE
from lakeloom.model.specs import LOAD_DATE, Entity, GraphModel
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize
from lakeloom.sources import landing

GRANTS_SCHEMA = "principal string, action_type string, table_name string"


class ExtractReader:
    """Reads `<folder>/<table>.parquet` with the registry's schemas, avoiding a schema inference job per table.

    `after` (exclusive) and `until` (inclusive) filter rows by load date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        after: date | None = None,
        until: date | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.after = after
        self.until = until

    def split(self, cutoff_date: date) -> tuple[ExtractReader, ExtractReader]:
        """Return two readers: one for rows loaded on or before `cutoff_date` and one for rows loaded after it."""
        return ExtractReader(
            self.spark, self.folder, self.after, cutoff_date
        ), ExtractReader(self.spark, self.folder, cutoff_date, self.until)

    def table(self, entity: Entity) -> DataFrame:
        """Return all of an entity's rows with their declared types and load date."""
        if entity not in CORE.entities:
            return landing.select_typed_entity_rows(self.records, entity)
        return self._delivered(entity.name, f"{entity.schema}, {LOAD_DATE} date")

    def as_delivered(self, entity: Entity) -> DataFrame:
        """Like `table`, but keep values from CSV sources as raw strings."""
        return (
            self.table(entity)
            if entity in CORE.entities
            else landing.select_raw_entity_rows(self.records, entity)
        )

    def each(self, *entities: Entity) -> list[DataFrame]:
        return [self.table(entity) for entity in entities]

    def tables(self, model: GraphModel) -> dict[str, DataFrame]:
        return {entity.name: self.table(entity) for entity in model.entities}

    def parsed_tables(self, model: GraphModel) -> dict[str, DataFrame]:
        """Like `tables`, but materialize CSV-sourced tables so jobs that read them repeatedly parse them only once."""
        tables = self.tables(model)
        csv_table_names = [
            entity.name for entity in model.entities if entity not in CORE.entities
        ]
        materialized_dfs = map_concurrently(
            self.spark,
            lambda name: materialize(tables[name], "parsed"),
            csv_table_names,
        )
        return tables | dict(zip(csv_table_names, materialized_dfs, strict=True))

    def keys(self, model: GraphModel) -> ModelKeys:
        return ModelKeys(model, self.tables(model))

    def latest(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the latest row per key, selecting the key and `columns` (default: all)."""
        return get_latest_rows(self.table(entity), entity.key, columns or None)

    @cached_property
    def lines(self) -> DataFrame:
        return self._delivered("landing_lines", landing.LINES_SCHEMA)

    @cached_property
    def records(self) -> DataFrame:
        return landing.records(self.lines)

    @cached_property
    def grants(self) -> DataFrame:
        return self._read("table_grants", GRANTS_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _delivered(self, table_name: str, schema: str) -> DataFrame:
        return filter_by_load_date(
            self._read(table_name, schema), self.after, self.until
        )


def filter_by_load_date(
    df: DataFrame, after: date | None, until: date | None
) -> DataFrame:
    """Filter to load dates between `after` (exclusive) and `until` (inclusive). Either bound may be None."""
    if after:
        df = df.filter(col(LOAD_DATE) > after)
    if until:
        df = df.filter(col(LOAD_DATE) <= until)
    return df
