"""Route each classified row to exactly one table: silver, or a quarantine or reject table in the framework layer."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeloom.frames import map_concurrently, run_concurrently, union_all
from lakeloom.model import rules
from lakeloom.model.specs import PROVENANCE_COLUMNS, Entity
from lakeloom.operators.canonical import VIOLATIONS
from lakeloom.operators.column_types import with_declared_types
from lakeloom.sources.lakehouse import (
    FRAMEWORK,
    SILVER,
    Lakehouse,
    RowCounts,
    StagedTable,
)


def get_quarantine_table(table: str) -> tuple[str, str]:
    """Return the layer and table name for rows that need manual review."""
    return FRAMEWORK, f"{table}_quarantine"


def get_reject_table(table: str) -> tuple[str, str]:
    """Return the layer and table name for rows permanently rejected as invalid or duplicate."""
    return FRAMEWORK, f"{table}_rejects"


def stage_routed_rows(
    lake: Lakehouse, entity: Entity, classified_df: DataFrame
) -> list[StagedTable]:
    """Stage new silver, quarantine and reject tables, routing each row to one of them by its `disposition`.

    Retained rows are cast to their declared types. Removed rows keep their source values and provenance columns.
    If both have the same schema, all three tables are written in a single pass.
    """
    is_retained, needs_review = (
        col("disposition").isin(*dispositions)
        for dispositions in (rules.RETAINED_DISPOSITIONS, rules.REVIEW_DISPOSITIONS)
    )
    retained_df = with_declared_types(
        classified_df.filter(is_retained).drop(*PROVENANCE_COLUMNS, VIOLATIONS),
        entity.types,
    )
    routes = {
        get_quarantine_table(entity.name): needs_review,
        get_reject_table(entity.name): ~needs_review,
    }
    if retained_df.dtypes == classified_df.dtypes:
        removed = {
            table: condition & ~is_retained for table, condition in routes.items()
        }
        return lake.stage_split(
            classified_df, {(SILVER, entity.name): is_retained} | removed
        )
    silver, removed = run_concurrently(
        lake.spark,
        lambda: [lake.stage(SILVER, entity.name, retained_df)],
        lambda: lake.stage_split(classified_df.filter(~is_retained), routes),
    )
    return silver + removed


def write_routed_rows(
    lake: Lakehouse,
    entities: Iterable[Entity],
    classify_rows: Callable[[Entity], DataFrame],
) -> RowCounts:
    """Replace each entity's three tables with the output of `classify_rows`. Publishes only if all writes succeed."""
    staged_tables = map_concurrently(
        lake.spark,
        lambda entity: stage_routed_rows(lake, entity, classify_rows(entity)),
        entities,
    )
    return lake.publish_all([table for tables in staged_tables for table in tables])


def read_removed_rows(lake: Lakehouse, entity: Entity) -> DataFrame:
    """Read an entity's quarantined and rejected rows."""
    return lake.read(*get_quarantine_table(entity.name)).unionByName(
        lake.read(*get_reject_table(entity.name))
    )


def read_routed_rows(lake: Lakehouse, entity: Entity, *columns: str) -> DataFrame:
    """Read `columns` from an entity's silver, quarantine and reject tables."""
    return union_all(
        df.select(*columns)
        for df in (lake.read(SILVER, entity.name), read_removed_rows(lake, entity))
    )
