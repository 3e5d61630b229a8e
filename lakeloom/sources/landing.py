"""Parsing for the landing table of raw CSV lines.

Each row is one non-header line of a file: `line_id`, `source_name`, `file_name`, `line_no`, `header_text`,
`line_text` and `load_dt`. Because every row includes its file's header, parsing needs no grouping by file or
shuffle, and also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lower, posexplode, size, when

from lakeloom.errors import MissingColumnError
from lakeloom.frames import add_projection_barrier
from lakeloom.functions.csv_text import is_blank, split_fields
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.model.specs import LOAD_DATE, Entity
from lakeloom.operators.column_types import with_declared_types

LINES_SCHEMA = (
    "line_id bigint, source_name string, file_name string, line_no bigint, "
    "header_text string, line_text string, load_dt date"
)
LINE_COLUMNS = tuple(column.split()[0] for column in LINES_SCHEMA.split(", "))

# The columns that identify a source file.
FILE_COLUMNS = ("source_name", "file_name", "header_text")


def filter_by_source(lines_df: DataFrame, *sources: str) -> DataFrame:
    return lines_df.filter(col("source_name").isin(*sources))


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(~is_blank("line_text"))


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add `names` (the header's lowercased column names) and `fields` (the line's values, empty for a blank line)."""
    line = col("line_text")
    parsed_columns = {
        "names": split_fields(lower("header_text")),
        "fields": when(is_blank(line), array()).otherwise(split_fields(line)),
    }
    return add_projection_barrier(lines_df.withColumns(parsed_columns), *parsed_columns)


def records(lines_df: DataFrame) -> DataFrame:
    """Return the non-blank lines with their parsed `names` and `fields`."""
    return with_fields(drop_blank_lines(lines_df))


def field_sql(column_name: str) -> str:
    """Build a SQL expression that extracts a field by name; null if empty or missing from the header or line."""
    return f"nullif(get(fields, CAST(array_position(names, {quote_sql_literal(column_name.lower())}) AS int) - 1), '')"


def fields_to_columns(
    parsed_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Extract each field in `columns` as a string column, followed by the passthrough columns in `keep`."""
    return parsed_df.selectExpr(
        *(f"{field_sql(column)} AS {quoted(column)}" for column in columns), *keep
    )


def explode_fields(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot each line into one (`column_name`, `value`) row per named header column."""
    exploded_df = parsed_df.select(
        *keep, "fields", posexplode("names").alias("position", "column_name")
    )
    values_df = exploded_df.selectExpr(
        *keep, "column_name", "nullif(get(fields, position), '') AS value"
    )
    return values_df.filter("column_name <> ''")


def select_raw_entity_rows(
    parsed_df: DataFrame, entity: Entity, keep: Sequence[str] = (LOAD_DATE,)
) -> DataFrame:
    """Return an entity's records with its declared columns as raw strings."""
    return fields_to_columns(
        filter_by_source(parsed_df, entity.name), entity.columns, keep
    )


def select_typed_entity_rows(
    parsed_df: DataFrame, entity: Entity, keep: Sequence[str] = (LOAD_DATE,)
) -> DataFrame:
    """Return an entity's records cast to its declared schema. Values that cannot be cast become null."""
    return with_declared_types(
        select_raw_entity_rows(parsed_df, entity, keep), entity.types
    )


def get_header_columns(lines_df: DataFrame) -> dict[str, list[str]]:
    """Return each source's lowercased column names across all its headers, ordered by minimum position."""
    headers_df = lines_df.select("source_name", "header_text").distinct()
    names_df = headers_df.select(
        "source_name",
        posexplode(split_fields(lower("header_text"))).alias("position", "name"),
    )
    positions_df = (
        names_df.filter("name <> ''")
        .groupBy("source_name", "name")
        .agg(F.min("position").alias("position"))
    )
    columns_by_source: dict[str, list[str]] = {}
    for row in sorted(positions_df.collect(), key=lambda row: (row.position, row.name)):
        columns_by_source.setdefault(row.source_name, []).append(row.name)
    return columns_by_source


def require_key_columns(lines_df: DataFrame, entities: Sequence[Entity]) -> None:
    """Raise `MissingColumnError` if an entity has lines but none of its headers contains the key column."""
    columns_by_source = get_header_columns(
        filter_by_source(lines_df, *(entity.name for entity in entities))
    )
    for entity in entities:
        if (
            entity.name in columns_by_source
            and entity.key.lower() not in columns_by_source[entity.name]
        ):
            raise MissingColumnError(f"{entity.name} has no column {entity.key!r}")


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that a permissive CSV reader would skip (`blank`), pad (`short`) or truncate (`long`)."""
    expected_count = col("expected_fields")
    actual_count = col("found_fields")
    return (
        with_fields(lines_df)
        .withColumns({"expected_fields": size("names"), "found_fields": size("fields")})
        .filter(actual_count != expected_count)
        .withColumn(
            "problem",
            when(actual_count == 0, "blank")
            .when(actual_count < expected_count, "short")
            .otherwise("long"),
        )
        .drop("names", "fields")
    )
