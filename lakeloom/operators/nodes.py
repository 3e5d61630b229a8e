"""Build graph nodes from table rows, with a string id and one property per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from lakeloom.frames import Tables, map_concurrently, union_all
from lakeloom.functions.properties import (
    node_id_sql,
    normalize_property_name,
    property_value_sql,
)
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.model.specs import LOAD_DATE, Entity, GraphModel
from lakeloom.operators.column_types import find_column
from lakeloom.operators.latest import get_latest_rows, split_by_key_uniqueness

NODE_SCHEMA = (
    "label string, id string, load_dt date, property_count int, properties string"
)


def select_node_properties(df: DataFrame, key: str) -> DataFrame:
    """Select `id` and one column per property for rows with a non-null key, converting values based on the schema.

    If names collide after normalization, the later column takes precedence. `id` always holds the key, and columns
    whose normalized name is empty are dropped. Raises `MissingColumnError` if the key column is missing.
    """
    schema = df.schema
    key_field = schema[find_column(df, key)]
    property_exprs = {
        normalize_property_name(field.name): property_value_sql(
            quoted(field.name), field.dataType
        )
        for field in schema
    }
    return df.filter(f"{quoted(key_field.name)} IS NOT NULL").selectExpr(
        f"{node_id_sql(quoted(key_field.name), key_field.dataType)} AS id",
        *(
            f"{expr} AS {quoted(name)}"
            for name, expr in property_exprs.items()
            if name not in ("", "id")
        ),
    )


def build_entity_nodes(df: DataFrame, entity: Entity) -> DataFrame:
    """Build one node per key in `NODE_SCHEMA`, serializing the latest row's non-null properties as JSON."""
    return _packed(get_latest_rows(df, find_column(df, entity.key)), entity)


def _packed(df: DataFrame, entity: Entity) -> DataFrame:
    properties_df = select_node_properties(df, entity.key)
    property_names = properties_df.columns
    return properties_df.selectExpr(
        f"{quote_sql_literal(entity.label)} AS label",
        "id",
        f"try_cast({LOAD_DATE if LOAD_DATE in property_names else 'NULL'} AS date) AS {LOAD_DATE}",
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in property_names)
        + " AS property_count",
        # Make the column non-nullable, or joining on it would recompute the JSON just for a null check.
        "coalesce(to_json(struct(*), map('ignoreNullFields', 'true')), '{}') AS properties",
    )


def split_tables(model: GraphModel, tables: Tables) -> tuple[Tables, Tables]:
    """Split each of the model's tables into rows with a guaranteed unique key and possible duplicates."""

    def split_table(entity: Entity) -> tuple[DataFrame, DataFrame]:
        df = tables[entity.name]
        return split_by_key_uniqueness(df, find_column(df, entity.key))

    unique_dfs, duplicate_dfs = zip(
        *map_concurrently(
            tables[model.entities[0].name].sparkSession, split_table, model.entities
        )
    )
    return dict(zip(model.table_names, unique_dfs, strict=True)), dict(
        zip(model.table_names, duplicate_dfs, strict=True)
    )


def build_graph_nodes(
    model: GraphModel, tables: Tables, table_splits: tuple[Tables, Tables] | None = None
) -> DataFrame:
    """Build the model's node table. Nodes with the same id but different labels are distinct.

    Rows with a unique key need no deduplication and become nodes without a sort or shuffle. Pass the result of
    `split_tables` as `table_splits` to reuse it.
    """
    unique_tables, duplicate_tables = table_splits or split_tables(model, tables)

    def build_nodes(entity: Entity) -> DataFrame:
        return _packed(unique_tables[entity.name], entity).union(
            build_entity_nodes(duplicate_tables[entity.name], entity)
        )

    return union_all(
        map_concurrently(
            tables[model.entities[0].name].sparkSession, build_nodes, model.entities
        )
    )


def with_upsert_actions(
    existing_df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add an `action` column to the incoming rows with their upsert outcome: `inserted` or `replaced`."""
    existing_keys_df = existing_df.select(*key_columns, lit("replaced").alias("action"))
    return incoming_df.join(existing_keys_df, list(key_columns), "left").fillna(
        "inserted", ["action"]
    )


def diff_properties(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return `old_value` and `new_value` as strings for each node and `property` that an upsert would change.

    Both inputs use `NODE_SCHEMA`. Properties are only parsed for nodes whose JSON differs.
    """
    old_df = existing_df.selectExpr("label", "id", "properties AS old")
    new_df = incoming_df.selectExpr("label", "id", "properties AS new")
    return (
        old_df.join(new_df, ["label", "id"])
        .filter("old <> new")
        .withColumns(
            {side: from_json(side, "map<string, string>") for side in ("old", "new")}
        )
        .selectExpr(
            "*", "explode(array_union(map_keys(old), map_keys(new))) AS property"
        )
        .selectExpr(
            "label",
            "id",
            "property",
            "old[property] AS old_value",
            "new[property] AS new_value",
        )
        .filter(f"property <> '{LOAD_DATE}' AND old_value IS DISTINCT FROM new_value")
    )
