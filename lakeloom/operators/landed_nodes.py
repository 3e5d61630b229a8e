"""Build nodes directly from landed CSV records, for sources whose schema is known only from each file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, struct, to_json, transform

from lakeloom.functions.csv_text import split_fields
from lakeloom.functions.properties import property_name_of
from lakeloom.functions.text import quote_sql_literal
from lakeloom.model.specs import LOAD_DATE, GraphModel
from lakeloom.sources import landing


def get_node_records(records_df: DataFrame, model: GraphModel) -> DataFrame:
    """Return records from the model's sources that have a non-null key, adding `label` and the key as `id`."""

    def build_source_case_sql(get_value_sql) -> str:
        cases = " ".join(
            f"WHEN {quote_sql_literal(entity.name)} THEN {get_value_sql(entity)}"
            for entity in model.entities
        )
        return f"CASE source_name {cases} END"

    return (
        landing.filter_by_source(
            records_df, *(entity.name for entity in model.entities)
        )
        .withColumn(
            "label",
            expr(build_source_case_sql(lambda entity: quote_sql_literal(entity.label))),
        )
        .withColumn(
            "id",
            expr(build_source_case_sql(lambda entity: landing.field_sql(entity.key))),
        )
        .filter(col("id").isNotNull())
    )


def build_property_map_nodes(keyed_records_df: DataFrame) -> DataFrame:
    """Build one node per `label` and `id`, with its latest record's non-null values in the `properties` map.

    Property names come from that record's header. On a name collision the later column takes precedence, even if
    its value is null. `id` always holds the key.
    """
    latest_df = (
        keyed_records_df.groupBy("label", "id")
        .agg(F.max(struct(LOAD_DATE, "line_id", "header_text", "fields")).alias("last"))
        .select("label", "id", "last.*")
    )
    named_df = latest_df.withColumn(
        "names", transform(split_fields(col("header_text")), property_name_of)
    )
    entries_sql = """
        filter(
            transform(names, (name, position) -> struct(name, get(fields, position) AS value)),
            (entry, position) -> entry.value <> ''
                AND entry.name NOT IN ('', 'id')
                AND array_position(slice(names, position + 2, size(names)), entry.name) = 0
        )"""
    properties_sql = (
        f"map_concat(map('id', id), map_from_entries({entries_sql})) AS properties"
    )
    return named_df.selectExpr("label", "id", LOAD_DATE, properties_sql)


def serialize_nodes(nodes_df: DataFrame) -> DataFrame:
    """Add `property_count` and serialize the property map to JSON for the graph store."""
    return nodes_df.withColumns(
        {"property_count": size("properties"), "properties": to_json("properties")}
    )
