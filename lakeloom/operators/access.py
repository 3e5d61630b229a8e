"""Resolve table read access from a grants table with columns `principal`, `action_type` and `table_name`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    lower,
    when,
)

from lakeloom.frames import union_all
from lakeloom.operators.ordering import with_row_number

SELECT = "SELECT"
EXISTS = "exists"
GRANTED = "granted"


def filter_select_grants(grants: DataFrame) -> DataFrame:
    """Return only explicit SELECT grants, ignoring broader privileges."""
    return grants.filter(col("action_type") == SELECT).select("table_name", "principal")


def rank_grantees(grants: DataFrame) -> DataFrame:
    """Number each table's distinct SELECT grantees in ascending order, as `sort_no`."""
    return with_row_number(
        filter_select_grants(grants).distinct(),
        ["table_name"],
        ["principal"],
        "sort_no",
    )


def resolve_read_access(
    grants: DataFrame, users: DataFrame, tables: Sequence[str]
) -> DataFrame:
    """Return a `status` per user and table: `exists` if the user has SELECT, or `granted` if it still needs granting."""
    existing_grants = filter_select_grants(grants).filter(
        col("table_name").isin(*tables)
    )
    access_by_user = (
        union_all([users.selectExpr("principal", "true AS wanted"), existing_grants])
        .groupBy("principal")
        .agg(
            bool_or("wanted").alias("wanted"),
            collect_set("table_name").alias("readable"),
        )
        .filter("wanted")
    )
    status = when(array_contains("readable", col("table_name")), EXISTS).otherwise(
        GRANTED
    )
    user_table_pairs = access_by_user.withColumn(
        "table_name", explode(array_distinct(lit(list(tables))))
    )
    return user_table_pairs.select("principal", "table_name", status.alias("status"))


def find_out_of_scope_grants(
    grants: DataFrame, tables: Sequence[str], layer: str
) -> DataFrame:
    """Return distinct grants on tables outside both `tables` and `layer`, ignoring the case of granted table names."""
    table_name = lower("table_name")
    out_of_scope = grants.filter(
        ~table_name.isin(*tables) & ~table_name.startswith(f"{layer}.")
    )
    return out_of_scope.select("table_name", "principal", "action_type").distinct()
