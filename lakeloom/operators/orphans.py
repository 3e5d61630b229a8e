"""Handle orphan rows by cascading rejections or deferring them until a late-arriving parent is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from lakeloom.frames import union_all
from lakeloom.functions.text import quote_sql_literal
from lakeloom.model.specs import LOAD_DATE, Entity, ForeignKey
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize

TIMELY = "timely"
RELEASED = "released"
WAITING = "waiting"


def cascade_rejects(keys: ModelKeys) -> DataFrame:
    """Return the latest rows that are rejected when orphans are removed recursively.

    `round_no` is 1 for an orphan, and otherwise one more than that of the row's earliest rejected parent. Processing
    tables in topological order resolves each in one pass, instead of rescanning all of them until convergence.
    """
    rejects_by_entity: dict[Entity, DataFrame] = {}
    for child in keys.model.parents_first():
        if keys.model.parents_of(child):
            rejects_by_entity[child] = materialize(
                _find_rejected_rows(keys, child, rejects_by_entity), "rejects"
            )
    return union_all(rejects_by_entity.values())


def _find_rejected_rows(
    keys: ModelKeys, child: Entity, rejects_by_entity: dict[Entity, DataFrame]
) -> DataFrame:
    relationships = keys.model.parents_of(child)
    children_df = get_latest_rows(
        keys.tables[child.name],
        child.key,
        [relationship.column for relationship in relationships],
    )
    cause_exprs = []
    for index, relationship in enumerate(relationships):
        # Round in which each parent key's children are rejected: 0 for never, otherwise the parent's round + 1.
        rounds_df = keys.parent_keys(relationship.parent).withColumn("step", lit(0))
        if relationship.parent in rejects_by_entity:
            rejected_parents_df = rejects_by_entity[relationship.parent].selectExpr(
                "key_value", "round_no + 1"
            )
            rounds_df = (
                rounds_df.union(rejected_parents_df).groupBy("parent_key").max("step")
            )
        join_key = f"_key_{index}"
        round_column = f"_step_{index}"
        children_df = children_df.withColumn(
            join_key, expr(keys.key_sql(child, relationship.column))
        )
        children_df = lookup(
            children_df, rounds_df.toDF(join_key, round_column), join_key, "left"
        )
        cause_sql = f"coalesce({round_column}, 1) AS round_no, {quote_sql_literal(relationship.rel_type)} AS rel_type, {join_key} AS parent_key"
        cause_exprs.append(
            f"IF({join_key} IS NULL OR {round_column} = 0, NULL, struct({cause_sql}))"
        )
    return (
        children_df.withColumn(
            "cause", expr(f"array_min(array({', '.join(cause_exprs)}))")
        )
        .filter("cause IS NOT NULL")
        .selectExpr(
            f"{quote_sql_literal(child.name)} AS table_name",
            f"{keys.key_sql(child)} AS key_value",
            "cause.*",
        )
    )


def with_arrival_status(
    children_df: DataFrame, parents_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    """Add `status`, plus `released_dt` for rows with a late-arriving parent.

    A row with non-null primary and foreign keys is `released` if its parent is first loaded on a later date, and
    `waiting` if its parent has not been loaded. All other rows are `timely`.
    """
    arrivals_df = parents_df.groupBy(col(fk.parent.key).alias(fk.column)).agg(
        F.min(LOAD_DATE).alias("released_dt")
    )
    has_null_key = isnull(fk.child.key) | isnull(fk.column)
    status = (
        when(has_null_key | (col("released_dt") <= col(LOAD_DATE)), TIMELY)
        .when(isnull("released_dt"), WAITING)
        .otherwise(RELEASED)
    )
    return (
        lookup(children_df, arrivals_df, fk.column, "left")
        .withColumn("status", status)
        .withColumn("released_dt", when(col("status") == RELEASED, col("released_dt")))
    )
