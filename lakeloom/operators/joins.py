"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr, isnotnull, lit

from lakeloom.functions.text import quoted
from lakeloom.session import materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to `lookup_df`, which has few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise splits the skewed
    partitions of `df` across tasks. Skew handling only applies to a join with its own shuffles, however, and
    `lookup_df` is usually an aggregate already partitioned by the join key. Joining on `greatest(key, key)` gives the
    same matches but hides that partitioning from the planner, so skewed partitions can always be split.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Null keys never match.
    """
    key_aliases = {
        key: f"_lookup_{index}"
        for index, key in enumerate([on] if isinstance(on, str) else on)
    }
    if how in ("inner", "left_semi"):
        df = df.filter(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in key_aliases)
        )
    join_condition = " AND ".join(
        f"greatest({quoted(key)}, {quoted(key)}) = greatest({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of the `key` column."""
    keys_df = df.filter(f"{quoted(key)} IS NOT NULL").selectExpr(
        f"{quoted(key)} AS {quoted(alias or key)}"
    )
    return keys_df.distinct()


def mark_orphans(
    children_df: DataFrame,
    foreign_key: Column,
    parent_keys_df: DataFrame,
    flag_column: str,
) -> DataFrame:
    """Add Boolean `flag_column`, true where a non-null foreign key is absent from the single-column `parent_keys_df`.

    Unmatched values are computed from the keys alone. There are usually few, in which case full rows are not shuffled.
    """
    keyed_df = children_df.withColumn("_parent", foreign_key)
    all_keys_df = keyed_df.selectExpr("_parent", "false AS known").union(
        parent_keys_df.selectExpr("*", "true")
    )
    key_status_df = (
        all_keys_df.filter("_parent IS NOT NULL")
        .groupBy("_parent")
        .agg(bool_or("known").alias("known"))
    )
    unmatched_df = materialize(
        key_status_df.filter("NOT known").select(
            "_parent", lit(True).alias(flag_column)
        ),
        "unknown-keys",
    )
    return (
        lookup(keyed_df, unmatched_df, "_parent", "left")
        .withColumn(flag_column, isnotnull(flag_column))
        .drop("_parent")
    )
