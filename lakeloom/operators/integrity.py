"""Data quality checks for primary keys, foreign keys and cardinalities.

A child row is *keyed* if both its primary key and the foreign key are non-null. Count-only audits avoid a join:
parents and children are unioned and grouped by key, so hot keys are partially aggregated before the single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    lag,
    regexp_extract,
    size,
    sort_array,
)

from lakeloom.frames import create_local_df, union_all
from lakeloom.functions.text import quote_sql_literal
from lakeloom.model.rules import Rule
from lakeloom.model.specs import (
    LOAD_DATE,
    ONE_TO_MANY,
    Entity,
    ForeignKey,
    Relationship,
)
from lakeloom.operators.joins import lookup
from lakeloom.operators.keys import KEYS_NOT_NULL, ModelKeys, lookup_by_position_sql

# The four violation types for a one-to-one relationship.
VIOLATION_COLUMNS = (
    "invalid_keys",
    "unmatched_children",
    "missing_children",
    "duplicate_parent_refs",
)
_NO_VIOLATIONS = " + ".join(VIOLATION_COLUMNS) + " = 0"
_CHILDLESS = "parent_key IS NOT NULL AND parent_exists AND keyed_rows = 0"
_COUNT_EXPRESSIONS = {
    "invalid_keys": "sum(all_rows - keyed_rows)",
    "unmatched_children": "sum(IF(parent_exists, 0, keyed_rows))",
    "missing_children": f"count_if({_CHILDLESS})",
    "duplicate_parent_refs": "count_if(keyed_rows > 1)",
    "matched_children": "sum(IF(parent_exists, keyed_rows, 0))",
}


def _aggregate_by_parent_key(
    keys: ModelKeys, foreign_keys: Sequence[ForeignKey], *extra_aggs: str
) -> DataFrame:
    """Compute parent existence and child row counts per link and key value, including null."""
    agg_exprs = (
        "bool_or(is_parent) AS parent_exists",
        "count_if(NOT is_parent) AS all_rows",
        f"count_if({KEYS_NOT_NULL}) AS keyed_rows",
        *extra_aggs,
    )
    return (
        keys.roles(foreign_keys)
        .groupBy("link", "parent_key")
        .agg(*map(expr, agg_exprs))
    )


def compute_audit_metrics(keys: ModelKeys) -> DataFrame:
    """Compute audit counts per `link`, with a separate row for each `unknown_key` (a value with no parent)."""
    unknown_key = expr("IF(parent_exists, NULL, parent_key) AS unknown_key")
    return _aggregate_audit_counts(keys, unknown_key)


def _aggregate_audit_counts(keys: ModelKeys, *group_columns: Column) -> DataFrame:
    agg_exprs = (
        expr(count_sql).alias(name) for name, count_sql in _COUNT_EXPRESSIONS.items()
    )
    return (
        _aggregate_by_parent_key(keys, keys.model.relationships)
        .groupBy("link", *group_columns)
        .agg(*agg_exprs)
    )


def audit_relationships(
    keys: ModelKeys, metrics_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per relationship with the four `VIOLATION_COLUMNS` and a `passed` flag.

    `invalid_keys` (rows that are not keyed) and `unmatched_children` (keyed rows without a parent) count rows and
    sum to `skipped`; `matched_children` counts the rest. `missing_children` (parents without a keyed child)
    and `duplicate_parent_refs` (values on multiple keyed rows) count keys. Only one-to-one relationships can fail.

    Pass the result of `compute_audit_metrics` as `metrics_df` to reuse it.
    """
    relationships = keys.model.relationships
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_EXPRESSIONS)
    totals_df = (
        _aggregate_audit_counts(keys)
        if metrics_df is None
        else metrics_df.groupBy("link").agg(*sum_exprs)
    )
    relationships_df = create_local_df(
        keys.spark,
        [
            (i, rel.source.label, rel.rel_type, rel.target.label, rel.cardinality)
            for i, rel in enumerate(relationships)
        ],
        "link int, src_label string, rel_type string, dst_label string, cardinality string",
    )
    return (
        relationships_df.join(totals_df, "link", "left")
        .fillna(0)
        .drop("link")
        .selectExpr(
            "*",
            "invalid_keys + unmatched_children AS skipped",
            f"cardinality = '{ONE_TO_MANY}' OR {_NO_VIOLATIONS} AS passed",
        )
    )


def audit_one_to_one_by_day(keys: ModelKeys, relationship: Relationship) -> DataFrame:
    """Return the four `VIOLATION_COLUMNS` and the one-to-one `passed` flag as of the end of each load date.

    To avoid auditing the tables once per day, this computes daily deltas of each key's contribution to the counts
    and takes their running total. Both windows hold at most one row per calendar day.
    """
    daily_counts_df = (
        keys.roles([relationship], LOAD_DATE)
        .groupBy("parent_key", LOAD_DATE)
        .agg(
            expr("count_if(is_parent AND parent_key IS NOT NULL) AS parents"),
            expr("count_if(NOT is_parent) AS children"),
            expr(f"count_if({KEYS_NOT_NULL}) AS keyed"),
        )
    )
    key_window = Window.partitionBy("parent_key").orderBy(LOAD_DATE)
    cumulative_df = daily_counts_df.withColumns(
        {
            name: F.sum(name).over(key_window)
            for name in ("parents", "children", "keyed")
        }
    )
    violations_df = cumulative_df.selectExpr(
        "parent_key",
        LOAD_DATE,
        "children - keyed AS invalid_keys",
        "IF(parents = 0, keyed, 0) AS unmatched_children",
        "IF(parents > 0 AND keyed = 0, 1, 0) AS missing_children",
        "IF(keyed > 1, 1, 0) AS duplicate_parent_refs",
    )
    deltas_df = violations_df.withColumns(
        {
            name: col(name) - lag(name, default=0).over(key_window)
            for name in VIOLATION_COLUMNS
        }
    )
    return (
        deltas_df.groupBy(LOAD_DATE)
        .agg(
            *(
                F.sum(F.sum(name)).over(Window.orderBy(LOAD_DATE)).alias(name)
                for name in VIOLATION_COLUMNS
            )
        )
        .withColumn("passed", expr(_NO_VIOLATIONS))
    )


def _keys_to_ids(keys: ModelKeys, pairs_df: DataFrame, *columns: str) -> DataFrame:
    id_exprs = (
        "CAST(parent_key AS string) AS source_id",
        "CAST(child_key AS string) AS target_id",
    )
    return pairs_df.selectExpr(
        f"{keys.rel_type_sql()} AS rel_type", *id_exprs, *columns
    )


def find_invalid_key_rows(keys: ModelKeys, *columns: str) -> DataFrame:
    """Return child rows with a null primary or foreign key, including `columns`. `missing` names the null key."""
    missing_sql = """CASE WHEN child_key IS NOT NULL THEN 'foreign_key'
                      WHEN parent_key IS NOT NULL THEN 'child_key' ELSE 'both' END AS missing"""
    return _keys_to_ids(
        keys,
        keys.child_key_pairs(*columns).filter(f"NOT ({KEYS_NOT_NULL})"),
        *columns,
        missing_sql,
    )


def find_orphan_children(keys: ModelKeys, *columns: str) -> DataFrame:
    """Return keyed child rows with no matching parent, including `columns`."""
    return _keys_to_ids(keys, keys.join_parents("left_anti", *columns), *columns)


def find_childless_parents(keys: ModelKeys) -> DataFrame:
    """Return the parent keys that no keyed child row references, per relationship."""
    relationships = keys.model.relationships
    childless_df = _aggregate_by_parent_key(keys, relationships).filter(_CHILDLESS)
    return childless_df.selectExpr(
        f"{keys.rel_type_sql()} AS rel_type",
        f"{lookup_by_position_sql('link', (rel.parent.label for rel in relationships))} AS parent_label",
        "CAST(parent_key AS string) AS source_id",
    )


def find_duplicate_parent_refs(keys: ModelKeys) -> DataFrame:
    """Return foreign key values that occur on multiple keyed child rows, whether or not the parent exists.

    Counts are first aggregated per salt bucket, derived from the child key, to spread hot values across tasks.
    """
    group_columns = ["link", "parent_key"]
    keyed_df = keys.roles(keys.model.relationships).filter(
        f"is_parent AND parent_key IS NOT NULL OR {KEYS_NOT_NULL}"
    )
    ref_counts_df = (
        keyed_df.selectExpr("*", keys.lane_sql("child_key"))
        .repartition(2 * keys.tasks, *group_columns, "lane")
        .groupBy(*group_columns, "lane", "child_key")
        .agg(bool_or("is_parent").alias("is_parent"), count("child_key").alias("rows"))
        .groupBy(*group_columns, "lane")
        .agg(
            *map(
                expr,
                (
                    "bool_or(is_parent) AS is_parent",
                    "sum(rows) AS rows",
                    "count(child_key) AS keys",
                ),
            )
        )
        .repartition(keys.tasks, *group_columns)
        .groupBy(*group_columns)
        .agg(
            bool_or("is_parent").alias("parent_exists"),
            F.sum("rows").alias("keyed_rows"),
            F.sum("keys").alias("child_keys"),
        )
    )
    return ref_counts_df.filter("keyed_rows > 1").selectExpr(
        f"{keys.rel_type_sql()} AS rel_type",
        "CAST(parent_key AS string) AS source_id",
        "keyed_rows AS child_rows",
        "child_keys",
        "parent_exists",
    )


def misspelled_foreign_keys(keys: ModelKeys) -> DataFrame:
    """Return orphaned foreign key values that differ from an existing key only in format, e.g. `5012.0` vs. `5012`.

    Integer values are compared ignoring surrounding spaces, leading zeros and an all-zero fractional part.
    """
    relationships = keys.model.relationships
    normalized_key = regexp_extract(
        col("parent_key").cast("string"), r"\A *0*([0-9]+)(?:[.]0*)? *\z", 1
    )
    normalized_df = (
        _aggregate_by_parent_key(keys, relationships)
        .withColumn("number", normalized_key)
        .filter("number <> ''")
    )
    suggestions_df = (
        normalized_df.filter("parent_exists")
        .groupBy("link", "number")
        .agg(F.min("parent_key").alias("suggested_key"))
    )
    return lookup(
        normalized_df.filter("NOT parent_exists AND keyed_rows > 0"),
        suggestions_df,
        ["link", "number"],
    ).selectExpr(
        f"{lookup_by_position_sql('link', (rel.child.name for rel in relationships))} AS child_table",
        f"{lookup_by_position_sql('link', (rel.column for rel in relationships))} AS child_column",
        "parent_key AS delivered_key",
        "suggested_key",
        "keyed_rows AS child_rows",
    )


def find_multi_parent_children(keys: ModelKeys) -> DataFrame:
    """Return child keys that reference two or more existing parents, along with the sorted parent keys.

    Few children have multiple distinct foreign key values, so parents are only joined and collected for those.
    """
    child_columns = ["link", "child_key"]
    pairs_df = keys.child_key_pairs().filter(KEYS_NOT_NULL)
    conflicts_df = (
        pairs_df.groupBy(child_columns)
        .agg(expr("min(parent_key) < max(parent_key) AS differs"))
        .filter("differs")
    )
    parents_df = (
        keys.roles(keys.model.relationships)
        .filter("is_parent")
        .select("link", "parent_key")
        .distinct()
    )
    return (
        lookup(
            lookup(pairs_df, conflicts_df, child_columns),
            parents_df,
            ["link", "parent_key"],
        )
        .groupBy(child_columns)
        .agg(sort_array(collect_set("parent_key")).alias("parent_keys"))
        .withColumn("parent_count", size("parent_keys").cast("bigint"))
        .filter("parent_count > 1")
        .selectExpr(
            f"{keys.rel_type_sql()} AS rel_type",
            "child_key",
            "parent_count",
            "parent_keys",
        )
    )


def check_foreign_keys(
    keys: ModelKeys, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Whether each foreign key resolves. A check whose parent is not in the model is `skipped`, never `passed`."""
    totals_df = (
        _aggregate_by_parent_key(keys, foreign_keys)
        .withColumn("orphan", expr("parent_key IS NOT NULL AND NOT parent_exists"))
        .groupBy("link")
        .agg(
            expr("sum(IF(parent_key IS NULL, all_rows, 0)) AS null_rows"),
            expr("sum(IF(parent_key IS NULL, 0, all_rows)) AS checked_rows"),
            expr("sum(IF(orphan, all_rows, 0)) AS orphan_rows"),
            expr("count_if(orphan) AS orphan_values"),
        )
    )
    foreign_keys_df = create_local_df(
        keys.spark,
        [
            (
                index,
                fk.child.name,
                fk.column,
                fk.parent.name,
                fk.parent in keys.model.entities,
            )
            for index, fk in enumerate(foreign_keys)
        ],
        "link int, child_table string, child_column string, parent_table string, delivered boolean",
    )
    return (
        foreign_keys_df.join(totals_df, "link", "left")
        .fillna(0)
        .selectExpr(
            "child_table",
            "child_column",
            "parent_table",
            "null_rows",
            *(
                f"IF(delivered, {name}, NULL) AS {name}"
                for name in ("checked_rows", "orphan_rows", "orphan_values")
            ),
            "CASE WHEN NOT delivered THEN 'skipped' WHEN orphan_rows > 0 THEN 'failed' ELSE 'passed' END AS status",
        )
    )


def check_keys(keys: ModelKeys, rules: Mapping[Rule, Entity]) -> DataFrame:
    """Check that primary keys are non-null and unique, one row per rule. Rules on the same entity share one scan."""
    totals_df = (
        keys.all_keys()
        .groupBy("kind", "key")
        .agg(count("*").alias("copies"))
        .groupBy("kind")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(key IS NULL, copies, 0)) AS null_keys"),
            expr("count_if(key IS NOT NULL AND copies > 1) AS duplicate_keys"),
            expr("sum(IF(key IS NULL, 0, copies - 1)) AS surplus_rows"),
        )
    )
    rules_df = create_local_df(
        keys.spark,
        [
            (keys.model.entities.index(entity), rule.rule_id, entity.name, entity.key)
            for rule, entity in rules.items()
        ],
        "kind int, rule_id string, table_name string, key_column string",
    )
    results_df = rules_df.join(totals_df, "kind", "left").fillna(0).drop("kind")
    return results_df.withColumn("passed", expr("null_keys + duplicate_keys = 0"))


def find_key_violations(
    keys: ModelKeys, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return violations per `table_name`, `column_name` and `key_value`, with `row_count` and `first_load_dt`.

    `problem` is `null_key` or `duplicate` for a primary key and `unresolved` for a foreign key. `guarded_table` is the
    table whose primary key should hold the value. The single aggregation yields one row per value and column.
    """
    entities = keys.model.entities
    key_specs = [
        *(ForeignKey(entity, entity, entity.key) for entity in entities),
        *foreign_keys,
    ]
    is_primary_key = f"link < {len(entities)}"
    key_exists = bool_or(expr(is_primary_key)).over(
        Window.partitionBy("guarded_table", "key_value")
    )
    violation_sql = f"""CASE WHEN key_value IS NULL THEN IF({is_primary_key}, 'null_key', NULL)
        WHEN {is_primary_key} AND row_count > 1 THEN 'duplicate' WHEN NOT key_exists THEN 'unresolved' END"""
    return (
        keys.roles(key_specs, LOAD_DATE, parents=False)
        .groupBy("link", col("parent_key").alias("key_value"))
        .agg(count("*").alias("row_count"), F.min(LOAD_DATE).alias("first_load_dt"))
        .withColumn(
            "guarded_table",
            expr(
                lookup_by_position_sql("link", (spec.parent.name for spec in key_specs))
            ),
        )
        .withColumn("key_exists", key_exists)
        .selectExpr(
            "guarded_table",
            f"{lookup_by_position_sql('link', (spec.child.name for spec in key_specs))} AS table_name",
            f"{lookup_by_position_sql('link', (spec.column for spec in key_specs))} AS column_name",
            "key_value",
            f"{violation_sql} AS problem",
            "row_count",
            "first_load_dt",
        )
        .filter("problem IS NOT NULL")
    )


def compute_key_overlap(keys: ModelKeys, candidates: Sequence[ForeignKey]) -> DataFrame:
    """Count the distinct values each candidate foreign key shares with each entity's primary key.

    To avoid pairwise joins, each value gets a bitmask of the columns it occurs in, and all counts are derived
    from those bitmasks.
    """
    entities = keys.model.entities
    key_columns = [(entity, entity.key) for entity in entities] + [
        (fk.child, fk.column) for fk in candidates
    ]
    if len(key_columns) > 63:
        raise ValueError("at most 63 keys and candidates can be compared at once")
    occurrences_df = union_all(
        keys.tables[entity.name].selectExpr(
            f"{keys.key_sql(entity, column)} AS value", f"{1 << bit}L AS columns"
        )
        for bit, (entity, column) in enumerate(key_columns)
    )
    bitmask_counts_df = (
        occurrences_df.filter("value IS NOT NULL")
        .groupBy("value")
        .agg(bit_or("columns").alias("columns"))
        .groupBy("columns")
        .agg(count("*").alias("n"))
        .unionByName(create_local_df(keys.spark, [(0, 0)], "columns bigint, n bigint"))
    )
    comparisons = [
        f"{quote_sql_literal(f'{fk.child.name}.{fk.column}')}, {child_bit}, {quote_sql_literal(entity.name)}, {parent_bit}"
        for child_bit, fk in enumerate(candidates, start=len(entities))
        for parent_bit, entity in enumerate(entities)
    ]
    stack_sql = f"stack({len(comparisons)}, {', '.join(comparisons)}) AS (child_column, child, parent_table, parent)"
    return (
        bitmask_counts_df.selectExpr("*", stack_sql)
        .groupBy("child_column", "parent_table")
        .agg(
            expr("sum(n * getbit(columns, child)) AS child_values"),
            expr("sum(n * getbit(columns, parent)) AS parent_keys"),
            expr(
                "sum(n * getbit(columns, child) * getbit(columns, parent)) AS shared_values"
            ),
        )
        .selectExpr(
            "*",
            "try_divide(shared_values, child_values) AS containment",
            "try_divide(shared_values, child_values + parent_keys - shared_values) AS overlap",
        )
    )
