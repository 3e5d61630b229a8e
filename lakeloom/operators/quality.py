"""Record-level data quality checks and the disposition they assign to each row."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from lakeloom.frames import Tables, add_projection_barrier, union_all
from lakeloom.functions.text import quote_sql_literal, quoted
from lakeloom.model import rules
from lakeloom.model.rules import Rule
from lakeloom.model.specs import LOAD_DATE, Entity, ForeignKey, GraphModel
from lakeloom.operators.column_types import typed_values_sql
from lakeloom.operators.joins import lookup, mark_orphans
from lakeloom.operators.latest import mark_superseded, get_recency_order


@dataclass(frozen=True)
class Check:
    """A rule applied to a table. `fails` is any Boolean expression over the row; null counts as passing."""

    rule: Rule
    fails: Column
    disposition: str


def collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def not_null_check(columns: Sequence[str], disposition: str) -> Check:
    """Build a check that fails if any of the columns is null. Empty strings pass."""
    any_null = " OR ".join(f"{quoted(column)} IS NULL" for column in columns)
    return Check(rules.MANDATORY, expr(any_null or "false"), disposition)


def value_violations_sql(df: DataFrame, entity: Entity) -> dict[tuple[str, str], str]:
    """Return SQL predicates that detect invalid values, keyed by column and violation (`type` or `length`).

    A column that already has its declared type cannot have a type violation.
    """
    typed_exprs = typed_values_sql(df, entity.types)
    violations = {}
    for field in entity.fields:
        column = quoted(field.name)
        if field.max_length is not None:
            violations[field.name, "length"] = f"length({column}) > {field.max_length}"
        elif typed_exprs[field.name] != column:
            violations[field.name, "type"] = (
                f"({column} IS NOT NULL AND {typed_exprs[field.name]} IS NULL)"
            )
    return violations


def schema_conformance_check(
    df: DataFrame, entity: Entity, disposition: str, check_lengths: bool = True
) -> Check:
    """Build a check that fails if a value violates its declared type or, with `check_lengths`, its maximum length."""
    violations = value_violations_sql(df, entity)
    any_violation = " OR ".join(
        sql for (_, kind), sql in violations.items() if check_lengths or kind == "type"
    )
    return Check(rules.DATATYPE, expr(any_violation or "false"), disposition)


def collect_invalid_values(df: DataFrame, entity: Entity) -> Column:
    """Return each row's invalid values as an array of (`column_name`, `raw_value`, `problem`) structs."""
    violation_structs = ", ".join(
        f"IF({sql}, struct({quote_sql_literal(name)} AS column_name, {quoted(name)} AS raw_value, '{kind}' AS problem), NULL)"
        for (name, kind), sql in value_violations_sql(df, entity).items()
    )
    return expr(f"array_compact(array({violation_structs}))")


def passes_all(checks: Sequence[Check]) -> Column:
    return coalesce(*(when(check.fails, False) for check in checks), lit(True))


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add `failed_rules` (the IDs of all rules a row fails) and `disposition` (from the first failed check)."""
    # Evaluate each check once, outside `array_compact`, whose arguments Spark interprets instead of using codegen.
    flags = {f"_fails_{index}": check.fails for index, check in enumerate(checks)}
    evaluated = [
        replace(check, fails=col(flag))
        for flag, check in zip(flags, checks, strict=True)
    ]
    rule_ids = array(
        lit(""), *(when(c.fails, c.rule.rule_id).otherwise("") for c in evaluated)
    )
    failed_rules = when(passes_all(evaluated), array()).otherwise(
        array_distinct(array_remove(rule_ids, ""))
    )
    disposition = coalesce(
        *(when(check.fails, check.disposition) for check in evaluated),
        lit(rules.ACCEPT),
    )
    return (
        df.withColumns(flags)
        .withColumns({"failed_rules": failed_rules, "disposition": disposition})
        .drop(*flags)
    )


def validate_entity(
    df: DataFrame,
    entity: Entity,
    checks: Sequence[Check],
    parent_keys: Mapping[ForeignKey, DataFrame],
    deduplicate: bool = True,
) -> DataFrame:
    """Validate an entity's rows against `checks`, then check key uniqueness, then referential integrity.

    Among the rows that pass `checks`, all but the latest per key are marked as duplicates. A row is flagged if a
    foreign key is missing from its `parent_keys`. Strings are compared as their declared types but returned unchanged.
    """
    typed_exprs = typed_values_sql(df, entity.types)
    marked_df, key_checks = df, []
    for index, (foreign_key, parent_keys_df) in enumerate(parent_keys.items()):
        marked_df = mark_orphans(
            marked_df,
            expr(typed_exprs[foreign_key.column]),
            parent_keys_df,
            f"_orphan_{index}",
        )
        key_checks.append(
            Check(
                rules.foreign_key_rule(foreign_key.parent),
                col(f"_orphan_{index}"),
                rules.FLAG,
            )
        )
    if deduplicate:
        typed_order = [
            typed_exprs[column]
            for column in get_recency_order(list(entity.types))
            if column in typed_exprs
        ]
        # Use the raw values as the final tiebreaker, so that a retried task keeps the same row.
        order = list(dict.fromkeys([*typed_order, *map(quoted, typed_exprs)]))
        marked_df = mark_superseded(
            marked_df,
            expr(typed_exprs[entity.key]),
            order,
            "_superseded",
            passes_all(checks),
        )
        key_checks.insert(
            0, Check(rules.DUPLICATE_KEY, col("_superseded"), rules.DEDUPLICATE)
        )
    validated_df = apply_checks(marked_df, [*checks, *key_checks]).selectExpr(
        *map(quoted, typed_exprs), "failed_rules", "disposition"
    )
    return add_projection_barrier(validated_df, "failed_rules", "disposition")


def classify_duplicates(
    superseded: DataFrame, survivors: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Join each superseded row to the `survivor` for its key and assign a `disposition`.

    Rows that match the survivor on `columns` are marked for deduplication, and conflicting rows for quarantine.
    """
    survivors_by_key = survivors.filter(f"{quoted(key)} IS NOT NULL").select(
        quoted(key), struct("*").alias("survivor")
    )
    joined_df = lookup(superseded, survivors_by_key, key)
    is_duplicate = expr(
        " AND ".join(
            f"{quoted(column)} <=> survivor.{quoted(column)}" for column in columns
        )
    )
    return joined_df.withColumn(
        "disposition", when(is_duplicate, rules.DEDUPLICATE).otherwise(rules.QUARANTINE)
    )


def count_daily_failures(model: GraphModel, tables: Tables) -> DataFrame:
    """Count `rows_checked` and `rows_failed` per table, load date and record-level rule, evaluated independently.

    Primary keys and the foreign keys of relationships are mandatory. To avoid ranking rows, the duplicate count
    includes every row with a non-null key, then subtracts one per key on that key's first load date.
    """
    count_columns = {
        rules.MANDATORY: "incomplete",
        rules.DATATYPE: "misfit",
        rules.DUPLICATE_KEY: "repeated",
    }
    failure_dfs, key_dfs = [], []
    for entity in model.entities:
        df = tables[entity.name].withColumn("table_name", lit(entity.name))
        required = [
            entity.key,
            *(relationship.column for relationship in model.parents_of(entity)),
        ]
        failure_dfs.append(
            df.select(
                "table_name",
                LOAD_DATE,
                lit(1).alias("rows_checked"),
                not_null_check(required, rules.REJECT)
                .fails.cast("int")
                .alias("incomplete"),
                schema_conformance_check(df, entity, rules.QUARANTINE)
                .fails.cast("int")
                .alias("misfit"),
                isnotnull(entity.key).cast("int").alias("repeated"),
            )
        )
        key_dfs.append(
            df.selectExpr("table_name", f"{quoted(entity.key)} AS key", LOAD_DATE)
        )
    grouped_keys = (
        union_all(key_dfs).filter("key IS NOT NULL").groupBy("table_name", "key")
    )
    adjustments_df = grouped_keys.agg(F.min(LOAD_DATE).alias(LOAD_DATE)).selectExpr(
        "table_name", LOAD_DATE, "-1 AS repeated"
    )
    stack_args = ", ".join(
        f"'{r.rule_id}', '{r.level}', '{r.severity}', {column}"
        for r, column in count_columns.items()
    )
    return (
        union_all([*failure_dfs, adjustments_df])
        .groupBy("table_name", LOAD_DATE)
        .agg(
            *(
                expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in ("rows_checked", *count_columns.values())
            )
        )
        .selectExpr(
            "table_name",
            LOAD_DATE,
            "rows_checked",
            f"stack({len(count_columns)}, {stack_args}) AS (rule_id, rule_level, severity, rows_failed)",
        )
        .withColumn("passed", col("rows_failed") == 0)
    )
