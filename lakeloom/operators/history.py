"""Validation and as-of lookups for SCD Type 2 tables.

Each version is valid from `effective_dtm` (inclusive) to `expiry_dtm` (exclusive, or null if open-ended).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from lakeloom.frames import union_all
from lakeloom.functions.text import parse_yes_no
from lakeloom.operators.joins import lookup
from lakeloom.operators.ordering import with_previous

# Offset epoch days so that every date maps to a non-negative number below 2**32.
_DAY_OFFSET = 2**31
_MAX_DAY_NUMBER = 2**32 - 1


def find_history_violations(
    versions: DataFrame, group_columns: list[str], key: str
) -> DataFrame:
    """Find groups that have gaps, overlaps or reversed periods, or that do not have exactly one current version."""
    dated_versions = versions.dropna(subset=[*group_columns, "effective_dtm"]).select(
        *group_columns,
        key,
        "effective_dtm",
        "expiry_dtm",
        parse_yes_no("current_ind").alias("is_current"),
    )
    return (
        with_previous(
            dated_versions, group_columns, ["effective_dtm", key], ["expiry_dtm"]
        )
        .groupBy(*group_columns)
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current) AS current_versions"),
            expr("count_if(previous.expiry_dtm < effective_dtm) AS gaps"),
            expr(
                "count_if(previous IS NOT NULL AND (previous.expiry_dtm > effective_dtm) IS NOT FALSE) AS overlaps"
            ),
            expr("count_if(expiry_dtm < effective_dtm) AS reversed_periods"),
        )
        .filter("gaps + overlaps + reversed_periods > 0 OR current_versions <> 1")
    )


def get_versions_as_of(
    versions: DataFrame, as_of_days: DataFrame, business_key: str, columns: list[str]
) -> DataFrame:
    """Return the `version` in force at the start of the day, if any, for each `business_key` and `day` in `as_of_days`.

    `version` is a struct of `effective_dtm` and `columns`. If versions overlap, the greatest struct is returned.

    An implicit interval tree replaces a range join, so a key can have any number of versions and days. The date range
    is bisected recursively, and each period is assigned to the highest split point it spans, which sets its `level`.
    The period covers every day from its first day to the split point, and from the split point to its last day. Among
    periods sharing a split point, the greatest version covering a day is therefore a running maximum towards that
    point. Each day is probed once per distinct level among its key's periods.
    """
    one_microsecond = "INTERVAL 1 MICROSECOND"
    periods = (
        versions.selectExpr(
            business_key,
            f"struct(effective_dtm, {', '.join(columns)}) AS version",
            f"{_day_number_sql(f'effective_dtm - {one_microsecond}')} + 1 AS first_day",
            f"coalesce({_day_number_sql(f'expiry_dtm - {one_microsecond}')}, {_MAX_DAY_NUMBER}) AS last_day",
        )
        .filter(f"{business_key} IS NOT NULL AND first_day <= last_day")
        .withColumn("level", expr("length(bin(first_day ^ last_day)) - 1"))
    )
    endpoints = periods.selectExpr(
        business_key,
        "level",
        "explode(array(first_day, last_day)) AS number",
        "version",
    )
    probes = lookup(
        as_of_days, periods.select(business_key, "level").distinct(), business_key
    ).selectExpr(business_key, "level", f"{_day_number_sql('day')} AS number", "day")
    # Pre-aggregate so that each window partition holds at most one row per calendar day.
    grouped_points = union_all([endpoints, probes]).groupBy(
        business_key, "level", "number"
    )
    subtree_id = expr("shiftright(number, level)")
    running_window = Window.partitionBy(business_key, "level", subtree_id).orderBy(
        when(subtree_id % 2 == 0, col("number")).otherwise(-col("number"))
    )
    return (
        grouped_points.agg(F.max("version").alias("version"), F.max("day").alias("day"))
        .withColumn("version", F.max("version").over(running_window))
        .dropna(subset=["day", "version"])
        .groupBy(business_key, "day")
        .agg(F.max("version").alias("version"))
    )


def _day_number_sql(datetime_sql: str) -> str:
    return f"(unix_date(CAST({datetime_sql} AS date)) + {_DAY_OFFSET})"
