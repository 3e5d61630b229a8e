"""Validate claims against the coverages of their policies.

A single policy may account for a large share of both tables, so they are never joined directly. Instead, coverages
are converted to start and end events, and running totals per policy give the coverage in force on each loss date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, count, expr, lit, when

from lakeloom.frames import union_all
from lakeloom.operators.joins import lookup
from lakeloom.session import materialize


def check_coverage(claims: DataFrame, coverages: DataFrame) -> DataFrame:
    """Return each claim with its `covers_in_force` on the loss date, their total limit as `limit_amt`, and a `status`.

    A coverage is in force from `effective_dt` to `expiration_dt` inclusive, or indefinitely if the latter is null.
    The status is the first match among `unknown`, `no_cover`, `not_in_force`, `over_limit` and `covered`.
    """
    claims = materialize(
        claims.withColumn("day", expr("bigint(unix_date(loss_dt))")), "claims"
    )
    status_sql = """CASE WHEN policy_sk IS NULL OR loss_dt IS NULL THEN 'unknown' WHEN NOT has_covers THEN 'no_cover'
        WHEN in_force = 0 THEN 'not_in_force' WHEN claimed_amt > limit_amt THEN 'over_limit' ELSE 'covered' END"""
    daily_coverage = _aggregate_active_covers(
        coverages, claims.select("policy_sk", "day").dropna()
    )
    return lookup(claims, daily_coverage, ["policy_sk", "day"], "left").selectExpr(
        "claim_sk",
        "policy_sk",
        "claimed_amt",
        "coalesce(in_force, 0) AS covers_in_force",
        "limit_amt",
        f"{status_sql} AS status",
    )


def _aggregate_active_covers(coverages: DataFrame, loss_days: DataFrame) -> DataFrame:
    """Aggregate the coverages in force for each (`policy_sk`, `day`) in `loss_days`.

    Returns their count (`in_force`), their total limit (`limit_amt`) and whether the policy has any coverage rows at
    all (`has_covers`).
    """
    is_valid_period = (
        "effective_dt IS NOT NULL AND coalesce(expiration_dt >= effective_dt, true)"
    )
    events = (
        coverages.filter("policy_sk IS NOT NULL")
        .withColumn("one", expr(f"int({is_valid_period})"))
        .selectExpr(
            "policy_sk",
            "coverage_limit_amt AS amount",
            "stack(2, bigint(unix_date(effective_dt)), one, unix_date(expiration_dt) + 1L, -one) AS (day, step)",
        )
    )
    daily_deltas = (
        union_all([events, loss_days.withColumn("asked", lit(True))])
        .groupBy("policy_sk", "day")
        .agg(
            expr("bool_or(asked) AS asked"),
            expr("sum(step) AS covers"),
            expr("sum(IF(amount IS NULL, 0, step)) AS limits"),
            expr("sum(step * amount) AS amount"),
        )
    )
    # The end event of an open-ended coverage has a null day and must sort last.
    running_window = Window.partitionBy("policy_sk").orderBy(asc_nulls_last("day"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_limit = when(
        F.sum("limits").over(running_window) > 0, F.sum("amount").over(running_window)
    )
    totals = {
        "has_covers": count("covers").over(full_window) > 0,
        "in_force": coalesce(F.sum("covers").over(running_window), lit(0)),
        "limit_amt": total_limit.cast("decimal(28,2)"),
    }
    return (
        daily_deltas.withColumns(totals)
        .filter("asked")
        .select("policy_sk", "day", *totals)
    )
