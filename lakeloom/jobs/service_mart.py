"""Service mart: generate the date dimension, which no source provides, and roll up service request facts by period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    explode,
    expr,
    lit,
    quarter,
    try_divide,
)

from lakeloom.functions.date_keys import key_to_date, date_to_key
from lakeloom.functions.text import normalize_code_or_unknown
from lakeloom.model.insurance import CALENDAR_DAY, SERVICE_REQUEST, SERVICE_WORK
from lakeloom.operators.joins import lookup
from lakeloom.operators.latest import get_latest_rows
from lakeloom.session import materialize
from lakeloom.sources.lakehouse import SILVER, Lakehouse

SUMMARY_TABLE = "service_request_summary"
MART_TABLES = (CALENDAR_DAY.name, SUMMARY_TABLE)


def build_service_mart(
    lake: Lakehouse, facts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Rebuild both `MART_TABLES` in silver from the latest row per fact and request, and return the stored summary."""
    facts = materialize(get_latest_rows(facts, SERVICE_WORK.key), "service-facts")
    date_dim = lake.replace(
        SILVER,
        CALENDAR_DAY.name,
        build_date_dimension(facts.select(key_to_date("date_sk").alias("day"))),
    )
    request_types = get_latest_rows(requests, SERVICE_REQUEST.key, ["request_type_cd"])
    enriched_facts = lookup(
        facts,
        request_types.withColumn("request", col(SERVICE_REQUEST.key)),
        SERVICE_REQUEST.key,
        "left",
    )
    return lake.replace(
        SILVER,
        SUMMARY_TABLE,
        _build_summary(lookup(enriched_facts, date_dim, "date_sk", "left")),
    )


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Generate every date in each year found in the `day` column, so reports can include days with no activity."""
    years = (
        dates.filter("day IS NOT NULL").selectExpr("year(day) AS year_nbr").distinct()
    )
    dates_in_year = expr(
        "sequence(make_date(year_nbr, 1, 1), make_date(year_nbr, 12, 31))"
    )
    return years.withColumn("calendar_dt", explode(dates_in_year)).select(
        date_to_key("calendar_dt").alias("date_sk"),
        "calendar_dt",
        date_format("calendar_dt", "MMMM").alias("month_nm"),
        quarter("calendar_dt").alias("quarter_nbr"),
        "year_nbr",
    )


def _build_summary(facts: DataFrame) -> DataFrame:
    """Roll up facts by request type at month, quarter, year and total level. Unknown dates count only in the total."""
    group_columns = ["request_type", "year_nbr", "quarter_nbr", "month_nm"]
    period_level_sql = "array('month', 'quarter', 'year', 'total')[bit_count(grouping_id())] AS period_level"
    metrics = {
        "fact_count": count("*"),
        "distinct_requests": count_distinct("request"),
        "request_count": coalesce(F.sum("request_count"), lit(0)),
        "avg_resolution_hrs": try_divide(
            F.sum("resolution_hrs"), count("resolution_hrs")
        ),
    }
    return (
        facts.withColumn("request_type", normalize_code_or_unknown("request_type_cd"))
        .groupingSets([group_columns[:depth] for depth in range(1, 5)], *group_columns)
        .agg(
            expr(period_level_sql),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .filter("year_nbr IS NOT NULL OR period_level = 'total'")
        .select("period_level", *group_columns[1:], "request_type", *metrics)
    )
