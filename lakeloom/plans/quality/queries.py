"""Queries that apply the data quality rules, individually or together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeloom.frames import map_concurrently, union_all
from lakeloom.jobs.routing import read_routed_rows
from lakeloom.jobs.version_history import VersionHistory
from lakeloom.model import rules
from lakeloom.model.insurance import (
    BUSINESS_KEYS,
    CALL,
    CALL_TYPE,
    CLAIM,
    CORE,
    CSV_ENTITIES,
    EVENT_TIMES,
    FOREIGN_KEYS,
    GENERATES_CLAIM,
    HAS_AGENT_EVENT,
    HAS_PAYMENT,
    INSURANCE,
    PARTY,
    POLICY,
    SERVICE_REQUEST,
)
from lakeloom.model.specs import LOAD_DATE, Entity, GraphModel
from lakeloom.operators import history, integrity, orphans, quality
from lakeloom.plans import FIRST_LOAD_UNTIL
from lakeloom.session import scratch_folder
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import Lakehouse
from lakeloom.sources.logs import QualityLog


def dq_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fourteen rules that require each table's primary key to be present and unique."""
    return integrity.check_keys(
        ExtractReader(spark, data_dir).keys(INSURANCE), rules.KEY_RULES
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity for each of the eighteen declared foreign keys."""
    return integrity.check_foreign_keys(
        ExtractReader(spark, data_dir).keys(INSURANCE), FOREIGN_KEYS
    )


def dq_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return this run's quality results per table, load date and record-level rule to identify bad loads."""
    failures_df = quality.count_daily_failures(
        CORE, ExtractReader(spark, data_dir).tables(CORE)
    )
    log_df = QualityLog(Lakehouse.scratch(spark)).append(failures_df)
    return log_df.select(
        "table_name",
        LOAD_DATE,
        "rule_id",
        "rule_level",
        "severity",
        "rows_checked",
        "rows_failed",
        "passed",
    )


def dq_cascade_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that would be rejected as orphans, including those orphaned by cascading rejections."""
    return orphans.cascade_rejects(ExtractReader(spark, data_dir).keys(CORE))


def dq_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and policies with an invalid SCD Type 2 history.

    A history is invalid if it has gaps, overlaps or inverted validity periods, or lacks exactly one current version.
    """
    reader = ExtractReader(spark, data_dir)
    validity_columns = ("effective_dtm", "expiry_dtm", "current_ind")
    versions_df = union_all(
        reader.latest(entity, business_key, *validity_columns).selectExpr(
            f"'{entity.name}' AS table_name",
            f"{business_key} AS business_key",
            f"{entity.key} AS key",
            *validity_columns,
        )
        for entity, business_key in BUSINESS_KEYS.items()
    )
    return history.find_history_violations(
        versions_df, ["table_name", "business_key"], "key"
    )


def version_history_merge_job(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Merge two batches of customers and policies and return the stored versions, flagging repaired periods."""

    def merge_history(entity: Entity) -> DataFrame:
        store = VersionHistory(
            spark, scratch_folder(spark, "history"), entity, BUSINESS_KEYS[entity]
        )
        for batch in ExtractReader(spark, data_dir).split(first_load_until):
            store.merge(batch.table(entity))
        key_exprs = (
            f"'{entity.name}' AS table_name",
            f"{entity.key} AS key_value",
            f"{store.business_key} AS business_key",
        )
        return store.versions().selectExpr(
            *key_exprs,
            "version_no",
            "effective_dtm",
            "expiry_dtm",
            "current_ind",
            "repaired",
        )

    return union_all(map_concurrently(spark, merge_history, BUSINESS_KEYS))
