"""Queries on table grants."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.service_mart import MART_TABLES
from lakeloom.model.call_center import CALL_CENTER
from lakeloom.model.insurance import INSURANCE
from lakeloom.model.rules import CANONICAL_TABLES
from lakeloom.operators import access
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.lakehouse import BRONZE, FRAMEWORK, SILVER


def select_grantees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grantees with read access to each table, numbered in order."""
    return access.rank_grantees(ExtractReader(spark, data_dir).grants)


def obsolete_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grants to revoke because their tables are no longer written by any job.

    The framework layer is excluded, as it holds only internal job state.
    """
    source_tables = [*INSURANCE.table_names, *CALL_CENTER.table_names]
    silver_tables = [*source_tables, *CANONICAL_TABLES.values(), *MART_TABLES]
    active_tables = [
        *(f"{BRONZE}.{table}" for table in source_tables),
        *(f"{SILVER}.{table}" for table in silver_tables),
    ]
    return access.find_out_of_scope_grants(
        ExtractReader(spark, data_dir).grants, active_tables, FRAMEWORK
    )
