"""Queries that validate keys and relationships before the graph is built."""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.model.call_center import CALL_CENTER
from lakeloom.model.insurance import (
    AGENT_EVENT,
    CALL,
    CORE,
    HAS_TERMINATION,
    INSURANCE,
    TERMINATION,
    UNCONFIRMED_KEYS,
)
from lakeloom.model.specs import LOAD_DATE, GraphModel
from lakeloom.operators import calls, integrity
from lakeloom.sources.extracts import ExtractReader


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each relationship for invalid and orphaned children, childless parents and cardinality violations."""
    audit_df = integrity.audit_relationships(
        ExtractReader(spark, data_dir).keys(INSURANCE)
    )
    return audit_df.select(
        "rel_type", "cardinality", *integrity.VIOLATION_COLUMNS, "skipped", "passed"
    )


def one_to_one_gate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each load date, whether calls and terminations match one-to-one as the graph load requires."""
    return integrity.audit_one_to_one_by_day(
        ExtractReader(spark, data_dir).keys(GraphModel.of(HAS_TERMINATION)),
        HAS_TERMINATION,
    )


def invalid_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows that cannot produce an edge because their primary or foreign key is null."""
    return integrity.find_invalid_key_rows(
        ExtractReader(spark, data_dir).keys(CORE), LOAD_DATE
    )


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child rows whose foreign key has no matching parent."""
    return integrity.find_orphan_children(
        ExtractReader(spark, data_dir).keys(CORE), LOAD_DATE
    )


def childless_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parents that no child references, such as customers without policies."""
    return integrity.find_childless_parents(ExtractReader(spark, data_dir).keys(CORE))


def duplicate_parent_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values shared by multiple child rows, showing each relationship's actual fan-out."""
    return integrity.find_duplicate_parent_refs(
        ExtractReader(spark, data_dir).keys(CORE)
    )


def children_with_several_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children that reference multiple parents, which the cardinality audit does not detect."""
    return integrity.find_multi_parent_children(
        ExtractReader(spark, data_dir).keys(CORE)
    )


def confirm_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unconfirmed foreign key with every table's primary key to identify its parent table."""
    return integrity.compute_key_overlap(
        ExtractReader(spark, data_dir).keys(CORE), UNCONFIRMED_KEYS
    )


def contact_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminations and agent events whose contact id conflicts with that of the referenced call."""
    reader = ExtractReader(spark, data_dir)
    child_tables = {
        entity: reader.table(entity) for entity in (TERMINATION, AGENT_EVENT)
    }
    return calls.find_contact_conflicts(reader.table(CALL), child_tables)


def misspelled_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call-centre foreign keys that fail to produce an edge only because of their numeric formatting."""
    return integrity.misspelled_foreign_keys(
        ExtractReader(spark, data_dir).keys(CALL_CENTER)
    )
