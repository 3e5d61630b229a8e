"""Append-only log tables in the framework layer: run audits, data quality results and key violations."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from lakeloom.frames import create_local_df
from lakeloom.functions.text import quote_sql_literal
from lakeloom.model.rules import Rule
from lakeloom.session import unique_name
from lakeloom.sources.datasets import AppendDataset
from lakeloom.sources.lakehouse import BRONZE, FRAMEWORK, SILVER, Lakehouse

SUCCESS = "success"
FAILED = "failed"

# The steps of the graph stage.
GATE = "gate"
NODES = "nodes"
EDGES = "edges"


class _LogTable:
    """A catalog table with one partition per append, which makes appends atomic."""

    def __init__(self, lake: Lakehouse, table: str, schema: str):
        self.spark = lake.spark
        self._name = lake.name(FRAMEWORK, table)
        root = f"{lake.root}/logs/{table}"
        self._entries = AppendDataset(lake.spark, root, schema)
        if not lake.exists(FRAMEWORK, table):
            self.spark.sql(
                f"CREATE TABLE {self._name} ({schema}, commit string) "
                f"USING parquet PARTITIONED BY (commit) LOCATION {quote_sql_literal(root)}"
            )
            self._add_partitions(list(self._entries.commits.folders().values()))

    def read(self) -> DataFrame:
        return self.spark.table(self._name).drop("commit")

    def _append(self, df: DataFrame) -> None:
        self._entries.write(df.to(self._entries.schema))
        self._add_partitions([self._entries.commits.latest()])

    def _add_partitions(self, folders: Sequence[str]) -> None:
        if partition_specs := " ".join(
            f"PARTITION (commit = '{folder.rpartition('=')[2]}')" for folder in folders
        ):
            self.spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}"
            )


@dataclass(frozen=True)
class LoadStatus:
    """The outcome of loading one table."""

    table_name: str
    status: str
    start_time: datetime
    end_time: datetime
    records: int = 0
    error: str | None = None


class AuditLog(_LogTable):
    """`framework.audit_log`: one record for each table, gate, label and relationship that a step has attempted.

    Runs are numbered from 1. A step goes on with the latest run unless that has already come as far, so the steps of
    a load share their number whether they are started together or one by one.
    """

    STEPS = (BRONZE, SILVER, GATE, NODES, EDGES)
    SCHEMA = (
        "run_no int, job_name string, table_name string, status string, "
        "start_time timestamp, end_time timestamp, records bigint, error string"
    )

    def __init__(self, lake: Lakehouse):
        super().__init__(lake, "audit_log", self.SCHEMA)
        self._last_runs: dict[str, int] | None = (
            None if self._entries.commits.latest() else {}
        )

    def record_run(self, job_name: str, statuses: Iterable[LoadStatus]) -> None:
        if self._last_runs is None:
            self._last_runs = dict(
                self.read().groupBy("job_name").max("run_no").collect()
            )
        latest_run = max(self._last_runs.values(), default=1)
        upstream_steps = (
            self.STEPS[: self.STEPS.index(job_name)] if job_name in self.STEPS else ()
        )
        run_no = latest_run + any(
            run == latest_run and job not in upstream_steps
            for job, run in self._last_runs.items()
        )
        entries_df = create_local_df(
            self.spark,
            [(run_no, job_name, *astuple(status)) for status in statuses],
            self.SCHEMA,
        )
        self._append(entries_df.coalesce(1))
        self._last_runs[job_name] = run_no


@contextmanager
def audited(
    trail: AuditLog | None, job_name: str, names: Iterable[str]
) -> Iterator[dict[str, int]]:
    """Log a step's success or failure to `trail`, if given. Yields a dict for the caller to fill with record counts."""
    start_time, record_counts, error = datetime.now(UTC), dict.fromkeys(names, 0), None
    try:
        yield record_counts
    except BaseException as exc:
        error = format_error(exc)
        raise
    finally:
        if trail and record_counts:
            outcome = (FAILED if error else SUCCESS, start_time, datetime.now(UTC))
            trail.record_run(
                job_name,
                [
                    LoadStatus(name, *outcome, count, error)
                    for name, count in record_counts.items()
                ],
            )


def format_error(error: BaseException) -> str:
    """Return the exception type and message, without the JVM stack trace."""
    return f"{type(error).__name__}: {error}".split("\n\tat ")[0]


class QualityLog(_LogTable):
    """`framework.quality_log`: how many rows each rule checked and failed. One instance stands for one run.

    `load_dt` and `subject` (a column, key or file) narrow an entry down; `details` holds further figures as JSON.
    """

    SCHEMA = (
        "run_id string, logged_at timestamp, rule_id string, rule_level string, severity string, table_name string, "
        "load_dt date, subject string, rows_checked bigint, rows_failed bigint, passed boolean, details string"
    )

    def __init__(self, lake: Lakehouse):
        super().__init__(lake, "quality_log", self.SCHEMA)
        self.run_id = unique_name()

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append entries built by `to_quality_log_entries` and return all entries for this run."""
        self._append(
            entries_df.withColumns(
                {"run_id": lit(self.run_id), "logged_at": current_timestamp()}
            )
        )
        return self.read().filter(col("run_id") == self.run_id)


class KeyLog(_LogTable):
    """`framework.key_log`: every missing, duplicate or orphaned key value found by a key rule, per run."""

    SCHEMA = (
        "run_id string, rule_id string, table_name string, column_name string, key_value bigint, problem string, "
        "row_count bigint, first_load_dt date, rule_level string, severity string, disposition string"
    )

    def __init__(self, lake: Lakehouse):
        super().__init__(lake, "key_log", self.SCHEMA)

    def append(self, violations_df: DataFrame, run_id: str) -> DataFrame:
        """Append key violations under their quality log `run_id` and return the stored rows."""
        self._append(violations_df.withColumn("run_id", lit(run_id)))
        return self._entries.last_written().drop("run_id")


def to_quality_log_entries(
    results_df: DataFrame,
    rule: Rule,
    details: Sequence[str] = (),
    **log_columns: Column,
) -> DataFrame:
    """Convert a rule's results to quality log entries.

    `log_columns` supplies expressions for log columns that are missing or named differently in `results_df`.
    If there is no `passed` column, it defaults to `rows_failed == 0`.
    """
    metadata_columns = {
        "rule_id": lit(rule.rule_id),
        "rule_level": lit(rule.level),
        "severity": lit(rule.severity),
    }
    if details:
        metadata_columns["details"] = to_json(struct(*details))
    entries_df = results_df.withColumns(metadata_columns | log_columns)
    return (
        entries_df
        if "passed" in entries_df.columns
        else entries_df.withColumn("passed", col("rows_failed") == 0)
    )
