"""Streaming jobs for contact centre monitoring."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    timestamp_diff,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.frames import union_all
from lakeloom.functions.text import normalize_code_or_unknown
from lakeloom.operators.joins import lookup, mark_orphans
from lakeloom.sources.datasets import AppendDataset, SnapshotDataset, UpsertDataset
from lakeloom.streaming.job import StreamJob, foreach_deduplicated_batch


class HourlyCallQuality(StreamJob):
    """Counts calls, null keys and null or unknown customers per hour and channel."""

    COUNTS = {
        "row_count": "true",
        "null_keys": "route_call_sk IS NULL",
        "null_customers": "customer_sk IS NULL",
        "unknown_customers": "unknown_customer",
    }

    def __init__(self, spark: SparkSession, root: str, party_keys: DataFrame):
        super().__init__(spark, root)
        self.party_keys = party_keys
        schema = "hour_start timestamp_ntz, channel string, " + ", ".join(
            f"{name} bigint" for name in self.COUNTS
        )
        self._figures = SnapshotDataset(spark, f"{root}/figures", schema)

    def writer(self, calls_df: DataFrame) -> DataStreamWriter:
        # Avoid date_trunc, which would convert the timestamp_ntz through the session time zone.
        hour_start = expr(
            "CAST(date(call_start_dtm) AS timestamp_ntz) + make_dt_interval(0, hour(call_start_dtm))"
        )
        hourly_calls_df = calls_df.filter("call_start_dtm IS NOT NULL").select(
            hour_start.alias("hour_start"),
            normalize_code_or_unknown("channel_cd").alias("channel"),
            "route_call_sk",
            "customer_sk",
        )
        return hourly_calls_df.writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._figures.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = mark_orphans(
            batch_df, col("customer_sk"), self.party_keys, "unknown_customer"
        )
        increments_df = flagged_df.selectExpr(
            "hour_start",
            "channel",
            *(f"int({condition}) AS {name}" for name, condition in self.COUNTS.items()),
        )
        grouped = union_all(
            [self._figures.read(before=batch_id), increments_df]
        ).groupBy("hour_start", "channel")
        self._figures.write(
            grouped.agg(*(F.sum(name).alias(name) for name in self.COUNTS)), batch_id
        )


class ContactSessionization(StreamJob):
    """Groups each customer's distinct contacts into sessions (episodes), split by a gap of 24 hours or more.

    Contacts on the same calendar day always share a session, so they are pre-aggregated by day. The window that
    merges them with stored sessions is then bounded by the number of days, regardless of a customer's call volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        contact_schema = (
            "customer_sk bigint, route_call_sk bigint, call_start_dtm timestamp_ntz"
        )
        session_schema = "customer_sk bigint, first_start timestamp_ntz, last_start timestamp_ntz, contacts bigint"
        self._contacts = AppendDataset(spark, f"{root}/contacts", contact_schema)
        self._episodes = UpsertDataset(
            spark, f"{root}/episodes", session_schema, key=["customer_sk"]
        )

    def writer(self, calls_df: DataFrame) -> DataStreamWriter:
        contacts_df = calls_df.select(*self._contacts.schema.names).dropna()
        return foreach_deduplicated_batch(contacts_df, self._contacts, self._extend)

    def result(self) -> DataFrame:
        return self._episodes.read()

    def _extend(self, contacts_df: DataFrame, batch_id: int) -> None:
        daily_df = contacts_df.groupBy(
            "customer_sk", col("call_start_dtm").cast("date").alias("day")
        ).agg(
            F.min("call_start_dtm").alias("first_start"),
            F.max("call_start_dtm").alias("last_start"),
            count("*").alias("contacts"),
        )
        customer_window = Window.partitionBy("customer_sk").orderBy(
            "first_start", "last_start"
        )
        previous_contact_time = F.max("last_start").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            union_all(
                [
                    self._episodes.read(before=batch_id, keys=contacts_df),
                    daily_df.drop("day"),
                ]
            )
            .withColumn(
                "opens",
                col("first_start") >= previous_contact_time + expr("INTERVAL 24 HOURS"),
            )
            .withColumn("episode", count_if("opens").over(customer_window))
            .groupBy("customer_sk", "episode")
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("contacts").alias("contacts"),
            )
        )
        self._episodes.write(sessions_df.drop("episode"), batch_id)


class TerminationCheck(StreamJob):
    """Matches calls to terminations that follow `within` a time limit, and reports unmatched rows on both sides.

    A stream-stream outer join would need a watermark and would never emit the final unmatched calls. Instead, matches
    are stored incrementally, and unmatched rows are computed with an anti join when the result is read.
    """

    CALL = ["route_call_sk", "call_start_dtm"]
    TERMINATION = ["route_call_sk", "termination_call_sk", "termination_dtm"]
    SCHEMA = "route_call_sk bigint, call_start_dtm timestamp_ntz, termination_call_sk bigint, termination_dtm timestamp_ntz"

    def __init__(
        self, spark: SparkSession, root: str, within: timedelta = timedelta(hours=4)
    ):
        super().__init__(spark, root)
        self.within = within
        self._arrived = AppendDataset(spark, f"{root}/arrived", self.SCHEMA)
        self._pairs = AppendDataset(spark, f"{root}/pairs", self.SCHEMA)

    def writer(
        self, calls_df: DataFrame, terminations_df: DataFrame
    ) -> DataStreamWriter:
        events_df = union_all(
            [
                calls_df.select(self.CALL).dropna(),
                terminations_df.select(self.TERMINATION).dropna(),
            ]
        )
        return foreach_deduplicated_batch(events_df, self._arrived, self._add_pairs)

    def result(self) -> DataFrame:
        events_df = self._arrived.read()
        pairs_df = self._pairs.read()
        unmatched_dfs = [
            events_df.dropna(subset=join_keys)
            .join(pairs_df.select(join_keys).distinct(), join_keys, "left_anti")
            .withColumn("status", lit(status))
            for join_keys, status in (
                (self.CALL, "no_termination"),
                (self.TERMINATION, "no_call"),
            )
        ]
        return union_all([pairs_df.withColumn("status", lit("paired")), *unmatched_dfs])

    def _add_pairs(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = coalesce("call_start_dtm", "termination_dtm")
        # Collect as a string, since a Python datetime would be reinterpreted in the session time zone.
        min_event_time = lit(
            batch_df.agg(F.min(event_time).cast("string")).first()[0]
        ).cast("timestamp_ntz")
        history_df = self._arrived.read(before=batch_id).filter(
            event_time >= min_event_time - self.within
        )
        self._pairs.write(
            self._pair(batch_df, history_df.union(batch_df)).union(
                self._pair(history_df, batch_df)
            ),
            batch_id,
        )

    def _pair(self, calls_df: DataFrame, terminations_df: DataFrame) -> DataFrame:
        """Join on call key and time bucket, so that a heavily reused key only joins to terminations close in time."""
        start_time = col("call_start_dtm")
        end_time = col("termination_dtm")
        candidate_buckets = explode(
            array(self._slot(start_time), self._slot(start_time) + 1)
        )
        starts_df = (
            calls_df.select(self.CALL).dropna().withColumn("slot", candidate_buckets)
        )
        ends_df = (
            terminations_df.select(self.TERMINATION)
            .dropna()
            .withColumn("slot", self._slot(end_time))
        )
        candidates_df = lookup(starts_df, ends_df, ["route_call_sk", "slot"]).drop(
            "slot"
        )
        return candidates_df.filter(
            end_time.between(start_time, start_time + self.within)
        )

    def _slot(self, event_time: Column) -> Column:
        epoch_micros = timestamp_diff(
            "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), event_time
        )
        return floor(
            epoch_micros.cast("decimal(20,0)")
            / (self.within // timedelta(microseconds=1))
        )
