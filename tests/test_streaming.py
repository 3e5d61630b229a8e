"""Tests that streaming jobs match their batch results regardless of arrival order or crashes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lakeloom.model.insurance import CALL, CLAIM, HAS_PAYMENT, PAYMENT
from lakeloom.model.specs import GraphModel
from lakeloom.plans.catalog import discover_queries
from lakeloom.plans.expected import load_statements
from lakeloom.plans.streams import queries
from lakeloom.streaming.calls import ContactSessionization
from lakeloom.streaming.graph import EdgeMerge
from tests.builders import entity_table, hour
from tests.compare import assert_matches_sql, to_multiset, collect_rows, running_ahead

STREAM_QUERIES = discover_queries(queries)


def ingest_batch(job, *tables):
    """Append one batch to each input stream and run the job until all available data is processed."""
    streams = []
    for index, df in enumerate(tables):
        df.write.mode("append").parquet(f"{job.root}/inbox/{index}")
        streams.append(
            job.spark.readStream.schema(df.schema).parquet(f"{job.root}/inbox/{index}")
        )
    job.start(*streams).awaitTermination()


def replay_with_a_crash(job, *tables):
    """Ingest rows out of event-time order and delete the second batch's checkpoint commit so Spark replays it."""
    for batch in range(3):
        ingest_batch(
            job, *(table.filter(pmod(F.hash("*"), lit(3)) == batch) for table in tables)
        )
        if batch == 1:
            commits_dir = Path(job.root, "progress", "commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink(missing_ok=True)
    return job.result()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    def compare(name):
        assert_matches_sql(
            STREAM_QUERIES[name](spark, odd_dir), odd_dir, load_statements()[name]
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "replay", replay_with_a_crash)
        with running_ahead(request, compare) as futures:
            yield futures


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_out_of_order_rows_and_replayed_batch_do_not_change_results(comparisons, name):
    comparisons[name].result()


def test_late_contact_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*hours):
        job = ContactSessionization(spark, str(tmp_path))
        calls = [(offset, 1, hour(offset)) for offset in hours]
        ingest_batch(
            job,
            entity_table(
                spark, CALL, "route_call_sk customer_sk call_start_dtm", calls
            ),
        )
        return collect_rows(job.result(), "first_start", "contacts")

    assert ingest_and_get_sessions(0, 24, 48) == to_multiset(
        [(hour(0), 1), (hour(24), 1), (hour(48), 1)]
    )
    assert ingest_and_get_sessions(0, 23) == to_multiset([(hour(0), 3), (hour(48), 1)])


def test_child_is_buffered_until_parent_arrives(spark, tmp_path):
    def ingest_and_count_edges(claims, payments):
        job = EdgeMerge(spark, str(tmp_path), GraphModel.of(HAS_PAYMENT))
        parents_df = entity_table(spark, CLAIM, "claim_sk", claims)
        ingest_batch(
            job,
            parents_df,
            entity_table(spark, PAYMENT, "payment_sk claim_sk", payments),
        )
        return job.result().count(), job.waiting().count()

    assert ingest_and_count_edges([], [(1, 7), (1, 7)]) == (0, 1)
    assert ingest_and_count_edges([(7,)], []) == (1, 0)
    assert ingest_and_count_edges([], [(1, 7), (2, 7)]) == (2, 0)
