"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import count

from lakeloom.model.insurance import CORE
from lakeloom.operators.sketches import KeyBloomFilter
from lakeloom.plans.estimates import queries
from lakeloom.plans.expected import with_views
from lakeloom.session import temporary_settings
from tests.compare import to_multiset, physical_plan, collect_rows, sql_rows


def test_key_counts_are_within_five_percent(spark, data_dir):
    query = """SELECT table_name, coalesce(strftime(load_dt, '%Y-%m'), 'all'), count(key), count(DISTINCT key)
        FROM core_rows GROUP BY table_name, ROLLUP (strftime(load_dt, '%Y-%m'))"""
    exact = {row[:3]: row[3] for row in sql_rows(data_dir, with_views(query))}
    approx = queries.approx_key_counts(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in approx) == to_multiset(exact)
    assert all(
        abs(row.approx_keys - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]])
        for row in approx
    )


def test_hot_keys_include_all_frequent_and_no_rare_values(spark, data_dir):
    approx = queries.approx_hot_keys(spark, data_dir).collect()
    for rel in CORE.relationships:
        query = f"SELECT {rel.column}, count(*) FROM {rel.child.name} WHERE {rel.column} IS NOT NULL GROUP BY 1"
        exact = dict(sql_rows(data_dir, query))
        total = sum(exact.values())
        hot_keys = {
            row.parent_key: row for row in approx if row.rel_type == rel.rel_type
        }
        assert {
            key for key, row_count in exact.items() if row_count >= 0.01 * total
        } <= set(hot_keys)
        for key, row in hot_keys.items():
            assert row.child_rows == total
            assert exact[key] >= 0.005 * total
            assert abs(row.approx_rows - exact[key]) <= 0.005 * total


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    query = """SELECT route_call_sk, count(*), min(load_dt)
        FROM agent_event_details ANTI JOIN route_call_details USING (route_call_sk)
        WHERE route_call_sk IS NOT NULL GROUP BY 1"""
    exact = to_multiset(sql_rows(data_dir, query))
    approx = collect_rows(queries.approx_orphan_screen(spark, data_dir))
    assert not approx - exact
    assert len(exact - approx) <= max(3, 0.03 * len(exact))


def test_bloom_filter_too_large_to_broadcast_finds_same_keys(
    spark, monkeypatch, tmp_path
):
    KeyBloomFilter.build(spark.range(3000), "id").save(str(tmp_path / "filter"))
    bloom_filter = KeyBloomFilter.load(spark, str(tmp_path / "filter"))
    probe_df = spark.range(2000, 5000)
    broadcast_rows = collect_rows(bloom_filter.unknown_keys(probe_df, "id", count("*")))
    monkeypatch.setattr(KeyBloomFilter, "BROADCAST_BLOCKS", 1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = bloom_filter.unknown_keys(probe_df, "id", count("*"))
        assert collect_rows(shuffled_df) == broadcast_rows
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert physical_plan(shuffled_df).count("Exchange") <= 2
    assert 1980 <= len(broadcast_rows) <= 2000


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    approx = {
        row[:2]: row
        for row in queries.approx_measure_quantiles(spark, data_dir).collect()
    }
    for entity, measures in queries.MEASURES.items():
        for measure in measures:
            values = sorted(
                v
                for (v,) in sql_rows(data_dir, f"SELECT {measure} FROM {entity.name}")
                if v is not None
            )
            for percent in queries.PERCENTS:
                row, tolerance = approx.pop((measure, percent)), 0.002 * len(values) + 1
                min_rank = bisect_left(values, row.approx_value) + 1
                max_rank = bisect_right(values, row.approx_value)
                assert row.value_count == len(values)
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= len(values) * percent / 100
                    <= max_rank + tolerance
                )
    assert not approx


def test_saved_bloom_filter_is_at_most_half_the_size_of_exact_keys(
    spark, data_root, tmp_path
):
    keys_df = spark.read.parquet(
        str(data_root / "sf0.1" / "route_call_details.parquet")
    ).select("route_call_sk")
    KeyBloomFilter.build(keys_df, "route_call_sk").save(str(tmp_path / "filter"))
    keys_df.distinct().write.parquet(str(tmp_path / "keys"))
    sizes = {
        name: sum(file.stat().st_size for file in tmp_path.glob(f"{name}/part-*"))
        for name in ("filter", "keys")
    }
    assert sizes["filter"] <= sizes["keys"] / 2
