"""Helpers for comparing DataFrames with Python values and DuckDB query results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_type


def collect_rows(df, *columns):
    """Collect the rows as a multiset of tuples, converting nested lists to tuples."""
    return to_multiset((df.select(*columns) if columns else df).collect())


def to_multiset(rows):
    return Counter(map(_hashable, rows))


def _hashable(value):
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection


def sql_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query).fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that `df` matches the DuckDB result in column names, column order, types and rows (in any order)."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    types = [
        from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString()
        for field in expected.schema
    ]
    assert df.dtypes == list(zip(expected.column_names, types, strict=True))
    actual_rows = collect_rows(df)
    expected_rows = to_multiset(tuple(row.values()) for row in expected.to_pylist())
    differences = {
        "surplus": list((actual_rows - expected_rows).items())[:5],
        "missing": list((expected_rows - actual_rows).items())[:5],
    }
    assert differences == {"surplus": [], "missing": []}, differences


@contextmanager
def running_ahead(request, check):
    """Submit `check(name)` for each of the module's selected tests with a `name` parameter and yield futures by name.

    The checks run concurrently because a single query leaves most cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if "name" in test.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df):
    """Return the physical plan as text. After `df.collect()`, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
