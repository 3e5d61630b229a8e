"""Tests for CSV parsing: fields, types, headers and directories. The malformed input is synthetic."""

import csv
import gzip
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lakeloom.errors import LossyTypeError
from lakeloom.frames import create_local_df
from lakeloom.functions.csv_text import parse_sql, split_fields
from lakeloom.model.insurance import COVERAGE, PARTY
from lakeloom.model.specs import TIMESTAMP, TIMESTAMP_SECONDS
from lakeloom.operators.column_types import infer_types, with_declared_types
from lakeloom.session import temporary_settings
from tests.compare import to_multiset, collect_rows


def format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_quoted_csv(spark, records):
    lines_df = create_local_df(
        spark, [(format_csv_line(fields),) for fields in records], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_split_fields_preserves_very_long_quoted_field(spark):
    fields = ["1", 'x", ' * 200_000, ""]
    lines_df = create_local_df(spark, [(format_csv_line(fields),)], "line string")
    assert lines_df.select(split_fields(col("line"))).first()[0] == fields


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 7", "+7", "12.0", "1e3", "１２", "7\n"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "NULL", "-"],
        ),
        (
            "decimal(18,2)",
            {"-1.5": Decimal("-1.50")},
            ["1.005", "1.", ".5", "1,5", "1" * 17],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2024", "2024-2-1", "2023-02-29", "2024-01-01 00:00:00"],
        ),
        (
            TIMESTAMP_SECONDS,
            {"2024-01-01 10:00:00": datetime(2024, 1, 1, 10)},
            ["2024-01-01", "2024-01-01 10:00:00.5"],
        ),
        (
            TIMESTAMP,
            {"2024-01-01 10:00:00.000001": datetime(2024, 1, 1, 10, 0, 0, 1)},
            ["2024-01-01 24:00:00"],
        ),
    ],
)
def test_strict_parsing_casts_valid_values_and_nulls_invalid_ones(
    spark, data_type, fitting, misfits
):
    texts_df = create_local_df(
        spark, [(text,) for text in (*fitting, *misfits)], "text string"
    )
    assert dict(
        texts_df.selectExpr("text", parse_sql("text", data_type)).collect()
    ) == fitting | dict.fromkeys(misfits)


def test_single_value_can_widen_inferred_type(spark):
    columns = [
        ("int", ["1", "007", None]),
        ("bigint", ["1", "2147483648"]),
        ("double", ["1", "1e3", "99999999999999999999"]),
        ("date", ["2024-01-01"]),
        ("timestamp", ["2024-01-01", "2024-01-01 10:00:00"]),
        ("boolean", ["true", "FALSE"]),
        ("string", ["1", " 2"]),
        ("string", ["1", "2024-01-01"]),
        ("string", ["1", "true"]),
        ("string", [None]),
    ]
    values_df = create_local_df(
        spark,
        [(n, v) for n, (_, texts) in enumerate(columns) for v in texts],
        "n int, value string",
    )
    inferred = infer_types(values_df, ["n"]).orderBy("n").collect()
    assert [row.data_type for row in inferred] == [
        data_type for data_type, _ in columns
    ]


@pytest.mark.parametrize(
    "column", ["party_sk double", "party_bk int", "date_of_birth timestamp_ntz"]
)
def test_rejects_lossy_source_types(spark, column):
    with pytest.raises(LossyTypeError, match=column.split()[0]):
        with_declared_types(create_local_df(spark, [], column), PARTY.types)


def test_casts_lossless_source_types_to_declared_types(spark):
    typed_df = with_declared_types(
        create_local_df(spark, [(1, 2024)], "coverage_sk int, effective_dt int"),
        COVERAGE.types,
    )
    assert [data_type for _, data_type in typed_df.dtypes] == ["bigint", "date"]
    assert collect_rows(typed_df) == to_multiset([(1, None)])
