"""Cast string columns to their declared types, or to types inferred from all of their values."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, count

from lakeloom.errors import LossyTypeError, MissingColumnError
from lakeloom.functions.csv_text import (
    compatible_types_sql,
    narrowest_type_sql,
    parse_sql,
)
from lakeloom.functions.text import quoted
from lakeloom.model.specs import TIMESTAMP, TIMESTAMP_SECONDS, Entity, to_spark_type

# Number of significant decimal digits that a double is guaranteed to preserve.
DOUBLE_DIGITS = 15


def find_column(df: DataFrame, name: str) -> str:
    """Resolve a column name case-insensitively and return it as spelled in the schema."""
    columns = df.columns
    for column in columns:
        if column.lower() == name.lower():
            return column
    raise MissingColumnError(f"no column {name!r} among {columns}")


def with_leading_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move `columns` to the front, in the given order and casing. Missing columns are added as null strings."""
    source_columns = {column.lower(): quoted(column) for column in df.columns}
    leading_exprs = [
        f"{source_columns.pop(name.lower(), 'string(NULL)')} AS {quoted(name)}"
        for name in columns
    ]
    return df.selectExpr(*leading_exprs, *source_columns.values())


def with_declared_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Move the entity's declared columns to the front. Raises `MissingColumnError` if the key column is missing."""
    find_column(df, entity.key)
    return with_leading_columns(df, entity.columns)


def typed_values_sql(df: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    """Map each column to a SQL expression that converts it to the type declared in `types`.

    Raises `LossyTypeError` if a column's current type has already altered its values, e.g. `007` to 7 or `1e3` to
    1000.0.
    """
    declared = {name.lower(): data_type for name, data_type in types.items()}
    return {
        name: _typed_sql(quoted(name), actual, declared.get(name.lower(), actual))
        for name, actual in df.dtypes
    }


def _typed_sql(column: str, actual_type: str, declared_type: str) -> str:
    if actual_type == to_spark_type(declared_type):
        return column
    is_format_lost = (
        declared_type == "string"
        or declared_type == "date"
        and actual_type.startswith("timestamp")
    )
    if (
        is_format_lost
        or actual_type in ("float", "double")
        and declared_type != "double"
    ):
        raise LossyTypeError(
            f"{column} is declared as {declared_type} but arrives as {actual_type}; load it as text"
        )
    return parse_sql(f"CAST({column} AS string)", declared_type)


def with_declared_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the non-string types declared in `types`. Values that cannot be parsed become null."""
    cast_exprs = {
        quoted(name): expr for name, expr in typed_values_sql(df, types).items()
    }
    return df.selectExpr(
        *(
            name if expr == name else f"{expr} AS {name}"
            for name, expr in cast_exprs.items()
        )
    )


def infer_types(
    values: DataFrame,
    group_columns: Sequence[str],
    *extra_aggs: Column,
    time_type: str = TIMESTAMP_SECONDS,
) -> DataFrame:
    """Infer the narrowest `data_type` that fits every `value` string per group, with `value_count` and `extra_aggs`."""
    # Evaluate the long expression before aggregating. Inlined, it would generate a method too large for the JVM to
    # compile.
    return (
        values.withColumn("types", F.expr(compatible_types_sql("value", time_type)))
        .groupBy(*group_columns)
        .agg(
            bit_and("types").alias("data_type"),
            count("types").alias("value_count"),
            *extra_aggs,
        )
        .withColumn("data_type", F.expr(narrowest_type_sql("data_type")))
    )


def find_lossy_inferences(values: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Find columns inferred as numeric whose values would lose leading zeros, or lose precision as doubles."""
    is_zero_padded = "value RLIKE '^-?0[0-9]'"
    num_digits = "length(regexp_replace(value, '^[-0.]+|[eE].*|[.]', ''))"
    metrics = (
        f"count_if({is_zero_padded}) AS zero_padded",
        f"count_if(length(value) > {DOUBLE_DIGITS} AND {num_digits} > {DOUBLE_DIGITS}) AS too_precise",
    )
    return (
        infer_types(values, group_columns, *map(F.expr, metrics))
        .withColumn("too_precise", F.expr("IF(data_type = 'double', too_precise, 0)"))
        .filter(
            "data_type IN ('int', 'bigint', 'double') AND zero_padded + too_precise > 0"
        )
    )


def with_inferred_types(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast each string column not in `exclude` to the narrowest type that fits all its values. Triggers a full scan."""
    columns = [
        name for name in df.columns if name.lower() not in map(str.lower, exclude)
    ]
    if not columns:
        return df
    values = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, value)"
    )
    inferred = infer_types(values, ["position"], time_type=TIMESTAMP).replace(
        "timestamp", TIMESTAMP
    )
    types = {columns[row.position]: row.data_type for row in inferred.collect()}
    return df.withColumns(
        {name: col(quoted(name)).cast(data_type) for name, data_type in types.items()}
    )
