"""Convert column names and values to graph-compatible properties."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, regexp_replace
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

# Matches consecutive characters that are not allowed in a property name.
_INVALID_NAME_CHARS = "[^0-9a-zA-Z_]+"


def normalize_property_name(column_name: str) -> str:
    """Normalize a name, e.g. `Queue Time (s)` to `queue_time_s`. Returns "" if it has no ASCII letter or digit."""
    return re.sub(_INVALID_NAME_CHARS, "_", column_name).strip("_").lower()


def property_name_of(column_name: Column) -> Column:
    """Apply the rules of `normalize_property_name` to a column of names, such as CSV header fields."""
    return lower(btrim(regexp_replace(column_name, _INVALID_NAME_CHARS, "_"), lit("_")))


def property_value_sql(expr: str, data_type: DataType) -> str:
    """Build SQL converting dates and timestamps to ISO-8601 strings and decimals to doubles, recursing into arrays."""
    match data_type:
        case DateType():
            return f"CAST({expr} AS string)"
        case TimestampType() | TimestampNTZType():
            # Avoid date_format: it applies the session time zone to NTZ timestamps, shifting values in a DST gap.
            iso_expr = f"replace(CAST({expr} AS string), ' ', 'T')"
            return f"IF(contains({iso_expr}, '.'), rpad({iso_expr}, instr({iso_expr}, '.') + 6, '0'), {iso_expr})"
        case DecimalType():
            return f"CAST({expr} AS double)"
        case ArrayType(elementType=element_type):
            return f"transform({expr}, element -> {property_value_sql('element', element_type)})"
        case _:
            return expr


def node_id_sql(key: str, data_type: DataType) -> str:
    """Build SQL converting a key to a string node ID. Shared by nodes and edges so endpoint IDs match stored nodes."""
    lossless_key = (
        key
        if isinstance(data_type, DecimalType)
        else property_value_sql(key, data_type)
    )
    return f"CAST({lossless_key} AS string)"
