"""CSV field splitting, strict type parsing and type inference.

Spark's built-in casts are lenient: they trim, round and complete partial dates. These helpers validate each
string against the exact format of its target type before casting it.

Functions that are applied to every column of a table take and return SQL strings, so that a projection over a wide
table is passed to Spark in a single call.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from lakeloom.model.specs import TIMESTAMP, TIMESTAMP_SECONDS, to_spark_type

# Matches a field and its trailing comma. Possessive quantifiers prevent stack overflows on very long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + "([.][0-9]+)?([eE][-+]?[0-9]+)?",
    "date": _DATE_PATTERN,
    TIMESTAMP_SECONDS: _TIMESTAMP_PATTERN,
    TIMESTAMP: _TIMESTAMP_PATTERN + "([.][0-9]{1,6})?",
    "boolean": "(?i:true|false)",
}

# Candidate types for schema inference, narrowest first. Each maps to one bit in a type bitmask.
_TYPE_BITS = {
    name: 1 << bit
    for bit, name in enumerate(
        ("int", "bigint", "double", "date", "timestamp", "boolean")
    )
}


def is_blank(line: Column | str) -> Column:
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. The slower regex is used only for lines that contain a quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def parse_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses `expr` as `data_type`, returning null if the string is not valid for that type."""
    if data_type == "string":
        return expr
    return rf"CASE WHEN {expr} RLIKE r'\A{_get_type_pattern(data_type)}\z' THEN try_cast({expr} AS {to_spark_type(data_type)}) END"


def _get_type_pattern(data_type: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        precision, scale = map(int, decimal_match.groups())
        return f"-?[0-9]{{1,{max(precision - scale, 1)}}}" + (
            f"([.][0-9]{{1,{scale}}})?" if scale else ""
        )
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(f"text cannot be read as {data_type}")
    return _TYPE_PATTERNS[data_type]


def compatible_types_sql(expr: str, timestamp_type: str) -> str:
    """Build SQL for the bitmask of types compatible with `expr`, or null for null input. Intersect with `bit_and`."""

    def can_parse_sql(data_type: str) -> str:
        return f"{parse_sql(expr, data_type)} IS NOT NULL"

    def to_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    # An overflowing cast throws an exception inside Spark, so check the int range on the parsed bigint instead.
    return f"""CASE WHEN {expr} IS NULL THEN NULL
        WHEN ascii({expr}) > ascii('9') THEN IF({can_parse_sql("boolean")}, {to_mask("boolean")}, 0)
        WHEN {parse_sql(expr, "bigint")} BETWEEN {-(2**31)} AND {2**31 - 1} THEN {to_mask("int", "bigint", "double")}
        WHEN {can_parse_sql("bigint")} THEN {to_mask("bigint", "double")}
        WHEN {can_parse_sql(timestamp_type)} THEN {to_mask("timestamp")}
        WHEN {can_parse_sql("date")} THEN {to_mask("date", "timestamp")}
        WHEN {can_parse_sql("double")} THEN {to_mask("double")}
        ELSE 0 END"""


def narrowest_type_sql(type_mask: str) -> str:
    """Build SQL for the name of the narrowest type in `type_mask`, or 'string' if the mask is zero or null."""
    cases = " ".join(
        f"WHEN ({type_mask} & {bit}) > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {cases} ELSE 'string' END"
