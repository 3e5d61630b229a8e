"""String normalization and SQL quoting helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, trim, upper, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Source headers may contain spaces, dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_to_null(column: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(column), lit(""))


def normalize_code(column: Column | str) -> Column:
    """Trim and uppercase a code value, returning null if it is blank."""
    return upper(trim_to_null(column))


def normalize_code_or_unknown(column: Column | str) -> Column:
    return coalesce(normalize_code(column), lit("UNKNOWN"))


def parse_yes_no(indicator: Column | str) -> Column:
    """Parse a Y/N indicator as a boolean, ignoring case and padding. Any other value becomes null."""
    value = normalize_code(indicator)
    return when(value.isin("Y", "N"), value == "Y")
