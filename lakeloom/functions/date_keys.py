"""Conversions between dates and yyyyMMdd date dimension keys, such as 20240229."""

from pyspark.sql import Column
from pyspark.sql.functions import col, day, month, regexp_replace, when, year


def key_to_date(key: Column | str) -> Column:
    """Convert a yyyyMMdd key to a date. Returns null unless the key has eight digits and is a valid date."""
    digits = (col(key) if isinstance(key, str) else key).cast("string")
    return when(
        digits.rlike("^[0-9]{8}$"),
        regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )


def date_to_key(date: Column | str) -> Column:
    return (year(date) * 10_000 + month(date) * 100 + day(date)).cast("bigint")
