"""Aggregations for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def total(amount: Column | str) -> Column:
    """Return the exact sum of non-null amounts, or zero if there are none. The type is stable under re-aggregation."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(28,2)")
