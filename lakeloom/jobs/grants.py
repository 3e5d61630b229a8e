"""Record missing read grants for the shared silver tables. This job does not apply any permissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakeloom.operators import access
from lakeloom.sources.lakehouse import FRAMEWORK, Lakehouse

# The silver tables that every analyst may read.
SHARED_TABLES = (
    "silver.agent_event_details",
    "silver.agents",
    "silver.call_types",
    "silver.customers",
    "silver.route_call_details",
    "silver.terminate_calls",
)


def grant_read_access(
    lake: Lakehouse,
    grants: DataFrame,
    users: DataFrame,
    tables: Sequence[str] = SHARED_TABLES,
) -> DataFrame:
    """Write `framework.table_grants`: `grants` plus any missing SELECT on `tables` for each `principal` in `users`.

    Returns the access `status` of each user and table pair, evaluated before the update.
    """
    statuses = access.resolve_read_access(grants, users, tables)
    new_grants = statuses.filter(col("status") == access.GRANTED).drop("status")
    lake.replace(
        FRAMEWORK,
        "table_grants",
        grants.unionByName(new_grants.withColumn("action_type", lit(access.SELECT))),
    )
    return statuses
