"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans.access import queries as access
from lakeloom.plans.estimates import queries as estimates
from lakeloom.plans.graph import queries as graph
from lakeloom.plans.ingestion import queries as ingestion
from lakeloom.plans.integrity import queries as integrity
from lakeloom.plans.learning import queries as learning
from lakeloom.plans.network import queries as network
from lakeloom.plans.quality import queries as quality
from lakeloom.plans.reconciliation import queries as reconciliation
from lakeloom.plans.reports import queries as reports
from lakeloom.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    ingestion,
    quality,
    reconciliation,
    integrity,
    graph,
    network,
    reports,
    estimates,
    learning,
    access,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` whose first parameter is `spark`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
    }


QUERIES = {
    name: query for module in AREAS for name, query in discover_queries(module).items()
}
