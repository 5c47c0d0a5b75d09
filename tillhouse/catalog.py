"""Registry of named queries, built from the public functions in each package's ``queries`` module.

Each query takes a SparkSession and the Parquet source directory, and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.audits import queries as audits
from tillhouse.incremental import queries as incremental
from tillhouse.marts import queries as marts
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.sketches import queries as sketches
from tillhouse.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        warehouse,
        marts,
        plans,
        incremental,
        audits,
        analytics,
        sketches,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
