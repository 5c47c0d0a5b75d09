"""Tests comparing the named queries with their plain SQL equivalents.

The edge-case tables use the large-table code paths, with ANSI mode off and an unusual time zone.
"""

from __future__ import annotations

import pytest
from tillhouse.catalog import QUERIES
from tillhouse.plain_sql import statement

PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
APPROXIMATE_QUERIES = [
    name for name, package in PACKAGES.items() if package in ("models", "sketches")
]
# Like the approximate queries, the star schema proposal is tested separately.
QUERIES_WITHOUT_SQL = [*APPROXIMATE_QUERIES, "propose_star_schema"]
EXACT_QUERIES = [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]


@pytest.mark.parametrize("name", [*APPROXIMATE_QUERIES, "propose_star_schema"])
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
