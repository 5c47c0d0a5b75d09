"""Run query checks concurrently, since a single query on small tables leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from tillhouse.session import session_settings

TABLE_KINDS = ("generated", "odd", "empty")
MAX_CONCURRENT_QUERIES = 4

# Disable automatic broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_DEFAULT_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def checks_in_progress(
    request, spark, check: Callable[[str, str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name, data_dir)`` for each selected test that uses the fixture's table kind."""
    table_kind = request.param
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in test_params
        if params[request.fixturename] == table_kind
    ]
    data_dir = request.getfixturevalue(f"{table_kind}_dir")
    with session_settings(spark, NON_DEFAULT_SETTINGS if table_kind == "odd" else {}):
        pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
        yield {name: pool.submit(check, name, data_dir) for name in query_names}
        pool.shutdown(cancel_futures=True)
