"""Shared fixtures for the SparkSession, data directories and test data factories."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import odd_tables, samples
from tests.side_by_side import LARGE_DATA_SETTINGS
from tillhouse.session import build_session, session_settings
from tillhouse.sources.feed import read_feed
from tillhouse.sources.sales import read_sales
from tillhouse.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs many short jobs, which are fastest with the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_at():
    """Return a function that maps a scale factor such as '0.01' to its generated data directory."""
    return lambda scale_factor: os.path.join(
        os.environ["TEST_DATA_DIR"], f"sf{scale_factor}"
    )


@pytest.fixture(scope="session")
def make_data(tmp_path_factory):
    """Return a factory that writes rows to a new data directory; omitted tables are empty."""
    return lambda **tables: samples.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture(scope="session")
def generated_dir(data_at):
    return data_at("0.01")


@pytest.fixture(scope="session")
def odd_dir(make_data):
    return make_data(**odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(make_data):
    return make_data()


@pytest.fixture
def sales_of(spark, make_data):
    """Return a factory that builds a flat sales DataFrame from all-string source rows."""
    return lambda *rows: read_sales(spark, make_data(shop_text=rows))


@pytest.fixture
def delivery_of(spark, make_data):
    """Return a factory that builds a feed batch from the given messages."""
    return lambda *messages: read_feed(spark, make_data(shop_feed=messages))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples, using Arrow to avoid Python workers."""

    def create_df(rows, schema):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type))
        )

    return create_df
