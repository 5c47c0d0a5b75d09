"""Tables with declared schemas, stored as plain Parquet directories at ``<root>/<area>/<name>``."""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.functions.casts import checked_cast, require_not_null
from tillhouse.scratch import scratch_path

FINISHED_MARKER = "_FINISHED_"
OWNER_MARKER = "_TILLHOUSE_"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location and declared schema.

    ``columns`` maps names to SQL types, in order. ``required`` columns reject nulls.
    ``partitions`` maps each partition column to the SQL expression that computes it, which must
    produce values that need no escaping in a path.
    """

    area: str
    name: str
    columns: Mapping[str, str]
    required: Collection[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema. A value that violates the schema fails the job."""
        actual_types = dict(df.dtypes)
        select_exprs = []
        for name, sql_type in self.columns.items():
            expr = (
                name if actual_types[name] == sql_type else checked_cast(name, sql_type)
            )
            if name in self.required:
                expr = require_not_null(expr, name)
            select_exprs.append(f"{expr} AS {name}")
        return df.selectExpr(*select_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        nulls = [
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]
        return spark.range(0).selectExpr(*nulls)


class Store:
    """Reads and writes declared tables under one root on any file system that Spark supports.

    It writes only to table directories it created, so a mistyped root can't overwrite other data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.area}/{table.name}"

    def exists(self, table: Table, subdir: str = "") -> bool:
        fs, path = resolve_hadoop_path(self.spark, f"{self.path(table)}/{subdir}")
        return fs.exists(path)

    def read(self, table: Table) -> DataFrame:
        return self.read_folders(table, [""])

    def read_folders(self, table: Table, partition_dirs: Sequence[str]) -> DataFrame:
        """Read the given partition directories without listing the rest of the table."""
        if not partition_dirs:
            return table.empty(self.spark)
        reader = self.spark.read.schema(to_ddl(table.columns)).option(
            "basePath", self.path(table)
        )
        df = reader.parquet(
            *[f"{self.path(table)}/{subdir}" for subdir in partition_dirs]
        )
        return df.selectExpr(*table.columns)

    def read_partitions_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the existing partitions that ``df`` would be written to."""
        segment_exprs = [
            f"concat('{name}=', {expr})" for name, expr in table.partitions.items()
        ]
        target_dirs = df.selectExpr(
            f"concat_ws('/', {', '.join(segment_exprs)})"
        ).distinct()
        existing = [
            subdir for (subdir,) in target_dirs.collect() if self.exists(table, subdir)
        ]
        return self.read_folders(table, existing)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the table as read from storage."""
        writer = self._writer(table, df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, which may read from the same table."""
        if not table.partitions:
            raise ValueError(f"{table.name} has no partitions")
        writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        # Hadoop commits all task files of an attempt. With the default attempt ID of 0, that would
        # include files left behind by a killed job and duplicate their rows.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._writer(table, df).options(**attempt_conf).mode("append").parquet(
            self.path(table)
        )

    def mark_finished(self, table: Table, run_id: str) -> None:
        """Write a completion marker for the run. Overwriting the table removes the marker."""
        fs, path = resolve_hadoop_path(
            self.spark, f"{self.path(table)}/{FINISHED_MARKER}{run_id}"
        )
        fs.create(path).close()

    def finished_by(self, table: Table) -> str | None:
        """Return the run ID that completed the table, or None if it is missing or incomplete."""
        markers = self.entries(table, f"{FINISHED_MARKER}*")
        return markers[0].removeprefix(FINISHED_MARKER) if markers else None

    def entries(self, table: Table, pattern: str) -> list[str]:
        """List the names of the table's files and subdirectories that match a glob pattern."""
        fs, path = resolve_hadoop_path(self.spark, f"{self.path(table)}/{pattern}")
        return [status.getPath().getName() for status in fs.globStatus(path) or []]

    def _claim(self, table: Table) -> None:
        """Write a new table's ownership marker next to its directory, so it survives overwrites."""
        fs, marker = resolve_hadoop_path(
            self.spark, f"{self.root}/{table.area}/{OWNER_MARKER}{table.name}"
        )
        if fs.exists(marker):
            return
        if self.exists(table):
            raise FileExistsError(
                f"{self.path(table)} exists but isn't one of this store's tables"
            )
        fs.create(marker).close()

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        self._claim(table)
        partition_exprs = [
            f"{expr} AS {name}"
            for name, expr in table.partitions.items()
            if name not in table.columns
        ]
        return (
            table.conform(df)
            .selectExpr("*", *partition_exprs)
            .write.partitionBy(*table.partitions)
        )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, as PySpark has no file API."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def open_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the store at ``root``, defaulting to an empty one in the shared scratch directory."""
    return Store(spark, root or scratch_path(spark, "store"))
