"""Tests for table storage, the shared scratch directory and session settings."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparison import collect_sorted_rows
from tests.failures import list_data_files
from tillhouse.concurrency import map_concurrently, run_once
from tillhouse.scratch import materialize, scratch_path, shared_folder
from tillhouse.session import session_settings, get_unset_defaults
from tillhouse.store import Table

STOCK = Table(
    "test",
    "stock",
    {"item": "string", "units": "int"},
    ("item",),
    {"initial": "left(item, 1)"},
)
SCHEMA = "units bigint, item string"


def test_replace_enforces_schema_and_overwrites_all_rows(store, frame):
    with session_settings(
        store.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store.replace(STOCK, frame([(1, "ball"), (2, "cage")], SCHEMA))
        stored_df = store.replace(STOCK, frame([(3, "bowl")], SCHEMA))
    assert stored_df.dtypes == list(STOCK.columns.items())
    assert collect_sorted_rows(stored_df) == [("bowl", 3)]


@pytest.mark.parametrize(
    ("row", "problem"),
    [((2**31, "ball"), "units does not fit"), ((1, None), "must not be null")],
)
def test_conform_rejects_schema_violations(frame, row, problem):
    with pytest.raises(PySparkException, match=problem):
        STOCK.conform(frame([row], SCHEMA)).collect()


def test_partitions_are_read_and_overwritten_independently(store, frame):
    store.replace(STOCK, frame([(1, "ball"), (2, "cage")], SCHEMA))
    files_before = list_data_files(store, STOCK)
    updates_df = frame([(3, "bowl")], SCHEMA)
    assert collect_sorted_rows(store.read_partitions_of(STOCK, updates_df)) == [
        ("ball", 1)
    ]

    store.replace_partitions(STOCK, updates_df)
    assert collect_sorted_rows(store.read(STOCK)) == [("bowl", 3), ("cage", 2)]
    assert [
        path.split("/")[0] for path in files_before & list_data_files(store, STOCK)
    ] == ["initial=c"]


def test_append_ignores_uncommitted_output_from_killed_job(store, frame):
    store.replace(STOCK, frame([(1, "ball")], SCHEMA))
    # Simulate output from a completed task whose job was killed before committing.
    task_output_dir = Path(
        store.path(STOCK), "_temporary/0/task_202401010000_0001_m_000000/initial=b"
    )
    task_output_dir.mkdir(parents=True)
    [stored_file] = list_data_files(store, STOCK)
    (task_output_dir / "part-0.parquet").write_bytes(
        Path(store.path(STOCK), stored_file).read_bytes()
    )

    store.append(STOCK, frame([(2, "cage")], SCHEMA))
    assert collect_sorted_rows(store.read(STOCK)) == [("ball", 1), ("cage", 2)]


def test_replace_does_not_overwrite_unmanaged_directory(store):
    unmanaged_file = Path(store.path(STOCK), "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        store.replace(STOCK, STOCK.empty(store.spark))
    assert unmanaged_file.read_text() == "keep"


def test_replace_clears_completion_marker(store):
    assert store.finished_by(STOCK) is None
    store.replace(STOCK, STOCK.empty(store.spark))
    store.mark_finished(STOCK, "monday")
    assert store.finished_by(STOCK) == "monday"
    store.replace(STOCK, STOCK.empty(store.spark))
    assert store.finished_by(STOCK) is None


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark, tmp_path):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")

    source_path = str(tmp_path / "source")
    spark.range(5).write.parquet(source_path)
    materialized_df = materialize(spark.read.parquet(source_path))
    spark.range(0).write.mode("overwrite").parquet(source_path)
    assert materialized_df.count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_and_take_precedence_over_defaults(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with session_settings(spark, settings):
        assert get_unset_defaults(spark, settings) == {}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert get_unset_defaults(spark, settings) == {
        "spark.sql.files.maxRecordsPerFile": "7"
    }


def test_concurrent_jobs_run_shared_step_once_and_propagate_errors(spark):
    calls = []
    shared_step = run_once(lambda: calls.append("ran") or 12)
    assert map_concurrently(
        spark, lambda divisor: shared_step() // divisor, [1, 2, 3]
    ) == [12, 6, 4]
    assert calls == ["ran"]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: shared_step() // divisor, [1, 0])
