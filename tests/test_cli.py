"""End-to-end tests for the warehouse CLI."""

from __future__ import annotations

import json
import shutil

import pytest

from tests.samples import write_files, write_table
from tillhouse.catalog import QUERIES
from tillhouse.cli import main


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed."""

    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_named_queries_are_listed_and_do_not_overwrite_existing_output(
    run, spark, tmp_path, odd_dir
):
    assert len(run("list").splitlines()) == len(QUERIES)

    output_path = tmp_path / "years"
    assert "|2019|" in run("query", "time_yearly", odd_dir, "--output", output_path)
    with pytest.raises(Exception, match="already exists"):
        run("query", "time_monthly", odd_dir, "--output", output_path)
    assert "cal_month" not in spark.read.parquet(str(output_path)).columns
