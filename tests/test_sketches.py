"""Tests comparing sketch estimates with exact counts on the same sales data."""

from __future__ import annotations

import pytest
from tillhouse.sketches import queries
from tillhouse.sketches.hot_keys import find_heavy_hitters


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, data_at, odd_dir):
    return data_at("0.1") if request.param == "generated" else odd_dir


def test_detects_heavy_hitter_at_threshold_among_unique_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'cold' ELSE string(id) END AS key"
    [heavy_hitter] = find_heavy_hitters(
        spark.range(0, 400_000, 1, 20).selectExpr(key_expr), ["key"]
    ).collect()
    assert heavy_hitter.key_value == ""
    assert heavy_hitter.approx_rows == pytest.approx(4000, abs=1000)
