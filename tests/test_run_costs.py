"""Tests for export run metrics: runtime, bytes scanned and cost."""

import pytest

from crawlsieve.operators.run_costs import with_costs
from tests.support.build import make_df
from tests.support.compare import assert_same_rows


def test_with_costs_adds_formatted_runtime_scanned_gb_and_cost(spark):
    rows = [(470.9, 1024**4), (7200.0, 512 * 1024**2), (None, None)]
    costs_df = with_costs(
        make_df(spark, rows, "seconds double, input_bytes long"), price_per_tb=8
    )
    assert_same_rows(
        costs_df.select("runtime_text", "scanned_gb", "cost"),
        [("7m 50s", 1024.0, 8.0), ("120m 0s", 0.5, 1 / 256), (None, None, None)],
    )
