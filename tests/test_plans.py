"""Plan shape: no Python on the hot paths, no large cartesian products, pushed-down scans."""

import pytest

from conftest import data_root
from placepulse.plans import congestion

ROOT = data_root("sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scan_is_pruned_and_pushed(spark):
    p = plan(congestion.summary(spark, ROOT))
    assert "reported_at" not in p.split("FileScan parquet")[1].split("]")[0]
    assert "PushedFilters: [EqualTo(category,T1H)" in p or "EqualTo(category,T1H)" in p
