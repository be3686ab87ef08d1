"""Physical plans: filters reach the scan, no Python in the hot paths, one scan per audit."""

import importlib

import pytest

from conftest import data_dir
from tidemark import plans

MODULES = ["replication", "audit", "load", "estate"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_window_filter_is_pushed_to_the_scan(spark):
    from tidemark.plans.replication import change_window_job

    plan = plan_text(change_window_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(change_time), GreaterThan(change_time" in plan
