"""Plan checks: no cartesian products, nested-loop joins or row-at-a-time Python in any
job, and filters that reach the scan where a job selects exports."""

import inspect

import pytest

from conftest import data_dir
from tenantmap.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

# Jobs whose result is a plain lazy plan over the stored tables (writers return what
# they stored and are checked through their inputs).
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


@pytest.mark.parametrize("name", JOBS)
def test_no_forbidden_operators(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_export_selection_reaches_the_scan(spark):
    plan = jobs.snapshot_diff(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot_ts), GreaterThanOrEqual(snapshot_ts" in plan


def test_node_scans_read_only_needed_columns(spark):
    plan = jobs.build_nodes(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<workspace_id:string,identifier:string>" in plan
    assert "ReadSchema: struct<workspace_id:string,id:string,name:string,dataset_id:string>" in plan
