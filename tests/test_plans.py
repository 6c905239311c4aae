"""Plan properties: pushdown, pruning, one scan for the quality suite, no Python in query plans."""

from __future__ import annotations

import os

from orderlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_delivered_revenue(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan
    assert "ReadSchema: struct<order_amount:decimal(12,2),order_date:date,order_status:string>" in plan


def test_quality_suite_scans_once(spark, data_dir):
    plan = _plan(jobs.dq_suite(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "product_metadata" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_reports_run_no_python(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for name in ["status_counts", "category_breakdown", "running_revenue", "parse_product_metadata",
                 "conform_intake_accepted", "dq_suite", "order_summary", "snapshot_run_diff"]:
        plan = _plan(getattr(jobs, name)(spark, tables))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
            assert marker not in plan, (name, marker)


def test_no_job_plan_runs_python(spark, data_dir):
    import inspect

    tables = os.path.join(data_dir, "sf0.001")
    names = [
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    ]
    assert len(names) >= 47
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, tables))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonMapInArrow"):
            assert marker not in plan, (name, marker)
