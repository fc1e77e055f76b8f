"""Physical plans: small sides are broadcast, filters reach the scan, no Python runs
per row, and windows are partitioned."""

from __future__ import annotations

from snaphist.plans import history, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_slice_pushes_filter_to_dimension_scan(spark, small):
    p = plan_of(reports.report_slice(spark, small, mark="Korvel"))
    assert "PushedFilters: [IsNotNull(mark), EqualTo(mark,Korvel)" in p


def test_backfill_windows_are_partitioned_by_car(spark, small):
    from snaphist.operators import history as H
    from snaphist.plans.context import Inputs

    inp = Inputs(spark, small)
    loads = history.accepted_loads(inp)
    runs = H.version_runs(inp.table("price_history"), loads.batches, loads.n)
    text = runs._jdf.queryExecution().executedPlan().toString()
    assert "Window [" in text and "car_sk" in text.split("Window [", 1)[1].split("]", 2)[1]
    assert "SinglePartition" not in text
    assert "PythonUDF" not in text


def test_report_scan_reads_only_needed_columns(spark, small):
    p = plan_of(reports.monthly_price_dynamics(spark, small))
    assert "ReadSchema: struct<car_sk:bigint,price_rub:decimal(30,12),effective_from:timestamp_ntz>" in p
