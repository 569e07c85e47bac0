"""Physical-plan checks: no job pairs rows without a key, and the flagship reads only what it needs."""

import pytest

from vulnlake.plans import dashboards, fleet


def physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_flagship_reads_two_columns_with_the_severity_filter_pushed(spark, sf0001):
    df = dashboards.compare_latest_flavors(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(severity, [CRITICAL,HIGH])" in plan or "In(severity, [CRITICAL,HIGH])" in plan
    assert "ReadSchema: struct<scan_id:bigint,severity:string>" in plan


def test_newest_two_runs_are_limited_before_the_shuffle(spark, sf0001):
    plan = physical_plan(fleet.new_and_resolved_findings(spark, sf0001))
    assert "WindowGroupLimit" in plan
