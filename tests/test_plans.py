"""Plan shapes: no Python in any job, top-k for list pages, filters that reach the scan."""

import os

import pytest

from quire import jobs
from quire.cross_checks import CROSS_CHECKS

# Jobs that write as they run are checked through the operators they call.
LAZY = sorted(n for n in CROSS_CHECKS if n not in {
    "client_add", "client_update", "project_add", "project_update", "task_add", "task_update", "task_done",
    "payment_requests_apply", "ledger_ingest", "cascade_delete", "opening_balance_backfill", "legacy_migration",
    "dump_restore", "dataset_reload", "sql_dump", "payment_stream_balances", "payment_stream_monthly_income",
    "task_change_stream", "adhoc_sql_preview", "json_dump", "client_requests_apply", "project_changes_apply",
    "task_changes_apply"})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def book(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, book, name):
    text = plan(getattr(jobs, name)(spark, book))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, name


@pytest.mark.parametrize("name", ["task_list", "payment_list", "recent_months"])
def test_pages_are_top_k(spark, book, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, book))


def test_month_filter_reaches_the_scan(spark, book):
    text = plan(jobs.optional_filter(spark, book))
    assert "PushedFilters: [IsNotNull(paid_date), GreaterThanOrEqual(paid_date,2026-08-01)" in text


def test_scans_read_only_needed_columns(spark, book):
    text = plan(jobs.outstanding_total(spark, book))
    assert "ReadSchema: struct<project_id:bigint,amount:bigint>" in text
    assert "note" not in text
