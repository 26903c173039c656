"""Filtered listings of projects, tasks and payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import within
from quire.functions.clock import month_days
from quire.operators.context import PAYMENT_COLUMNS, TASK_COLUMNS, payment_context_full, task_context_full
from quire.operators.filters import where_supplied
from quire.operators.ledger import project_balance
from quire.sources.schemas import CURRENCY
from quire.sources.tables import Tables

DEFAULT_LIMIT = 50
MAX_LIMIT = 200


def _limit(limit: int | None) -> int:
    n = DEFAULT_LIMIT if limit is None else int(limit)
    if not 1 <= n <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {n}")
    return n


def project_list(t: Tables, client_id: int | None = None, status: str | None = None) -> DataFrame:
    """Projects with client, balance, repos and open tasks, filtered, ordered by id; no limit."""
    project = where_supplied(t.project, client_id=client_id, status=status)
    return (
        project_balance(t.with_table("project", project))
        .select(
            "id", "name", "status", "client_id", "client_name", "amount_total",
            "amount_paid", "outstanding", "repos", "open_tasks",
        )
        .orderBy("id")
    )


def task_list(
    t: Tables,
    project_id: int | None = None,
    client_id: int | None = None,
    status: str | None = None,
    due_before: date | None = None,
    include_done: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Tasks in context: open before done, dated before undated, by due date then id, cut to limit."""
    task = where_supplied(t.task, project_id=project_id, status=status)
    if status is None and not include_done:
        task = task.where(F.col("status") != "done")
    if due_before is not None:
        task = task.where(F.col("due_date") <= F.lit(due_before))
    if client_id is not None:
        owned = where_supplied(t.project, client_id=client_id).select(F.col("id").alias("project_id"))
        task = task.join(owned, "project_id", "left_semi")
    order = [(F.col("status") == "done").asc(), F.col("due_date").asc_nulls_last(), F.col("id").asc()]
    # Every sort key is a task column, so the page is cut before the name joins,
    # which then touch at most ``limit`` rows.
    page = task.orderBy(*order).limit(_limit(limit))
    return task_context_full(t, page).orderBy(*order).select(*TASK_COLUMNS)


def payment_list(
    t: Tables,
    project_id: int | None = None,
    client_id: int | None = None,
    month: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Payments in context, newest paid date first then highest id, cut to limit."""
    payment = where_supplied(t.payment, project_id=project_id)
    if month is not None:
        start, end = month_days(month)
        payment = payment.where(within("paid_date", start, end))
    # Only payments whose project and client exist are listed. The page is cut on
    # the payment columns, and the names are joined to the page alone.
    listed = where_supplied(t.project, client_id=client_id).join(
        t.client.select(F.col("id").alias("client_id")), "client_id", "left_semi")
    order = [F.desc("paid_date"), F.desc("id")]
    page = (
        payment.join(listed.select(F.col("id").alias("project_id")), "project_id", "left_semi")
        .orderBy(*order)
        .limit(_limit(limit))
    )
    return payment_context_full(t, page).orderBy(*order).select(*PAYMENT_COLUMNS)


def payment_page_total(page: DataFrame) -> DataFrame:
    """One row: the net sum of exactly the rows shown on a page, 0 if none, with the currency."""
    return page.agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias("total_shown"),
    ).withColumn("currency", F.lit(CURRENCY))
