"""The monthly report: receipts, balances, project and task figures for one month.

``month`` moves only the month-bound figures and the year's receipts (the
whole calendar year of the month, later months included). Balances, status
counts, overdue tasks and the recent-months list ignore it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import within
from quire.functions.clock import Clock, month_days, year_days
from quire.operators.reports import client_breakdown, recent_months, task_stats
from quire.sources.schemas import CURRENCY
from quire.sources.tables import Tables

OVERVIEW_COLUMNS = (
    "month", "received_this_month", "received_this_year", "received_all_time", "payments_this_month",
    "outstanding", "new_this_month", "active", "paused", "done", "total", "created_this_month",
    "finished_this_month", "open", "in_progress", "overdue", "currency",
)


@dataclass(frozen=True)
class Overview:
    summary: DataFrame
    by_client: DataFrame
    recent_months: DataFrame


def _merge_single_rows(frames: list[DataFrame]) -> DataFrame:
    """Put one-row aggregates side by side without a cross join.

    The rows are stacked, each filling only its own columns, and folded with
    one global aggregation; every column is non-null in exactly one row.
    """
    stacked = frames[0]
    for df in frames[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    return stacked.agg(*(F.max(c).alias(c) for c in stacked.columns))


def monthly_overview(t: Tables, clock: Clock, month: str | None = None) -> Overview:
    """The report for ``month`` ('yyyy-MM', default the clock's local month).

    Each table is read once: one per-project pass over the ledger gives both
    the receipts and the paid totals behind the balances, and one pass over the
    projects gives balances, status counts and new projects together.
    """
    month = month or clock.month
    m0, m1 = month_days(month)
    y0, y1 = year_days(month)
    in_month = within("paid_date", m0, m1)
    per_project = t.payment.groupBy("project_id").agg(
        F.sum("amount").alias("paid"),
        F.sum(F.when(in_month, F.col("amount"))).alias("paid_month"),
        F.sum(F.when(within("paid_date", y0, y1), F.col("amount"))).alias("paid_year"),
        F.count(F.when(in_month, F.lit(1))).alias("count_month"),
    )
    zero = F.lit(0).cast("bigint")
    start, end = clock.month_instants(month)
    exists = F.col("_project").isNotNull()
    status = F.col("status")
    # Payments of projects that do not exist still count as receipts, so the
    # per-project sums meet the projects in a full outer join.
    book = t.project.select("id", "status", "amount_total", "created_at", F.lit(True).alias("_project")).join(
        per_project.withColumnRenamed("project_id", "id"), "id", "full"
    )
    money_and_projects = book.agg(
        F.coalesce(F.sum("paid_month"), zero).alias("received_this_month"),
        F.coalesce(F.sum("paid_year"), zero).alias("received_this_year"),
        F.coalesce(F.sum("paid"), zero).alias("received_all_time"),
        F.coalesce(F.sum("count_month"), zero).alias("payments_this_month"),
        F.coalesce(F.sum(F.when(exists & (status != "cancelled"),
                                F.col("amount_total") - F.coalesce("paid", zero))), zero).alias("outstanding"),
        F.count(F.when(exists & within("created_at", start, end), F.lit(1))).alias("new_this_month"),
        F.count(F.when(status == "active", F.lit(1))).alias("active"),
        F.count(F.when(status == "paused", F.lit(1))).alias("paused"),
        F.count(F.when(status == "done", F.lit(1))).alias("done"),
        F.count(F.when(exists, F.lit(1))).alias("total"),
    )
    summary = _merge_single_rows([money_and_projects, task_stats(t, month, clock)]).select(
        F.lit(month).alias("month"), "*", F.lit(CURRENCY).alias("currency")
    ).select(*OVERVIEW_COLUMNS)
    return Overview(summary, client_breakdown(t, month), recent_months(t))
