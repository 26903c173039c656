"""The daily agenda: what is overdue, due today, in progress and due soon, and who owes money.

All buckets are resolved from one clock. The task buckets come out of a single
scan of the task table: each task carries the list of buckets it fits and is
exploded once, so a 'doing' task also appears in its date bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.clock import Clock
from quire.operators.context import task_context_full
from quire.operators.filters import tasks_due_soon, tasks_due_today, tasks_in_progress, tasks_overdue
from quire.operators.ledger import owed_by_client, owing_clients
from quire.sources.schemas import CURRENCY
from quire.sources.tables import Tables

SOON_DAYS = 7

AGENDA_COLUMNS = (
    "bucket", "task_id", "title", "status", "due_date", "project_id", "project_name", "client_name",
    "client_id", "outstanding", "through_date", "currency",
)


@dataclass(frozen=True)
class Agenda:
    overdue: DataFrame
    due_today: DataFrame
    in_progress: DataFrame
    due_soon: DataFrame
    owed_by_client: DataFrame
    due_soon_through: str
    currency: str = CURRENCY


def today(t: Tables, clock: Clock) -> Agenda:
    """The agenda as named lists, each ordered as it is read."""
    return Agenda(
        overdue=tasks_overdue(t, clock),
        due_today=tasks_due_today(t, clock),
        in_progress=tasks_in_progress(t),
        due_soon=tasks_due_soon(t, clock, SOON_DAYS),
        owed_by_client=owed_by_client(t),
        due_soon_through=clock.days_ahead(SOON_DAYS).isoformat(),
    )


def daily_agenda(t: Tables, clock: Clock) -> DataFrame:
    """The agenda in one flat frame: one row per (bucket, task) plus one 'owed' row per client."""
    day = F.lit(clock.today)
    through = F.lit(clock.days_ahead(SOON_DAYS))
    open_ = F.col("status") != "done"
    due = F.col("due_date")
    buckets = F.array_compact(F.array(
        F.when(open_ & (due < day), F.lit("overdue")),
        F.when(open_ & (due == day), F.lit("due_today")),
        F.when(F.col("status") == "doing", F.lit("in_progress")),
        F.when(open_ & (due > day) & (due <= through), F.lit("due_soon")),
    ))
    tasks = t.task.select("*", buckets.alias("_buckets")).where(F.size("_buckets") > 0)
    task_rows = task_context_full(t, tasks).select(
        F.explode("_buckets").alias("bucket"),
        F.col("id").alias("task_id"), "title", "status", "due_date", "project_id", "project_name",
        "client_name",
        F.lit(None).cast("bigint").alias("client_id"),
        F.lit(None).cast("bigint").alias("outstanding"),
    )
    owed_rows = owing_clients(t).select(
        F.lit("owed").alias("bucket"),
        F.lit(None).cast("bigint").alias("task_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("date").alias("due_date"),
        F.lit(None).cast("bigint").alias("project_id"),
        F.lit(None).cast("string").alias("project_name"),
        "client_name", "client_id", "outstanding",
    )
    return task_rows.unionByName(owed_rows).select(
        "*", through.alias("through_date"), F.lit(CURRENCY).alias("currency")
    ).select(*AGENDA_COLUMNS)
