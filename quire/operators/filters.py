"""Filters: optional conditions, id lookups, due-date buckets and reference checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.calendar import within
from quire.functions.clock import Clock, month_days
from quire.operators.context import task_context_full, TASK_COLUMNS
from quire.sources.tables import Tables


def id_frame(spark, ids: Iterable[int | None] | DataFrame, name: str = "id") -> DataFrame:
    """A one-column DataFrame of distinct, non-null ids from a list or a DataFrame."""
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).cast("bigint").alias(name))
    else:
        rows = [(int(i),) for i in ids if i is not None]
        frame = spark.createDataFrame(rows, T.StructType([T.StructField(name, T.LongType())]))
    return frame.where(F.col(name).isNotNull()).distinct()


def where_supplied(df: DataFrame, **equals) -> DataFrame:
    """Keep rows equal to every supplied value; a condition given as None drops out.

    An omitted condition imposes nothing, rather than matching nulls.
    """
    for column, value in equals.items():
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


def optional_filter(
    t: Tables,
    project_id: int | None = None,
    client_id: int | None = None,
    month: str | None = None,
) -> DataFrame:
    """Payments meeting every supplied condition; an omitted one imposes nothing."""
    df = where_supplied(t.payment, project_id=project_id)
    if month is not None:
        start, end = month_days(month)
        df = df.where(within("paid_date", start, end))
    if client_id is not None:
        owned = where_supplied(t.project, client_id=client_id).select(F.col("id").alias("project_id"))
        df = df.join(owned, "project_id", "left_semi")
    return df.select(*t.payment.columns)


def lookup_by_id(df: DataFrame, ids: Iterable[int | None] | DataFrame) -> DataFrame:
    """Rows of ``df`` whose id is in ``ids``, each once; unknown and null ids give none."""
    return df.join(id_frame(df.sparkSession, ids), "id", "left_semi")


def _open() -> F.Column:
    return F.col("status") != "done"


def tasks_overdue(t: Tables, clock: Clock) -> DataFrame:
    """Open tasks due strictly before today, by due date then id."""
    due = t.task.where(_open() & (F.col("due_date") < F.lit(clock.today)))
    return task_context_full(t, due).select(*TASK_COLUMNS).orderBy("due_date", "id")


def tasks_due_today(t: Tables, clock: Clock) -> DataFrame:
    """Open tasks due on today's local date, by id."""
    due = t.task.where(_open() & (F.col("due_date") == F.lit(clock.today)))
    return task_context_full(t, due).select(*TASK_COLUMNS).orderBy("id")


def tasks_in_progress(t: Tables) -> DataFrame:
    """Tasks with status 'doing', dated or not, by id."""
    doing = t.task.where(F.col("status") == "doing")
    return task_context_full(t, doing).select(*TASK_COLUMNS).orderBy("id")


def tasks_due_soon(t: Tables, clock: Clock, days: int = 7) -> DataFrame:
    """Open tasks due after today and at most ``days`` ahead, by due date then id."""
    due = t.task.where(
        _open()
        & (F.col("due_date") > F.lit(clock.today))
        & (F.col("due_date") <= F.lit(clock.days_ahead(days)))
    )
    return task_context_full(t, due).select(*TASK_COLUMNS).orderBy("due_date", "id")


def reference_check(change: DataFrame, task: DataFrame, project: DataFrame) -> DataFrame:
    """Per task change: does its project exist (null passes), does its target task exist.

    Returns (seq, project_ok, task_ok, orphan). Adds need no stored task.
    """
    projects = project.select(F.col("id").alias("_pid"), F.lit(True).alias("_p"))
    tasks = task.select(F.col("id").alias("_tid"), F.lit(True).alias("_t"))
    checked = (
        change.select("seq", "op", "id", "project_id")
        .join(projects, F.col("project_id") == F.col("_pid"), "left")
        .join(tasks, F.col("id") == F.col("_tid"), "left")
    )
    project_ok = F.col("project_id").isNull() | F.col("_p").isNotNull()
    task_ok = (F.col("op") == "add") | F.col("_t").isNotNull()
    return checked.select(
        "seq",
        project_ok.alias("project_ok"),
        F.coalesce(task_ok, F.lit(False)).alias("task_ok"),
        (~(project_ok & F.coalesce(task_ok, F.lit(False)))).alias("orphan"),
    )


def split_references(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(matched, orphans) of ``child`` by whether ``key`` names a parent id; a null key passes."""
    ids = parent.select(F.col("id").alias(key))
    nulls = child.where(F.col(key).isNull())
    keyed = child.where(F.col(key).isNotNull())
    matched = keyed.join(ids, key, "left_semi").unionByName(nulls)
    return matched, keyed.join(ids, key, "left_anti")


# Cross-check SQL (DuckDB) for the jobs above, with their default parameters:
# today is 2026-08-22 in Asia/Ho_Chi_Minh.

# Payments of client 1 paid in 2026-08.
PAYMENTS_OF_CLIENT_IN_MONTH_SQL = """
SELECT pm.* FROM payment pm
 WHERE strftime(pm.paid_date, '%Y-%m') = '2026-08'
   AND pm.project_id IN (SELECT id FROM project WHERE client_id = 1)
"""

# Tasks named by finish requests.
FINISHED_TASK_ROWS_SQL = """
SELECT * FROM task WHERE id IN (SELECT id FROM task_change WHERE op = 'done')
"""

REFERENCE_CHECK_SQL = """
SELECT seq, project_ok, task_ok, NOT (project_ok AND task_ok) AS orphan FROM (
  SELECT tc.seq,
         tc.project_id IS NULL OR tc.project_id IN (SELECT id FROM project) AS project_ok,
         tc.op = 'add' OR COALESCE(tc.id IN (SELECT id FROM task), false) AS task_ok
    FROM task_change tc)
"""
