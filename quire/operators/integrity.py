"""Integrity of the book: ledger audit flags, ingest quarantine and cascading deletes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.calendar import local_date
from quire.functions.repos import decode_repos_keep_null
from quire.functions.validation import first_error, in_domain, is_blank
from quire.sources.schemas import BOOK_TABLES, PROJECT_STATUSES, REQUIRED, TASK_STATUSES
from quire.sources.tables import Tables

LATE_AFTER_DAYS = 30


def ledger_audit(t: Tables, tz: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """(id, flag) for each ledger row a bookkeeper should look at; nothing is removed.

    Flags: 'orphan' (no such project), 'zero_amount', 'post_dated' (paid after
    the local day it was entered), 'late_entry' (entered more than
    ``late_after_days`` after it was paid) and 'repeat' (another payment has the
    same project, amount and day; every member of the group is flagged).
    """
    projects = t.project.select(F.col("id").alias("project_id"), F.lit(True).alias("_known"))
    repeats = (
        t.payment.groupBy("project_id", "amount", "paid_date")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
        .withColumn("_repeat", F.lit(True))
    )
    entered = local_date("created_at", tz)
    flagged = (
        t.payment.join(projects, "project_id", "left")
        .join(repeats, ["project_id", "amount", "paid_date"], "left")
        .select(
            "id",
            F.array_compact(F.array(
                F.when(F.col("_known").isNull(), F.lit("orphan")),
                F.when(F.col("amount") == 0, F.lit("zero_amount")),
                F.when(F.col("paid_date") > entered, F.lit("post_dated")),
                F.when(entered > F.date_add("paid_date", late_after_days), F.lit("late_entry")),
                F.when(F.col("_repeat").isNotNull(), F.lit("repeat")),
            )).alias("flags"),
        )
    )
    return flagged.select("id", F.explode("flags").alias("flag"))


@dataclass(frozen=True)
class Ingest:
    """Curated tables (rows that pass, repos decoded) and the quarantine (table_name, id, error)."""

    curated: Tables
    quarantine: DataFrame


_NAME = {"client": "name", "project": "name", "task": "title"}
_STATUSES = {"project": PROJECT_STATUSES, "task": TASK_STATUSES}


def ledger_ingest(raw: Tables) -> Ingest:
    """Check every stored row; passing rows go to the curated tables, failing ones to quarantine.

    The first failing rule is reported, in this order: 'missing_required',
    'blank_text', 'bad_status', 'negative_price', 'zero_amount', 'orphan'
    (a reference to no row of the parent input table; a null task project passes).
    """
    parents = {"project": ("client_id", raw.client), "task": ("project_id", raw.project),
               "payment": ("project_id", raw.project)}
    labelled: dict[str, DataFrame] = {}
    for name, df in raw.items():
        checks = [("missing_required", reduce(lambda a, b: a | b, (F.col(c).isNull() for c in REQUIRED[name])))]
        if name in _NAME:
            checks.append(("blank_text", is_blank(_NAME[name])))
        if name in _STATUSES:
            checks.append(("bad_status", ~in_domain("status", _STATUSES[name])))
        if name == "project":
            checks.append(("negative_price", F.col("amount_total") < 0))
        if name == "payment":
            checks.append(("zero_amount", F.col("amount") == 0))
        if name in parents:
            key, parent = parents[name]
            ids = parent.select(F.col("id").alias("_parent"), F.lit(True).alias("_found"))
            df = df.join(ids, F.col(key) == F.col("_parent"), "left").drop("_parent")
            checks.append(("orphan", F.col(key).isNotNull() & F.col("_found").isNull()))
        labelled[name] = df.withColumn("_error", first_error(*checks))
    curated = {}
    for name in BOOK_TABLES:
        ok = labelled[name].where(F.col("_error").isNull()).select(*raw.get(name).columns)
        if name == "project":
            ok = ok.withColumn("repos", decode_repos_keep_null("repos"))
        curated[name] = ok
    quarantine = None
    for name in BOOK_TABLES:
        bad = labelled[name].where(F.col("_error").isNotNull()).select(
            F.lit(name).alias("table_name"), "id", F.col("_error").alias("error")
        )
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    return Ingest(Tables(**curated), quarantine)


def cascade_delete(t: Tables, table: str, ids: DataFrame) -> Tables:
    """The book without some clients or projects and everything that depends on them.

    Removing a client removes its projects; removing a project removes its
    tasks and payments. Unknown, null and repeated ids are ignored and personal tasks survive.
    """
    # The ids are not made distinct: that would tie the joins to one task per id, however many rows it has.
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id"))
    if table == "client":
        gone_clients = ids
        gone_projects = t.project.join(ids.withColumnRenamed("id", "client_id"), "client_id", "left_semi").select("id")
    elif table == "project":
        gone_clients = ids.where(F.lit(False))
        gone_projects = ids
    else:
        raise ValueError("cascade_delete removes from 'client' or 'project'")

    def without(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
        return df.join(gone.withColumnRenamed("id", key), key, "left_anti").select(*df.columns)

    return Tables(without(t.client, "id", gone_clients), without(t.project, "id", gone_projects),
                  without(t.task, "project_id", gone_projects), without(t.payment, "project_id", gone_projects))


def removal_counts(before: Tables, after: Tables) -> DataFrame:
    """(table_name, removed, remaining) per table; for stored tables only their files' row counts are read."""
    sizes = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n")
        for side, book in (("before", before), ("after", after)) for name, df in book.items()
    ]
    remaining = F.sum(F.when(F.col("side") == "after", F.col("n")).otherwise(0))
    stored = F.sum(F.when(F.col("side") == "before", F.col("n")).otherwise(0))
    return reduce(DataFrame.unionAll, sizes).groupBy("table_name").agg(
        (stored - remaining).alias("removed"), remaining.alias("remaining"))


# Cross-check SQL (DuckDB) for the jobs above (local offset +7 hours).

LEDGER_AUDIT_SQL = """
WITH p AS (
  SELECT pm.*, CAST(timezone('Asia/Ho_Chi_Minh', pm.created_at) AS DATE) AS entered,
         COUNT(*) OVER (PARTITION BY pm.project_id, pm.amount, pm.paid_date) AS copies,
         pm.project_id IN (SELECT id FROM project) AS known
    FROM payment pm)
SELECT id, 'orphan' AS flag FROM p WHERE NOT known
UNION ALL SELECT id, 'zero_amount' FROM p WHERE amount = 0
UNION ALL SELECT id, 'post_dated' FROM p WHERE paid_date > entered
UNION ALL SELECT id, 'late_entry' FROM p WHERE entered > paid_date + INTERVAL 30 DAY
UNION ALL SELECT id, 'repeat' FROM p WHERE copies > 1
"""

LEDGER_QUARANTINE_SQL = """
SELECT table_name, id, error FROM (
  SELECT 'client' AS table_name, id, CASE
           WHEN id IS NULL OR name IS NULL OR created_at IS NULL THEN 'missing_required'
           WHEN regexp_full_match(name, '[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*') THEN 'blank_text'
         END AS error FROM client
  UNION ALL
  SELECT 'project', id, CASE
           WHEN id IS NULL OR client_id IS NULL OR name IS NULL OR status IS NULL OR amount_total IS NULL
                OR created_at IS NULL THEN 'missing_required'
           WHEN regexp_full_match(name, '[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*') THEN 'blank_text'
           WHEN status NOT IN ('active', 'paused', 'done', 'cancelled') THEN 'bad_status'
           WHEN amount_total < 0 THEN 'negative_price'
           WHEN client_id NOT IN (SELECT id FROM client) THEN 'orphan'
         END FROM project
  UNION ALL
  SELECT 'task', id, CASE
           WHEN id IS NULL OR title IS NULL OR status IS NULL OR created_at IS NULL THEN 'missing_required'
           WHEN regexp_full_match(title, '[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*') THEN 'blank_text'
           WHEN status NOT IN ('todo', 'doing', 'done') THEN 'bad_status'
           WHEN project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM project) THEN 'orphan'
         END FROM task
  UNION ALL
  SELECT 'payment', id, CASE
           WHEN id IS NULL OR project_id IS NULL OR amount IS NULL OR paid_date IS NULL
                OR created_at IS NULL THEN 'missing_required'
           WHEN amount = 0 THEN 'zero_amount'
           WHEN project_id NOT IN (SELECT id FROM project) THEN 'orphan'
         END FROM payment)
 WHERE error IS NOT NULL
"""

# Deleting client 1 with its projects and their tasks and payments.
CLIENT_CASCADE_SQL = """
WITH gone_projects AS (SELECT id FROM project WHERE client_id = 1)
SELECT 'client' AS table_name, COUNT(*) FILTER (WHERE id = 1)::BIGINT AS removed,
       COUNT(*) FILTER (WHERE id <> 1)::BIGINT AS remaining FROM client
UNION ALL
SELECT 'project', COUNT(*) FILTER (WHERE client_id = 1), COUNT(*) FILTER (WHERE client_id <> 1) FROM project
UNION ALL
SELECT 'task', COUNT(*) FILTER (WHERE project_id IN (SELECT id FROM gone_projects)),
       COUNT(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM gone_projects)) FROM task
UNION ALL
SELECT 'payment', COUNT(*) FILTER (WHERE project_id IN (SELECT id FROM gone_projects)),
       COUNT(*) FILTER (WHERE project_id NOT IN (SELECT id FROM gone_projects)) FROM payment
"""
