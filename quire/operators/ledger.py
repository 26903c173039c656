"""Receivables from the signed payment ledger.

Paid totals are never stored: they are the net sum of the ledger, reversals
(negative rows) included. Payments are aggregated per project *before* any
join with projects, so a price is never multiplied by its payment count.
Outstanding balances are never clamped: overpaying is legal, and an overpaid
project offsets the same client's other projects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import Tables

_CANCELLED = "cancelled"


def paid_per_project(payment: DataFrame) -> DataFrame:
    """(project_id, amount_paid): net sum per project that has payments."""
    return payment.groupBy("project_id").agg(F.sum("amount").alias("amount_paid"))


def open_tasks_per_project(task: DataFrame) -> DataFrame:
    """(project_id, open_tasks): tasks not done, per project; personal tasks count nowhere."""
    return (
        task.where((F.col("status") != "done") & F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("open_tasks"))
    )


def project_balances(project: DataFrame, payment: DataFrame) -> DataFrame:
    """Every project with amount_paid (0 if none) and outstanding = amount_total - amount_paid."""
    paid = paid_per_project(payment).withColumnRenamed("project_id", "id")
    return (
        project.join(paid, "id", "left")
        .withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0).cast("bigint")))
        .withColumn("outstanding", F.col("amount_total") - F.col("amount_paid"))
    )


def client_rollup(project: DataFrame, payment: DataFrame) -> DataFrame:
    """(client_id, projects, outstanding) for clients that own projects.

    ``projects`` counts every project, cancelled included; ``outstanding`` sums
    balances over projects that are not cancelled (0 when there are none).
    """
    balances = project_balances(project.select("id", "client_id", "status", "amount_total"), payment)
    live = F.col("status") != _CANCELLED
    return balances.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.coalesce(F.sum(F.when(live, F.col("outstanding"))), F.lit(0).cast("bigint")).alias("outstanding"),
    )


def client_list(t: Tables) -> DataFrame:
    """Every client with contacts, project count and outstanding balance, by name then id."""
    rollup = client_rollup(t.project, t.payment).withColumnRenamed("client_id", "id")
    zero = F.lit(0).cast("bigint")
    return (
        t.client.join(rollup, "id", "left")
        .select(
            "id", "name", "phone", "telegram", "zalo", "facebook", "note",
            F.coalesce("projects", zero).alias("projects"),
            F.coalesce("outstanding", zero).alias("outstanding"),
        )
        .orderBy("name", "id")
    )


def _client_outstanding(t: Tables) -> DataFrame:
    """Existing clients that own at least one project, with their outstanding balance."""
    rollup = client_rollup(t.project, t.payment)
    return t.client.withColumnRenamed("id", "client_id").join(rollup, "client_id", "inner")


def owing_clients(t: Tables) -> DataFrame:
    """Clients whose net balance over live projects is above zero, in no particular order."""
    return (
        _client_outstanding(t)
        .where(F.col("outstanding") > 0)
        .select(
            "client_id", F.col("name").alias("client_name"),
            "phone", "telegram", "zalo", "facebook", "outstanding",
        )
    )


def owed_by_client(t: Tables) -> DataFrame:
    """Clients whose net balance over live projects is above zero, largest first."""
    return owing_clients(t).orderBy(F.desc("outstanding"), "client_id")


def clients_in_credit(t: Tables) -> DataFrame:
    """Clients who have paid more than they owe over live projects, by size of credit."""
    return (
        _client_outstanding(t)
        .where(F.col("outstanding") < 0)
        .select("client_id", F.col("name").alias("client_name"), (-F.col("outstanding")).alias("credit"))
        .orderBy(F.desc("credit"), "client_id")
    )


def outstanding_total(t: Tables) -> DataFrame:
    """One row: total uncollected value over projects that are not cancelled, credits netted."""
    live = t.project.where(F.col("status") != _CANCELLED).select("id", "amount_total")
    return project_balances(live, t.payment).agg(
        F.coalesce(F.sum("outstanding"), F.lit(0).cast("bigint")).alias("outstanding")
    )


def project_balance(t: Tables) -> DataFrame:
    """Each project whose client exists, with client contacts, paid total, balance and open tasks."""
    from quire.functions.repos import decode_repos

    client = t.client.select(
        F.col("id").alias("client_id"),
        F.col("name").alias("client_name"),
        F.col("phone").alias("client_phone"),
        F.col("telegram").alias("client_telegram"),
        F.col("zalo").alias("client_zalo"),
        F.col("facebook").alias("client_facebook"),
    )
    open_tasks = open_tasks_per_project(t.task).withColumnRenamed("project_id", "id")
    return (
        project_balances(t.project, t.payment)
        .join(client, "client_id", "inner")
        .join(open_tasks, "id", "left")
        .select(
            "id", "name", "status", "client_id", "client_name", "client_phone",
            "client_telegram", "client_zalo", "client_facebook", "amount_total",
            "amount_paid", "outstanding", "description", "note",
            decode_repos("repos").alias("repos"), "created_at",
            F.coalesce("open_tasks", F.lit(0).cast("bigint")).alias("open_tasks"),
        )
    )


def unpaid_projects(t: Tables) -> DataFrame:
    """Projects with no payment row at all, any status, with client name and price."""
    paid = t.payment.select(F.col("project_id").alias("id")).distinct()
    client = t.client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return (
        t.project.join(paid, "id", "left_anti")
        .join(client, "client_id", "left")
        .select("id", "name", "status", "client_id", "client_name", "amount_total")
    )


# Cross-check SQL (DuckDB) for the jobs above, over the stored tables as views.

UNPAID_PROJECTS_SQL = """
SELECT p.id, p.name, p.status, p.client_id, c.name AS client_name, p.amount_total
  FROM project p LEFT JOIN client c ON c.id = p.client_id
 WHERE NOT EXISTS (SELECT 1 FROM payment pm WHERE pm.project_id = p.id)
"""
