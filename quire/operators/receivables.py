"""Who owes how much, since when: ageing, balance history, statements and restated income."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.calendar import day_month, local_date, local_month, within
from quire.functions.clock import Clock, month_days
from quire.functions.sequencing import running_sum
from quire.operators.ledger import open_tasks_per_project, project_balances
from quire.sources.tables import Tables

AGES = ("days_0_30", "days_31_90", "days_over_90", "never_paid")


def receivables_ageing(t: Tables, clock: Clock) -> DataFrame:
    """Every client's outstanding balance, split by the days since each project was last paid.

    A project that is not cancelled puts its whole balance, overpaid ones a
    negative one, into one column. Largest balance first.
    """
    paid = t.payment.groupBy("project_id").agg(F.sum("amount").alias("paid"), F.max("paid_date").alias("last"))
    days = F.datediff(F.lit(clock.today), "last")
    age = F.when(days <= 30, AGES[0]).when(days <= 90, AGES[1]).when(days > 90, AGES[2]).otherwise(AGES[3])
    zero = F.lit(0).cast("bigint")
    per_client = (
        t.project.where(F.col("status") != "cancelled")
        .select(F.col("id").alias("project_id"), "client_id", "amount_total")
        .join(paid, "project_id", "left")
        .select("client_id", age.alias("age"), (F.col("amount_total") - F.coalesce("paid", zero)).alias("balance"))
        .groupBy("client_id")
        .agg(*(F.sum(F.when(F.col("age") == a, F.col("balance"))).alias(a) for a in AGES))
    )
    return (
        t.client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
        .join(per_client, "client_id", "left")
        .select("client_id", "client_name", *(F.coalesce(a, zero).alias(a) for a in AGES))
        .withColumn("outstanding", sum((F.col(a) for a in AGES[1:]), F.col(AGES[0])))
        .orderBy(F.desc("outstanding"), "client_id")
    )


def payment_balance_history(t: Tables, clock: Clock) -> DataFrame:
    """Each project's balance at the end of every month, from its creation to the clock's month.

    Payments are summed per project and month before anything else, so even a
    project with a third of the ledger has only as many rows as months.
    """
    this_month, next_month = month_days(clock.month)
    projects = t.project.where(F.col("created_at") < F.lit(clock.month_instants(clock.month)[1])).select(
        F.col("id").alias("project_id"), "amount_total",
        F.trunc(local_date("created_at", clock.tz), "month").alias("first"),
    )
    every_month = F.explode(F.sequence("first", F.lit(this_month), F.expr("interval 1 month")))
    months = projects.select("project_id", "amount_total", "first", every_month.alias("month")).select(
        "project_id", "month",
        F.when(F.col("month") == F.col("first"), F.col("amount_total")).otherwise(0).alias("change"))
    paid = (
        t.payment.where(F.col("paid_date") < F.lit(next_month))
        .groupBy("project_id", F.trunc("paid_date", "month").alias("paid_month"))
        .agg(F.sum("amount").alias("paid"))
        .join(projects, "project_id")
        .select("project_id", F.greatest("paid_month", "first").alias("month"), (-F.col("paid")).alias("change"))
    )
    upto = Window.partitionBy("project_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        months.unionByName(paid)
        .groupBy("project_id", "month")
        .agg(F.sum("change").alias("change"))
        .select("project_id", day_month("month").alias("month"), F.sum("change").over(upto).alias("outstanding"))
    )


def income_restatements(t: Tables, tz: str) -> DataFrame:
    """Each month's income as it was known at the end of every month in which entries for it came in."""
    known = Window.partitionBy("month").orderBy("entered_month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        t.payment.groupBy(day_month("paid_date").alias("month"), local_month("created_at", tz).alias("entered_month"))
        .agg(F.sum("amount").alias("change"))
        .withColumn("received", F.sum("change").over(known))
    )


def client_statements(t: Tables, tz: str, client_id: int | None = None, month: str | None = None) -> DataFrame:
    """Prices and payments of each client in date order, with the balance after every line.

    ``month`` picks the lines to show; their balances include all earlier lines.
    Balances are summed over ranges of lines, so a client with a third of them
    is spread over many tasks.
    """
    clients = t.client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    if client_id is not None:
        clients = clients.where(F.col("client_id") == client_id)
    projects = t.project.where(F.col("status") != "cancelled").select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"), "client_id", "amount_total", "created_at"
    ).join(clients, "client_id")
    names = ["client_id", "client_name", "project_id", "project_name"]
    prices = projects.select(
        *names, local_date("created_at", tz).alias("line_date"), F.lit("price").alias("kind"),
        F.col("project_id").alias("line_id"), F.col("amount_total").alias("amount"))
    payments = t.payment.select("id", "project_id", "paid_date", "amount").join(projects.select(*names), "project_id")
    lines = prices.unionByName(payments.select(
        *names, F.col("paid_date").alias("line_date"), F.lit("payment").alias("kind"),
        F.col("id").alias("line_id"), (-F.col("amount")).alias("amount")))
    place = F.struct("client_id", "line_date", (F.col("kind") == "payment").alias("paid"), "line_id")
    found = running_sum(lines.withColumn("place", place), ["client_id"], "place", "amount", "balance")
    if month is not None:
        found = found.where(within("line_date", *month_days(month)))
    return found.orderBy("place").select(
        "client_id", "client_name", "line_date", "kind", "line_id", "project_id", "project_name", "amount", "balance")


def client_standing(t: Tables) -> DataFrame:
    """Every client's projects, open tasks and outstanding balance over projects that are not cancelled."""
    zero = F.lit(0).cast("bigint")
    per_client = (
        project_balances(t.project.select("id", "client_id", "status", "amount_total"), t.payment)
        .join(open_tasks_per_project(t.task).withColumnRenamed("project_id", "id"), "id", "left")
        .groupBy(F.col("client_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("projects"), F.sum("open_tasks").alias("open_tasks"),
             F.sum(F.when(F.col("status") != "cancelled", F.col("outstanding"))).alias("outstanding"))
    )
    return t.client.select("id", "name").join(per_client, "id", "left").select(
        "id", "name", *(F.coalesce(c, zero).alias(c) for c in ("projects", "open_tasks", "outstanding")))


# Cross-check SQL (DuckDB) for the jobs above: now is 2026-08-22 01:30 in Asia/Ho_Chi_Minh.

RECEIVABLES_AGEING_SQL = """
WITH b AS (
  SELECT p.client_id, p.amount_total - COALESCE((SELECT SUM(amount) FROM payment m WHERE m.project_id = p.id), 0) AS owed,
         DATE '2026-08-22' - (SELECT MAX(paid_date) FROM payment m WHERE m.project_id = p.id) AS days
    FROM project p WHERE p.status <> 'cancelled')
SELECT c.id AS client_id, c.name AS client_name,
       COALESCE(SUM(owed) FILTER (WHERE days <= 30), 0)::BIGINT AS days_0_30,
       COALESCE(SUM(owed) FILTER (WHERE days BETWEEN 31 AND 90), 0)::BIGINT AS days_31_90,
       COALESCE(SUM(owed) FILTER (WHERE days > 90), 0)::BIGINT AS days_over_90,
       COALESCE(SUM(owed) FILTER (WHERE days IS NULL), 0)::BIGINT AS never_paid,
       COALESCE(SUM(owed), 0)::BIGINT AS outstanding
  FROM client c LEFT JOIN b ON b.client_id = c.id
 GROUP BY c.id, c.name ORDER BY outstanding DESC, client_id
"""

PAYMENT_BALANCE_HISTORY_SQL = """
WITH m AS (
  SELECT id, amount_total, UNNEST(generate_series(
           date_trunc('month', timezone('Asia/Ho_Chi_Minh', created_at)), TIMESTAMP '2026-08-01', INTERVAL 1 MONTH)) AS month
    FROM project)
SELECT m.id AS project_id, strftime(m.month, '%Y-%m') AS month,
       (ANY_VALUE(m.amount_total) - COALESCE(SUM(p.amount), 0))::BIGINT AS outstanding
  FROM m LEFT JOIN payment p ON p.project_id = m.id AND p.paid_date < m.month + INTERVAL 1 MONTH
 GROUP BY m.id, m.month
"""

INCOME_RESTATEMENTS_SQL = """
WITH e AS (SELECT strftime(paid_date, '%Y-%m') AS month,
                  strftime(timezone('Asia/Ho_Chi_Minh', created_at), '%Y-%m') AS entered_month, amount FROM payment)
SELECT month, entered_month, SUM(amount)::BIGINT AS change,
       (SELECT SUM(amount) FROM e x WHERE x.month = e.month AND x.entered_month <= e.entered_month)::BIGINT AS received
  FROM e GROUP BY month, entered_month
"""

CLIENT_STATEMENTS_SQL = """
WITH p AS (SELECT p.*, c.name AS client_name FROM project p JOIN client c ON c.id = p.client_id
            WHERE p.status <> 'cancelled'),
lines AS (
  SELECT client_id, client_name, CAST(timezone('Asia/Ho_Chi_Minh', created_at) AS DATE) AS line_date,
         'price' AS kind, id AS line_id, id AS project_id, name AS project_name, amount_total AS amount FROM p
  UNION ALL
  SELECT p.client_id, p.client_name, m.paid_date, 'payment', m.id, p.id, p.name, -m.amount
    FROM payment m JOIN p ON p.id = m.project_id)
SELECT *, SUM(amount) OVER (PARTITION BY client_id ORDER BY line_date, kind DESC, line_id
                            ROWS UNBOUNDED PRECEDING)::BIGINT AS balance
  FROM lines ORDER BY client_id, line_date, kind DESC, line_id
"""
