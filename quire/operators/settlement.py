"""When projects were paid in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.clock import DEFAULT_TZ
from quire.sources.tables import Tables


def project_settlement(t: Tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per priced project that was not cancelled, the day from which it stays paid in full, and how long that took.

    A reversal reopens a project until it is paid again; ``settled_on`` is null while money is owed. Payments are
    summed per day first, so even the busiest project brings one row per day to the running total.
    """
    priced = t.project.where((F.col("status") != "cancelled") & (F.col("amount_total") > 0)).select(
        F.col("id").alias("project_id"), "client_id", "amount_total", F.to_date(F.from_utc_timestamp("created_at", tz)).alias("created_on"))
    days = t.payment.groupBy("project_id", "paid_date").agg(
        F.sum("amount").alias("paid"), F.max(F.col("amount") > 0).alias("came_in"))
    project = Window.partitionBy("project_id")
    totals = days.join(priced.select("project_id", "amount_total"), "project_id").withColumn(
        "covered", F.sum("paid").over(project.orderBy("paid_date")) >= F.col("amount_total")).withColumn(
        "last_short", F.max(F.when(~F.col("covered"), F.col("paid_date"))).over(project))
    stays = F.col("covered") & (F.col("last_short").isNull() | (F.col("paid_date") > F.col("last_short")))
    settled = totals.groupBy("project_id").agg(
        F.min(F.when(F.col("came_in"), F.col("paid_date"))).alias("first_paid_on"),
        F.min(F.when(stays, F.col("paid_date"))).alias("settled_on"), F.sum("paid").alias("amount_paid"))
    return priced.join(settled, "project_id", "left").select(
        "project_id", "client_id", "first_paid_on", "settled_on",
        F.date_diff("settled_on", "created_on").alias("days_to_settle"),
        (F.col("amount_total") - F.coalesce("amount_paid", F.lit(0).cast("bigint"))).alias("outstanding"))
