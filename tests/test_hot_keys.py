"""Jobs stay exact when one project holds a third of the ledger and one client a third of the projects."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from quire import jobs
from quire.cross_checks import CROSS_CHECKS
from quire.operators.integrity import cascade_delete
from quire.sources.schemas import SCHEMAS
from quire.sources.tables import load_tables, read_table

SKEWED_JOBS = [
    "open_work_by_client", "ledger_audit", "payment_requests_apply", "payment_stream_balances",
    "task_log_replay", "client_month_receipts",
]


@pytest.fixture(scope="module")
def hot_book(spark, data_dir, scratch):
    """The sf0.01 book with every third payment, payment request and task change moved onto hot keys."""
    src = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch, "hot-book")
    hot_project = read_table(spark, src, "project").agg(F.min("id")).first()[0]
    hot_client = read_table(spark, src, "client").agg(F.min("id")).first()[0]
    hot_task = read_table(spark, src, "task").agg(F.min("id")).first()[0]
    moves = {
        "payment": ("project_id", F.col("id") % 3 == 0, hot_project),
        "payment_request": ("project_id", F.col("seq") % 3 == 0, hot_project),
        "project": ("client_id", F.col("id") % 3 == 0, hot_client),
        "task_change": ("id", (F.col("seq") % 3 == 0) & (F.col("op") != "add"), hot_task),
    }
    for name in SCHEMAS:
        path = os.path.join(src, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        df = read_table(spark, src, name)
        if name in moves:
            column, when, value = moves[name]
            df = df.withColumn(column, F.when(when, F.lit(value)).otherwise(F.col(column)))
        df.coalesce(1).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", SKEWED_JOBS)
def test_job_exact_under_hot_keys(spark, hot_book, name):
    problem = diff(getattr(jobs, name)(spark, hot_book), duck(hot_book), CROSS_CHECKS[name])
    assert problem is None, problem


def payments_after_deletion(spark, root):
    book = load_tables(spark, root)
    return cascade_delete(book, "project", book.project.where("id % 2 = 0").select("id")).payment


SPLIT = {"ledger_audit": jobs.ledger_audit, "reference_check": jobs.reference_check, "deletion": payments_after_deletion}


@pytest.mark.parametrize("name", SPLIT)
def test_hot_keys_are_split(spark, hot_book, scratch, name):
    """With a third of the rows on one key, Spark deals the join's hot partition out to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    root = os.path.join(scratch, f"many-files-{name}")
    for table in ("client", "project", "task", "payment", "task_change"):
        read_table(spark, hot_book, table).repartition(16).write.parquet(f"{root}/{table}.parquet")
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        result = SPLIT[name](spark, root)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
