"""Streams resume from their checkpoints without losing or recounting, and agree with the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from quire.functions.clock import DEFAULT_CLOCK
from quire.operators import changes
from quire.sources.tables import load_tables, read_table
from quire.streaming import payments, tasks


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _drop_in(df, folder, parts):
    """Write ``df`` as ``parts`` separate arrivals (sub-folders) under ``folder``."""
    for k in parts:
        df.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival-{k}")


@pytest.fixture(scope="module")
def book_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_task_stream_equals_log_replay(spark, book_dir, scratch):
    task = read_table(spark, book_dir, "task")
    log = read_table(spark, book_dir, "task_change").withColumn("_part", F.col("seq") % 3)
    src, base = os.path.join(scratch, "task-src"), os.path.join(scratch, "task-stream")
    stream = tasks.TaskStream(f"{base}/checkpoint", f"{base}/landed")
    # Arrivals out of seq order: the last third first.
    _drop_in(log, src, [2])
    _run(tasks.start_task_stream(spark, f"{src}/*", stream))
    _drop_in(log, src, [0, 1])
    log.where(F.col("_part") == 2).drop("_part").limit(40).write.parquet(f"{src}/redelivered")
    _run(tasks.start_task_stream(spark, f"{src}/*", stream, files_per_trigger=1))
    got = tasks.current_tasks(spark, task, stream)
    expected = changes.task_log_replay(task, log.drop("_part"))
    assert sorted(spark_rows(got)) == sorted(spark_rows(expected))


def test_payment_stream_runs_continuously(spark, book_dir, scratch):
    book = load_tables(spark, book_dir)
    requests = read_table(spark, book_dir, "payment_request").withColumn("_part", F.col("seq") % 2)
    src, base = os.path.join(scratch, "live-src"), os.path.join(scratch, "live-stream")
    stream = payments.PaymentStream(f"{base}/checkpoint", f"{base}/landed")
    _drop_in(requests, src, [0])
    query = payments.start_payment_stream(spark, f"{src}/*", DEFAULT_CLOCK, stream, available_now=False)
    try:
        query.processAllAvailable()
        first = payments.read_landed(spark, stream).count()
        _drop_in(requests, src, [1])
        query.processAllAvailable()
        assert payments.read_landed(spark, stream).count() > first
    finally:
        query.stop()
    assert payments.read_landed(spark, stream).count() == requests.select("seq").distinct().count()


def test_totals_gather_in_new_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(payments, "BATCHES_PER_FOLDER", 3)
    target, totals = f"{scratch}/gathered", {}
    spark.createDataFrame([], payments._totals_schema("project")).write.parquet(f"{target}/from-0")
    for batch_id in range(8):
        changed = {batch_id % 5: (batch_id * 10, batch_id), 99: (batch_id, 1)}
        totals |= changed
        batch = spark.createDataFrame([(k, *v) for k, v in changed.items()], "project_id long, added long, requests long")
        for _ in range(2 if batch_id in (3, 4) else 1):     # these two come again, as after a lost executor
            payments.append_totals(batch, batch_id, target, "project")
        found = payments._latest(spark, target, "project").drop("batch_id")
        assert {x[0]: tuple(x)[1:] for x in found.collect()} == totals
    assert payments._current_folder(spark, target) == 6
    assert set(os.listdir(target)) == {"from-0", "from-3", "from-6", "complete"}


def test_no_stored_table_is_read_while_landing(spark, book_dir):
    log = read_table(spark, book_dir, "payment_request")
    for labelled in (payments.label_requests(log, DEFAULT_CLOCK), tasks.label_changes(read_table(spark, book_dir, "task_change"))):
        assert len(labelled.inputFiles()) == 1


def test_running_totals_survive_restarts(spark, book_dir, scratch):
    book = load_tables(spark, book_dir)
    requests = read_table(spark, book_dir, "payment_request").withColumn("_part", F.col("seq") % 3)
    src, base = os.path.join(scratch, "totals-src"), os.path.join(scratch, "totals-stream")
    stream = payments.PaymentStream(f"{base}/checkpoint", f"{base}/landed")
    for parts in ([0], [1, 2]):
        _drop_in(requests, src, parts)
        _run(payments.start_payment_stream(spark, f"{src}/*", DEFAULT_CLOCK, stream, files_per_trigger=1))
        _run(payments.start_running_totals(spark, stream, "project"))
        _run(payments.start_running_totals(spark, stream, "month"))
    # Nothing new: the queries restart and change nothing.
    _run(payments.start_payment_stream(spark, f"{src}/*", DEFAULT_CLOCK, stream))
    _run(payments.start_running_totals(spark, stream, "project"))
    _run(payments.start_running_totals(spark, stream, "month"))
    live = payments.live_balances(spark, book, stream)
    assert sorted(spark_rows(live)) == sorted(spark_rows(payments.stream_balances(spark, book, stream)))
    income = payments.live_monthly_income(spark, book, stream)
    assert sorted(spark_rows(income)) == sorted(spark_rows(payments.stream_monthly_income(spark, book, stream)))
