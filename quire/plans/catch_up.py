"""A stored book that is kept current from its request logs.

A kept book is a folder of runs. Each run applies the requests that came in since the run before to the
book that it left, and writes the whole changed book, a report and the rejected requests into a folder of its
own. A mark written last makes the run count. So a run that broke off leaves the book as it was
and is simply repeated, while a finished one is never applied again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.clock import Clock
from quire.operators import changes
from quire.sources.storage import read_marks, run_together, write_table
from quire.sources.tables import load_tables, read_table, table_path

#: Each log with its table and what applies it, in the order in which they are applied.
LOGS = {
    "client_request": ("client", changes.client_requests_apply),
    "project_change": ("project", changes.project_changes_apply),
    "task_change": ("task", changes.task_changes_apply),
    "payment_request": ("payment", changes.payment_requests_apply),
}
REPORT = "run_at timestamp, log string, applied bigint, rejected bigint, rows_after bigint"


def finished_runs(spark: SparkSession, store: str) -> dict[datetime, str]:
    """The folder of every finished run by its instant, in order."""
    marks = read_marks(spark, f"{store.rstrip('/')}/finished/*")
    lines = [] if marks is None else [x.value.split(" ", 1) for x in marks.collect()]
    return {Clock.at(instant).now: folder for instant, folder in sorted(lines)}


def current_book(spark: SparkSession, root: str) -> str:
    """The folder with the book as the last run left it; ``root`` itself if it is no kept book."""
    return next(reversed(finished_runs(spark, root).values()), root)


def catch_up(spark: SparkSession, root: str, store: str, clock: Clock) -> DataFrame:
    """Bring the book in ``store`` up to the clock's instant and report applied and rejected requests per log.

    The first run starts from the stored tables in ``root``, where the request logs are too. A run at or before the last one's
    instant changes nothing; the report of a finished run is read back.
    """
    runs = finished_runs(spark, store)
    if clock.now in runs:
        return spark.read.schema(REPORT).parquet(f"{runs[clock.now]}/report")
    last = max(runs, default=None)
    if last is not None and clock.now < last:
        raise ValueError(f"the book is already current to {last:%Y-%m-%dT%H:%M:%SZ}")
    book = load_tables(spark, runs[last] if runs else root)
    started = datetime.now(timezone.utc)
    folder = f"{store.rstrip('/')}/runs/{clock.now:%Y%m%dT%H%M%SZ}-{started:%Y%m%dT%H%M%S%f}"
    for log, (table, apply) in LOGS.items():
        requests = read_table(spark, root, log)
        arrived = F.col("received_at" if log == "payment_request" else "at")
        due = arrived <= F.lit(clock.now)
        change = apply(book, requests.where(due if last is None else due & (arrived > F.lit(last))), clock)
        run = F.lit(clock.now).alias("run_at"), F.lit(log).alias("log")
        refused = F.col("status") == "rejected"
        run_together([
            lambda: write_table(change.table, table, table_path(folder, table), recluster=False),
            lambda: change.rejects.select(*run, "seq", "error").write.parquet(f"{folder}/rejects/{log}"),
            lambda: change.report.agg(
                F.count_distinct(F.when(~refused, F.col("seq"))).alias("applied"),
                F.count_distinct(F.when(refused, F.col("seq"))).alias("rejected"),
            ).write.parquet(f"{folder}/outcomes/{log}"),
        ])
        book = book.with_table(table, read_table(spark, folder, table))
        outcome = spark.read.schema("applied bigint, rejected bigint").parquet(f"{folder}/outcomes/{log}")
        size = book.get(table).agg(F.count(F.lit(1)).alias("rows_after"))
        outcome.crossJoin(F.broadcast(size)).select(*run, "applied", "rejected", "rows_after").write.mode("append").parquet(
            f"{folder}/report")
    mark = spark.createDataFrame([(f"{clock.now_utc_text} {folder}",)], "value string").coalesce(1)
    mark.write.mode("errorifexists").text(f"{store.rstrip('/')}/finished/{clock.now:%Y%m%dT%H%M%SZ}")
    return spark.read.schema(REPORT).parquet(f"{folder}/report")
