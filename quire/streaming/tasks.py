"""Task changes as a stream, folded into each touched task's current state.

Valid updates and finishes are landed exactly once in a
Parquet file sink (adds and invalid updates land apart as
rejected). The task table is read only to tell the current state, and changes to unknown tasks drop out there. The current state is the seq-ordered fold of everything landed, so
arrival order does not matter, and because the fold is idempotent a
redelivered change cannot apply twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.validation import first_error, in_domain, is_blank, is_real_day, listed, real_day
from quire.operators.changes import fold_task_events
from quire.sources.schemas import TASK_CHANGE, TASK_STATUSES
from quire.sources.tables import prepare

LANDED_SCHEMA = (
    "seq bigint, at timestamp, op string, id bigint, set_fields array<string>, title string, "
    "status string, due_date date, note string, project_id bigint, error string, outcome string"
)


@dataclass(frozen=True)
class TaskStream:
    checkpoint: str
    landed: str


def label_changes(changes: DataFrame) -> DataFrame:
    """Task changes with the reason their form keeps them from applying (or null), due_date as a date."""
    update = F.col("op") == "update"
    labelled = changes.withColumn(
        "error",
        first_error(
            ("not_a_change", ~F.coalesce(F.col("op").isin("update", "done"), F.lit(False))),
            ("unknown_task", F.col("id").isNull()),
            ("empty_patch", update & (F.size("set_fields") == 0)),
            ("blank_title", update & listed("title") & is_blank("title")),
            ("bad_status", update & listed("status") & ~in_domain("status", TASK_STATUSES)),
            ("bad_date", update & listed("due_date") & F.col("due_date").isNotNull()
             & ~is_real_day("due_date")),
        ),
    )
    return labelled.select(
        "seq", "at", "op", "id", "set_fields", "title", "status",
        F.when(listed("due_date"), real_day("due_date")).alias("due_date"),
        "note", "project_id", "error",
        F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def start_task_stream(
    spark: SparkSession,
    source: str,
    stream: TaskStream,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start landing task changes from ``source`` (a folder or glob of Parquet files)."""
    prepare(spark)
    reader = spark.readStream.schema(TASK_CHANGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    landed = label_changes(reader.parquet(source))
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("checkpointLocation", stream.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(stream.landed)


def read_landed(spark: SparkSession, stream: TaskStream) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(stream.landed)


def current_tasks(spark: SparkSession, task: DataFrame, stream: TaskStream) -> DataFrame:
    """Every stored task touched by an applied change, with all columns as of now."""
    events = read_landed(spark, stream).where(F.col("outcome") == "accepted")
    return fold_task_events(task, events, "at")
