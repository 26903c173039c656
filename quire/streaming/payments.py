"""Payment requests as a stream: exactly-once landing, then current balances and income.

The stream checks the form of each request, counts a seq once
however often it is redelivered (deduplication state lives in the checkpoint),
and lands every distinct request in a Parquet file sink, accepted and rejected
apart. No stored table is read while it runs: whether a project exists is looked up
when balances or income are read. The file sink commits each micro-batch exactly once, so a stopped
stream resumes from its checkpoint without losing or recounting money.

There is no watermark: payments may be back-dated without bound, and a late
request still counts; it simply changes an earlier month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.calendar import day_month
from quire.functions.clock import Clock
from quire.functions.validation import first_error, is_real_day, real_day
from quire.operators.ledger import paid_per_project
from quire.sources.schemas import PAYMENT_REQUEST
from quire.sources.storage import read_marks
from quire.sources.tables import Tables, prepare

LANDED_SCHEMA = (
    "seq bigint, received_at timestamp, project_id bigint, amount bigint, paid_date date, "
    "note string, error string, outcome string"
)


@dataclass(frozen=True)
class PaymentStream:
    """Folders of one payment stream: its checkpoint and its landed requests.

    The running totals query keeps its own checkpoint and output beside them.
    """

    checkpoint: str
    landed: str

    def totals_checkpoint(self, by: str) -> str:
        return f"{self.checkpoint}-totals-{by}"

    def totals(self, by: str) -> str:
        return f"{self.landed}-totals-{by}"


def label_requests(requests: DataFrame, clock: Clock) -> DataFrame:
    """Requests with the first rule that their form fails (or null) and the day they count on.

    Rules, in order: 'missing_field', 'bad_date', 'zero_amount'. A null paid_date means the clock's local today.
    """
    return (
        requests.withColumn(
            "error",
            first_error(
                ("missing_field", F.col("project_id").isNull() | F.col("amount").isNull()),
                ("bad_date", F.col("paid_date").isNotNull() & ~is_real_day("paid_date")),
                ("zero_amount", F.col("amount") == 0),
            ),
        )
        .select(
            "seq", "received_at", "project_id", "amount",
            F.when(F.col("error").isNull(), F.coalesce(real_day("paid_date"), F.lit(clock.today))).alias("paid_date"),
            "note", "error",
            F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        )
    )


def start_payment_stream(
    spark: SparkSession,
    source: str,
    clock: Clock,
    stream: PaymentStream,
    available_now: bool = True,
    files_per_trigger: int | None = None,
):
    """Start landing payment requests from ``source`` (a folder or glob of Parquet files).

    Returns the running StreamingQuery. With ``available_now`` the query reads
    what is there and stops; otherwise it keeps running every few seconds.
    """
    prepare(spark)
    reader = spark.readStream.schema(PAYMENT_REQUEST)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    requests = reader.parquet(source)
    landed = label_requests(requests, clock).dropDuplicates(["seq"])
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("checkpointLocation", stream.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(stream.landed)


# What running totals are kept by: each project, or each month of paid_date per project.
TOTAL_KEYS = {"project": "project_id bigint", "month": "project_id bigint, month string"}
#: After so many micro-batches the totals are gathered in a new folder, so that readers never open more than these.
BATCHES_PER_FOLDER = 100


def _totals_schema(by: str) -> str:
    return f"{TOTAL_KEYS[by]}, added bigint, requests bigint, batch_id bigint"


def _keys(by: str) -> list[str]:
    return [column.split()[0] for column in TOTAL_KEYS[by].split(", ")]


def _current_folder(spark: SparkSession, target: str) -> int:
    """The first micro-batch of the newest folder that holds every key's total."""
    marks = read_marks(spark, f"{target}/complete/*")
    return 0 if marks is None else marks.agg(F.max(F.col("value").cast("bigint"))).first()[0]


def _latest(spark: SparkSession, target: str, by: str) -> DataFrame:
    """Each key's total from its latest micro-batch."""
    rows = spark.read.schema(_totals_schema(by)).parquet(f"{target}/from-{_current_folder(spark, target)}")
    newest = F.max_by(F.struct("added", "requests", "batch_id"), F.col("batch_id"))
    return rows.groupBy(*_keys(by)).agg(newest.alias("t")).select(*_keys(by), "t.*")


def append_totals(batch: DataFrame, batch_id: int, target: str, by: str) -> None:
    """Add a micro-batch's changed totals to the current folder, or start a new one with all totals so far.

    A new folder counts once its mark is written. A micro-batch that broke off and comes again only repeats rows.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    first = batch_id - batch_id % BATCHES_PER_FOLDER
    starts = first > _current_folder(spark, target)
    if starts:
        rows = rows.unionByName(_latest(spark, target, by))
    rows.write.mode("append").parquet(f"{target}/from-{first}")
    if starts:
        spark.createDataFrame([(str(first),)], "value string").coalesce(1).write.mode("append").text(
            f"{target}/complete/{first}")


def start_running_totals(spark: SparkSession, stream: PaymentStream, by: str = "project",
                         available_now: bool = True):
    """Keep accepted-request totals per project (or per paid month) current as streaming state.

    Reads what the landing query has committed (the file sink's log makes that
    exactly once), sums accepted amounts per key in update mode, and appends
    each micro-batch's changed totals, tagged with the batch id, to the totals
    folder. A replayed batch appends the same rows again, so readers take each
    key's row from its latest batch and nothing ever needs deleting.
    """
    prepare(spark)
    target = stream.totals(by)
    # An empty first file, so that totals can be read before any request was accepted.
    if _current_folder(spark, target) == 0:
        spark.createDataFrame([], _totals_schema(by)).write.mode("append").parquet(f"{target}/from-0")
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(stream.landed)
    totals = (
        landed.where(F.col("outcome") == "accepted")
        .withColumn("month", day_month("paid_date"))
        .groupBy(*_keys(by))
        .agg(F.sum("amount").alias("added"), F.count(F.lit(1)).alias("requests"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_totals(batch, batch_id, target, by))
        .option("checkpointLocation", stream.totals_checkpoint(by))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def running_totals(spark: SparkSession, stream: PaymentStream, by: str = "project") -> DataFrame:
    """(project_id, added, requests), for months with ``month``: the latest running totals, unknown projects included."""
    return _latest(spark, stream.totals(by), by).drop("batch_id")


def live_balances(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """(project_id, amount_paid, outstanding) from the running totals kept by the stream."""
    stored = paid_per_project(book.payment).withColumnRenamed("amount_paid", "_stored")
    price = book.project.select(F.col("id").alias("project_id"), "amount_total")
    paid = F.coalesce("_stored", F.lit(0).cast("bigint")) + F.col("added")
    return (
        running_totals(spark, stream, "project")
        .join(price, "project_id", "inner")
        .join(stored, "project_id", "left")
        .select("project_id", paid.alias("amount_paid"), (F.col("amount_total") - paid).alias("outstanding"))
    )


def live_monthly_income(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """(month, received, payments): the stored ledger plus the running totals kept by the stream."""
    stored = book.payment.groupBy(day_month("paid_date").alias("month")).agg(
        F.sum("amount").alias("_stored"), F.count(F.lit(1)).alias("_stored_n")
    )
    known = book.project.select(F.col("id").alias("project_id"))
    added = running_totals(spark, stream, "month").join(known, "project_id", "left_semi").groupBy("month").agg(
        F.sum("added").alias("added"), F.sum("requests").alias("requests"))
    zero = F.lit(0).cast("bigint")
    return stored.join(added, "month", "full").select(
        "month",
        (F.coalesce("_stored", zero) + F.coalesce("added", zero)).alias("received"),
        (F.coalesce("_stored_n", zero) + F.coalesce("requests", zero)).alias("payments"),
    )


def read_landed(spark: SparkSession, stream: PaymentStream) -> DataFrame:
    """Every distinct request the stream has committed so far; ``error`` and ``outcome`` tell of its form alone."""
    return spark.read.schema(LANDED_SCHEMA).parquet(stream.landed)


def accepted(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """Requests in good form for projects of the book."""
    known = book.project.select(F.col("id").alias("project_id"))
    return read_landed(spark, stream).where(F.col("outcome") == "accepted").join(known, "project_id", "left_semi")


def rejected(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """All other requests, with the first rule that each fails; 'unknown_project' comes before 'zero_amount'."""
    known = book.project.select(F.col("id").alias("project_id"), F.lit(True).alias("_known"))
    unknown = F.col("_known").isNull() & (F.col("error").isNull() | (F.col("error") == "zero_amount"))
    return read_landed(spark, stream).join(known, "project_id", "left").withColumn(
        "error", F.when(unknown, "unknown_project").otherwise(F.col("error"))
    ).where("error IS NOT NULL").withColumn("outcome", F.lit("rejected")).drop("_known")


def stream_balances(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """(project_id, amount_paid, outstanding) for projects with at least one accepted request.

    amount_paid is the net sum of the stored ledger plus the accepted amounts.
    """
    added = accepted(spark, book, stream).groupBy("project_id").agg(F.sum("amount").alias("_added"))
    stored = paid_per_project(book.payment).withColumnRenamed("amount_paid", "_stored")
    price = book.project.select(F.col("id").alias("project_id"), "amount_total")
    paid = F.coalesce("_stored", F.lit(0).cast("bigint")) + F.col("_added")
    return (
        added.join(price, "project_id", "inner")
        .join(stored, "project_id", "left")
        .select("project_id", paid.alias("amount_paid"), (F.col("amount_total") - paid).alias("outstanding"))
    )


def stream_monthly_income(spark: SparkSession, book: Tables, stream: PaymentStream) -> DataFrame:
    """(month, received, payments) over the stored ledger plus accepted requests, by paid month."""
    rows = book.payment.select("paid_date", "amount").unionByName(
        accepted(spark, book, stream).select("paid_date", "amount")
    )
    return rows.groupBy(day_month("paid_date").alias("month")).agg(
        F.sum("amount").alias("received"), F.count(F.lit(1)).alias("payments")
    )


# Cross-check SQL (DuckDB): the final state after the whole request table has
# streamed through, under the default clock (today 2026-08-22).

def _sql(text: str) -> str:
    from quire.functions.checks_sql import expand

    return expand(text)


_ACCEPTED = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM payment_request ORDER BY seq),
acc AS (
  SELECT r.project_id, r.amount, COALESCE(TRY_CAST(r.paid_date AS DATE), DATE '2026-08-22') AS day
    FROM r JOIN project p ON p.id = r.project_id
   WHERE r.amount IS NOT NULL AND r.amount <> 0
     AND (r.paid_date IS NULL OR REALDAY(r.paid_date)))"""

STREAMED_BALANCES_SQL = _sql(_ACCEPTED + """,
added AS (SELECT project_id, SUM(amount) AS added FROM acc GROUP BY project_id),
stored AS (SELECT project_id, SUM(amount) AS total FROM payment GROUP BY project_id)
SELECT a.project_id, (COALESCE(s.total, 0) + a.added)::BIGINT AS amount_paid,
       (p.amount_total - COALESCE(s.total, 0) - a.added)::BIGINT AS outstanding
  FROM added a JOIN project p ON p.id = a.project_id LEFT JOIN stored s ON s.project_id = a.project_id
""")

STREAMED_MONTHLY_INCOME_SQL = _sql(_ACCEPTED + """
SELECT month, SUM(amount)::BIGINT AS received, COUNT(*)::BIGINT AS payments FROM (
  SELECT strftime(paid_date, '%Y-%m') AS month, amount FROM payment
  UNION ALL SELECT strftime(day, '%Y-%m'), amount FROM acc)
 GROUP BY month
""")
