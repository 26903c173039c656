"""Lines that many documents repeat stay in one document and leave the others.

Long lines are hashed and range-partitioned by their hash, sorted by document
and position. Reading a range in that order meets the occurrence to keep first
and the others after it, so the text itself never moves. What comes back is one
bitmap per document that loses lines, of 64 lines a word and without the words
that drop nothing; ``apply`` cuts the lines from the texts.

A line counts by its key: without white space at its ends and with A-Z in lower
case. A line with over a thousand occurrences that make up more than a thousandth of all (there
can be at most a thousand such lines) would fill a range by itself; those are
counted with partial sums instead.

Defined results for odd rows: a null or empty text is one empty line. Rows that
share a doc_id count as one document; a null doc_id ranks below all others. When
the last document itself repeats the line, it keeps all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quire.llm.columns import SPACE, let, lower_ascii, with_text
from quire.sources.storage import run_folder, write_parquet

MIN_CHARS = 40
MIN_DOCS = 5
HOT_SHARE, HOT_ROWS = 0.001, 1_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    return lower_ascii(F.regexp_replace(line, rf"^[{SPACE}]+|[{SPACE}]+\z", ""))


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """A row per long line: the two halves of its key's hash, the document and the position."""

    def entry(line: Column, at: Column) -> Column:
        long_enough = F.char_length(line) >= min_chars
        return F.when(long_enough, let(_key(line), lambda k: F.when(
            F.char_length(k) >= min_chars,
            F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"), at.alias("at")))))

    lines = F.filter(F.transform(_lines(F.col("text")), entry), lambda x: x.isNotNull())
    return docs.select("doc_id", F.xxhash64("text").alias("body"), F.explode(lines).alias("line")).select(
        "line.a", "line.b", "doc_id", "body", "line.at")


def _streamed(lines: DataFrame) -> DataFrame:
    """Each occurrence with the number of documents that hold its line, and the last of these."""
    last_first = F.col("doc_id").desc_nulls_last()
    ranges = lines.repartitionByRange("a", "b").sortWithinPartitions("a", "b", last_first, "at")
    line = W.partitionBy("a", "b")
    ordered = line.orderBy(last_first, "at")
    starts = (F.row_number().over(ordered) == 1) | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(ordered))
    return (
        ranges.withColumn("starts", starts.cast("int"))
        .withColumn("keeper", F.first("doc_id").over(ordered))
        .withColumn("n_docs", F.sum("starts").over(line))
        .drop("starts")
    )


def _counted(lines: DataFrame, hot: DataFrame) -> DataFrame:
    """As ``_streamed``, for the few lines that are too frequent for one range."""
    found = lines.join(F.broadcast(hot), ["a", "b"])
    facts = found.select("a", "b", "doc_id").distinct().groupBy("a", "b").agg(
        F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs"))
    return found.join(F.broadcast(facts), ["a", "b"])


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                  hot_rows: int = HOT_ROWS) -> DataFrame:
    """``doc_id``, ``body`` (hash of the text) and ``dropped``: (word, bits) of the lines to drop.

    Only documents that lose a line have a row. Bit ``i`` of word ``w`` is line ``64 * w + i``.
    """
    spark = docs.sparkSession
    lines = write_parquet(_occurrences(docs, min_chars), f"{run_folder(spark, 'line-dedup')}/lines")
    hot = lines.groupBy("a", "b").count().filter(F.col("count") > max(HOT_SHARE * lines.count(), hot_rows)).select("a", "b")
    rest = lines.join(F.broadcast(hot), ["a", "b"], "left_anti")
    drops = _streamed(rest).unionByName(_counted(lines, hot)).filter(
        (F.col("n_docs") >= min_docs) & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr("shiftleft(1L, cast(at % 64 AS int))")
    return (
        drops.select("doc_id", "body", "at").repartition("doc_id", "body")
        .groupBy("doc_id", "body", F.expr("cast(at div 64 AS int)").alias("word")).agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "body").agg(F.collect_list(F.struct("word", "bits")).alias("dropped"))
    )


def _kept(text: Column, dropped: Column) -> Column:
    """The lines of a text whose bit is not set."""

    def cut(lines: Column) -> Column:
        def bits(word: Column) -> Column:
            return F.coalesce(F.get(F.filter(dropped, lambda d: d.word == word), F.lit(0)).bits, F.lit(0))

        dense = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")), bits)
        return let(dense, lambda words: F.filter(lines, lambda _, i: F.getbit(
            F.get(words, F.floor(i / 64).cast("int")), i % 64) == 0))

    return let(_lines(text), cut)


def _with_drops(docs: DataFrame, **rules) -> DataFrame:
    """Each document as ``row``, with ``dropped`` (null where nothing goes)."""
    drops = dropped_lines(docs, **rules)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("body"))
    same = F.col("row.doc_id").eqNullSafe(drops["doc_id"]) & (rows["body"] == drops["body"])
    return rows.join(drops, same, "left").select("row", "dropped")


def apply(docs: DataFrame, **rules) -> DataFrame:
    """The documents, with all their columns, without the dropped lines. Untouched texts stay as they are."""
    found = _with_drops(docs, **rules)
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(_kept(F.col("row.text"), F.col("dropped")), "\n"))
    changed = found.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return with_text(changed, F.col("text")).select(*docs.columns)


def digest(docs: DataFrame, **rules) -> DataFrame:
    """Per document: its lines, how many go, and the SHA-256 of what is left."""
    text, dropped = F.coalesce(F.col("row.text"), F.lit("")), F.col("dropped")
    n_dropped = F.aggregate(dropped, F.lit(0), lambda n, d: n + F.bit_count(d.bits))
    kept = F.when(dropped.isNull(), text).otherwise(F.array_join(_kept(text, dropped), "\n"))
    return _with_drops(docs, **rules).select(
        F.col("row.doc_id").alias("doc_id"),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
