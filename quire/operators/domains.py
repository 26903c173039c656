"""Telling a client's line of business from a message, and how often that is right.

A naive Bayes classifier learns in how many messages of each domain a word occurs. Because it consists of
counts alone, a text can be held out by taking its own counts away again: every text is judged
by the classifier that all other texts would give, and no model is fitted twice.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.search import folded
from quire.sources.storage import run_folder, write_parquet

#: What a word is taken to have occurred beyond its count, in messages with and without it.
SMOOTHING = 0.5
#: Every text gets a score per domain, so these must stay few.
MAX_DOMAINS = 1_000
ACCURACY = "domain string, documents bigint, correct bigint, accuracy double"


@F.pandas_udf(T.ArrayType(T.StringType()))
def distinct_words(texts: pd.Series) -> pd.Series:
    """Each word of a text once, without accents and case."""
    return texts.map(lambda text: sorted(set(re.findall(r"\w+", folded(text)))))


def _per_domain(size: int, value) -> Column:
    return F.array(*[value(i) for i in range(size)])


def domain_holdout_accuracy(labelled: DataFrame) -> DataFrame:
    """Per domain, and with a null domain over all: ``documents``, ``correct`` and ``accuracy``.

    Rows with equal text are held out together. A null text counts as empty, and a text without words that others
    use goes to the most frequent domain; ties go to the first by name. A domain that no other text has cannot be
    named. Rows without a domain take no part. More than ``MAX_DOMAINS`` domains are refused.
    """
    spark = labelled.sparkSession
    rows = labelled.where("domain IS NOT NULL").select(F.coalesce("text", F.lit("")).alias("text"), "domain")
    sizes = dict(sorted(tuple(x) for x in rows.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()))
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"more than {MAX_DOMAINS} domains")
    if not sizes:
        return spark.createDataFrame([], ACCURACY)
    domains, k = list(sizes), len(sizes)

    folder = run_folder(spark, "domain_holdout_accuracy")
    own = F.array(*[F.count(F.when(F.col("domain") == d, 1)) for d in domains]).alias("own")
    texts = write_parquet(rows.groupBy("text").agg(own).select(
        F.sha2("text", 256).alias("text_key"), "own", distinct_words("text").alias("words")), f"{folder}/texts")
    uses = texts.select("text_key", "own", F.explode_outer("words").alias("word"))
    # Written before the join, so that the uses of a very frequent word can be split over tasks.
    counts = write_parquet(uses.where("word IS NOT NULL").groupBy("word").agg(
        _per_domain(k, lambda i: F.sum(F.col("own")[i])).alias("total")), f"{folder}/words")

    def others(i: int) -> Column:
        return F.lit(sizes[domains[i]]) - F.col("own")[i]

    def weight(i: int) -> Column:
        seen = F.col("total")[i] - F.col("own")[i]
        return F.log((seen + SMOOTHING) / (others(i) + 2 * SMOOTHING))

    known = F.exists(F.zip_with("total", "own", lambda t, o: t - o), lambda n: n > 0)
    evidence = uses.join(counts, "word", "left").select(
        "text_key", "own", F.when(known, _per_domain(k, weight)).alias("weights"))
    judged = evidence.groupBy("text_key", "own").agg(
        _per_domain(k, lambda i: F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0))).alias("score"))
    # Rounded, since sums in another order differ in their last digits and would decide ties.
    options = _per_domain(k, lambda i: F.when(others(i) > 0, F.struct(
        F.round(F.col("score")[i] + F.log(others(i)), 9).alias("score"), F.lit(-i).alias("place"))))
    named = judged.select("own", (-F.array_max(options)["place"]).alias("named"))
    outcomes = F.array(*[F.struct(
        F.lit(d).alias("domain"), F.col("own")[i].alias("documents"),
        F.when(F.col("named") == i, F.col("own")[i]).otherwise(0).alias("correct")) for i, d in enumerate(domains)])
    return named.select(F.inline(outcomes)).where("documents > 0").rollup("domain").agg(
        F.sum("documents").alias("documents"), F.sum("correct").alias("correct"),
        (F.sum("correct") / F.sum("documents")).alias("accuracy"))
