"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, root)`` and returns documents with the columns they came
with; the last returns sentence pieces. ``run`` writes every stage's result and starts the next
one from the written files, so a lost executor costs at most the stage it worked on.

Null, empty and very short texts fail the quality rules and go in the first stage. Rows that repeat a doc_id are
documents of their own. Very long texts pass whole, and further columns stay until the last stage. Empty tables
give an empty result; without usable labels every document is used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import jobs, line_dedup, mixing, near_duplicates, quality
from quire.sources.storage import run_folder, write_parquet


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the long lines that others repeat."""
    return line_dedup.apply(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that good, poor and toxic text have their target shares."""
    return mixing.apply(docs, spark.read.parquet(f"{root}/labels.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sentence pieces of each document."""
    return jobs.piece_digest(docs)


STAGES = [
    ("quality rules", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("domain mix", mix_domains),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for place, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, root), f"{folder}/{place}")
    return docs
