"""Each text and vector operator over a folder of tables, with its production parameters.

Every job takes ``(spark, root)``; ``root`` holds ``documents.parquet`` and the
other tables. Rows come back for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (line_dedup, minhash, mixing, near_duplicates, ngram_scores, pieces, private_data, quality, resampling,
                       secrets, vector_search, web_archive, whitening)
from quire.sources.storage import run_folder, write_parquet


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the verdict on every document."""
    return quality.judge(quality.ledger(_table(spark, root, "documents")))


def private_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and network addresses, cards, phones and bank accounts in every document."""
    return private_data.digest(private_data.find(_table(spark, root, "documents")))


def line_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when long lines stay only in the last of five or more documents."""
    return line_dedup.digest(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secrets.digest(_table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to deduplicated web archives, as read back from them."""
    folder = f"{run_folder(spark, 'page-archives')}/archives"
    web_archive.write_archives(_table(spark, root, "pages"), folder)
    return web_archive.read_archives(spark, folder)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    index = write_parquet(vector_search.build_index(_table(spark, root, "embeddings")),
                          f"{run_folder(spark, 'nearest-vectors')}/index")
    return vector_search.search(index, index.filter(F.col("vec_id") % 50 == 0), k=5)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under a model of up to three words learned from the others."""
    return ngram_scores.score(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def domain_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to use every document so that good, poor and toxic text have their target shares."""
    return mixing.rates(_table(spark, root, "documents"), _table(spark, root, "labels"))


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The sentence pieces of every document, and a hash of the text that they decode to."""
    return piece_digest(_table(spark, root, "documents"))


def piece_digest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` and ``text_sha256`` of the decoded pieces."""
    return pieces.encode_checked(docs, pieces.load_vocabulary()).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "text_sha256")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents whose words resemble the benchmark's most, drawn at random by their weights."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def minhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The component of texts with similar four-word shingles that every document belongs to, found by MinHash."""
    return minhash.near_duplicates(_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four directions in which the embeddings vary most."""
    return whitening.whiten(_table(spark, root, "embeddings"))
