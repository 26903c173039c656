"""Documents drawn so that their words resemble those of a target set of texts.

A regular expression splits each lower-cased text into words with their offsets. A
feature is a run of words, from the start of its first to the end of its last, and falls
into one of a fixed number of buckets by its checksum. How much more frequent a
bucket is in the target than in the documents is its gain, in thousandths of a natural
logarithm. The mean gain of a document's features is its weight. Adding Gumbel noise to the weights and taking the
highest draws without replacement, with chances in proportion to the weights' exponentials.

Texts are split once; what is kept of them is one bucket number per feature. Only the
histograms, of at most one row per bucket, reach the driver.

Defined results for odd rows: a null, empty or wordless text has no features, weighs 0 and
is not drawn. Very long texts count whole. Rows that repeat a doc_id get the same noise, and equal ones the
same score; each takes a rank of its own. A null doc_id draws its noise like an
empty one and loses ties. An empty target makes rare words weigh more than frequent ones. Further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from quire.functions.sequencing import number_rows
from quire.llm.batches import text_parts
from quire.sources.storage import run_folder, write_parquet

#: Digits, letters in lower case and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Words in the longest feature.
LONGEST = 1
#: Documents with fewer words are not drawn.
MIN_WORDS = 20
#: Hundredths of the documents that are drawn.
PERCENT = 10
SEED = 2024
SEGMENT_CHARS = 4 << 20


def windows(text: str, longest: int = LONGEST) -> list[tuple[str, int, int]]:
    """Each run of up to ``longest`` words, joined by one space, with its offsets.

    The offsets count in the text itself, or, if runs may have several words, in the words joined by one space.
    """
    split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
    text = text.encode().lower().decode()
    if longest == 1:
        return [(word, start, end) for word, (start, end) in split(text)]
    text = " ".join(word for word, _ in split(text))
    offsets = [pair for _, pair in split(text)]
    pairs = [(first[0], last[1]) for n in range(longest) for first, last in zip(offsets, offsets[n:])]
    return [(text[start:end], start, end) for start, end in pairs]


class _BucketOf(dict):
    """The bucket of each feature, worked out when first asked for."""

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets

    def __missing__(self, feature: str) -> int:
        self[feature] = bucket = zlib.crc32(feature.encode()) % self.n_buckets
        return bucket


def features(docs: DataFrame, longest: int = LONGEST, n_buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of all features of every document."""

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, SEGMENT_CHARS):
                bucket_of = _BucketOf(n_buckets)
                found = [windows(x or "", longest) for x in texts]
                n_words = [sum(" " not in feature for feature, _, _ in x) for x in found]
                buckets = [np.array([bucket_of[feature] for feature, _, _ in x], np.int32) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(buckets, pa.list_(pa.int32()))],
                    ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        bucketed, "doc_id long, n_words long, buckets array<int>")


def histogram(found: DataFrame, n_buckets: int = BUCKETS) -> np.ndarray:
    """How many features fall into each bucket."""
    counts = np.zeros(n_buckets)
    for bucket, count in found.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = count
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's logarithm is higher in the target, one being added to every count."""
    n = len(source)
    return np.floor(1000 * np.log((target + 1) * (source.sum() + n) / ((source + 1) * (target.sum() + n)))).astype(int)


def _weight(gains: np.ndarray) -> Column:
    """The mean gain of a document's buckets, rounded down."""
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(table, bucket))
    size = F.size("buckets")
    return F.when(size == 0, F.lit(0)).otherwise((total - F.pmod(total, size)) / size).cast("long")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             longest: int = LONGEST, n_buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` hundredths have a rank, from 1 for the highest
    score; the others have none. ``target`` needs a column ``text``.
    """
    folder = run_folder(docs.sparkSession, "resampling")
    found = write_parquet(features(docs, longest, n_buckets), f"{folder}/features")
    wanted = features(target.select(F.lit(None).alias("doc_id"), "text"), longest, n_buckets)
    gains = bucket_gains(histogram(found, n_buckets), histogram(wanted, n_buckets))
    scored = write_parquet(found.select(
        "doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), _weight(gains).alias("weight"),
    ).withColumn("score", F.col("weight") + _noise(seed)), f"{folder}/scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    enough = scored.filter(F.col("n_words") >= min_words)
    n_drawn = percent * enough.count() // 100
    order = F.struct(-F.col("score"), F.col("doc_id").isNull(), "doc_id", "n_features", "weight")
    ranked = number_rows(enough.select(*columns, order.alias("order")), "order", "rank")
    return ranked.select(*columns, F.when(F.col("rank") <= n_drawn, F.col("rank")).cast("long").alias("rank")).union(
        scored.filter(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long")))


def draw(docs: DataFrame, target: DataFrame, **rules) -> DataFrame:
    """The drawn documents with all their columns. Rows that share a doc_id come together if one is drawn."""
    drawn = resample(docs, target, **rules).filter("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id")), "left_semi")
