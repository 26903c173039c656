"""Nearest neighbours by cosine, from one bit per dimension.

Every vector is scaled to length one, turned by a fixed random rotation and kept
as the signs of its components, with the inner product between it and its signs
as correction. The signs estimate the cosine with any query, and the correction
bounds the error of that estimate. Only vectors that can still be among the
nearest within these bounds are compared in full, in double precision.

Queries and vectors meet in blocks of bounded size; every vector is looked at.

Defined results for odd rows: vectors that are null, zero or hold a null or
non-finite component, and rows without an id, take no part. Of rows that repeat an
id the largest vector counts. Vectors meet only those of their own length. Equal
scores rank by id. Further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
#: Standard deviations of the estimate's error that the bounds allow for.
CERTAINTY = 4.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for every caller."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed signs of each rotated vector, and its inner product with them."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    turned = scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimates(queries: np.ndarray, codes: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (query x vector) and how far each vector's may be off."""
    size = queries.shape[1]
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    turned = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ rotation(size)).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    off = CERTAINTY * np.sqrt(np.maximum(1 - fit**2, 0) / max(size - 1, 1)) / fit + 1e-5
    return turned @ signs.T / (np.sqrt(size) * fit).astype(np.float32), off.astype(np.float32)


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; each depends on its own two vectors only."""
    norms = np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(axis=1) / norms


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of one block for each query, with exact scores."""
    found = []
    if len(queries) and len(vectors):
        ids, data = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"]).astype(float)
        codes = np.stack([np.frombuffer(x, np.uint8) for x in vectors["code"]])
        fit = vectors["fit"].to_numpy()
        asked = np.stack(queries["embedding"]).astype(float)
        for start in range(0, len(asked), 256):
            guess, off = estimates(asked[start:start + 256], codes, fit)
            for query_id, query, row in zip(queries["vec_id"][start:start + 256], asked[start:], guess):
                row[ids == query_id] = -np.inf
                likely = np.argpartition(row, -k)[-k:] if len(row) > k else []
                # The k-th nearest is no further than any k others are, here those with the best estimates.
                least = cosines(query, data[likely]).min() if len(likely) else -np.inf
                near = np.flatnonzero((ids != query_id) & (row + off >= least))
                scores = cosines(query, data[near])
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def build_index(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding``, its length ``size``, ``code`` and ``fit`` of every usable vector."""

    def encoded(batches):
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].str.len()):
                codes, fit = encode(np.stack(same["embedding"]).astype(float))
                yield same.assign(size=size, code=[x.tobytes() for x in codes], fit=fit)

    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    kept = vectors.filter(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(
        F.max("embedding").alias("embedding"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    return kept.mapInPandas(encoded, f"vec_id long, embedding {kind}, size int, code binary, fit double")


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``queries`` are rows of an index; a query does not find its own id.
    """
    n_blocks = index.count() // VECTORS_PER_BLOCK + 1
    n_query_blocks = queries.count() // QUERIES_PER_BLOCK + 1

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    pair = ["size", "block", "query_block"]
    left = queries.withColumn("query_block", own(n_query_blocks)).withColumn("block", every(n_blocks))
    right = index.withColumn("block", own(n_blocks)).withColumn("query_block", every(n_query_blocks))
    near = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(
        lambda a, b: _nearest(a, b, k), "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
