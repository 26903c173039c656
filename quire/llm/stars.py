"""Connected components by alternating large-star and small-star.

A large-star hangs all larger neighbours of a node under the smallest of its
neighbourhood; a small-star does so with the smaller ones. Every round writes its
edges, so a lost executor costs one round; few edges go into few files, as most rounds of a small graph would
otherwise only open and close them. The smallest neighbours are written before edges meet
them, which lets Spark split a node that a large share of all edges touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.storage import write_parquet

EDGES_PER_FILE = 200_000


def _hung(edges: DataFrame, folder: str, n_files: int) -> DataFrame:
    """Each edge (``a``, ``b``) with ``low``, the smallest of ``a`` and its neighbours."""
    low = write_parquet(edges.groupBy(F.col("a").alias("centre")).agg(F.min(F.least("a", "b")).alias("low")).coalesce(n_files), folder)
    return edges.join(low, F.col("a") == F.col("centre")).select("a", "b", "low")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, of every node in a link (``a``, ``b``).

    Nodes may be of any type that can be ordered, and none may be null. Links from a node to itself do not count.
    """
    edges = write_parquet(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                          f"{folder}/links")
    state, step = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select("b", "b").distinct()
            return edges.union(roots).toDF("node", "component")
        n_files = 1 + now[0] // EDGES_PER_FILE
        both = edges.union(edges.select("b", "a"))
        large = _hung(both, f"{folder}/{step}-large-low", n_files).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = write_parquet(large.distinct().coalesce(n_files), f"{folder}/{step}-large")
        small = _hung(large, f"{folder}/{step}-small-low", n_files)
        edges = write_parquet(small.select("a", F.col("low").alias("b")).union(
            small.filter("b != low").select("b", "low")).distinct().coalesce(n_files), f"{folder}/{step}-small")
        state, step = now, step + 1
