"""Near duplicates by MinHash: texts whose sets of four-word shingles have a Jaccard similarity of 0.8 or more.

1. Universal hash functions map every shingle of a text; the minimum under each makes up its signature.
2. Bands of a few minima are hashed into keys. Two texts of the least similarity share one of the keys but
   for one pair in ten million.
3. One bit of each minimum verifies a meeting: signatures that differ in too many bits are let go. So are
   texts whose odd sketches prove that too many shingles differ. Whoever passes is confirmed on the full sets.
4. Texts with equal sets count as one. First everyone meets only the most central text under each key, which connects large
   families of copies. Then texts that share a key and are still unconnected meet each other.
5. Large-star and small-star turn links into components.

Signatures are all that is kept of most texts. The full sets are made again for those that have links to confirm.

Defined results for odd rows: a text with fewer than four words has its whole sequence as one shingle; a null, empty
or blank one has none and is linked with nothing. Very long texts count whole. Rows that repeat a doc_id are texts of their own that
report the same id; null ids rank last. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import text_parts
from quire.llm.packs import mix
from quire.llm.stars import components
from quire.sources.storage import run_folder, write_parquet

WORDS = 4
#: Least similarity, in hundredths.
PERCENT = 80
BANDS, ROWS = 40, 5
#: Characters of text whose shingles are hashed together.
SEGMENT_CHARS = 1 << 20
#: Stands for a null doc_id where ids are ranked: after all others.
LAST_ID = (1 << 63) - 1

_RANDOM = np.random.default_rng(17)
MULTIPLIERS = _RANDOM.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
ADDENDS = _RANDOM.integers(0, 2**64, BANDS * ROWS, np.uint64)


def most_differing_bits(n_bits: int = BANDS * ROWS, missed: float = 1e-9) -> int:
    """How many signature bits two texts of the least similarity differ in, but for a share of ``missed``.

    Equal minima agree; of the others, every second bit differs.
    """
    chance, tail = (1 - PERCENT / 100) / 2, 0.0
    for differing in range(n_bits, 0, -1):
        tail += comb(n_bits, differing) * chance**differing * (1 - chance)**(n_bits - differing)
        if tail > missed:
            return differing
    return 0


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each text has, and their 64-bit hashes, ascending, text after text."""
    split = [x.encode().lower().split() if x else [] for x in texts]
    lengths = np.array([len(x) for x in split], np.int64)
    flat = np.empty(lengths.sum(), object)
    flat[:] = [word for words in split for word in words]
    codes, distinct = pd.factorize(flat)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) for word in distinct), np.uint64, len(distinct))[codes]
    owners = np.repeat(np.arange(len(texts)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(hashes))
    first = at == ends - lengths[owners]
    starts = at[(at + WORDS <= ends) | first]
    joined = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        inside = starts + i < ends[starts]
        joined[inside] = mix(joined[inside] + np.uint64(i + 1)) + hashes[starts[inside] + i]
    joined, owners = mix(joined), owners[starts]
    order = np.lexsort((joined, owners))
    joined, owners = joined[order], owners[order]
    new = np.ones(len(joined), bool)
    new[1:] = (joined[1:] != joined[:-1]) | (owners[1:] != owners[:-1])
    return np.bincount(owners[new], minlength=len(texts)), joined[new]


def signatures(sizes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The minimum of each text's shingles (row) under each hash function (column); every text needs a shingle."""
    starts = np.cumsum(sizes) - sizes
    minima = np.empty((len(sizes), len(MULTIPLIERS)), np.uint64)
    for i, (factor, addend) in enumerate(zip(MULTIPLIERS, ADDENDS)):
        minima[:, i] = np.minimum.reduceat(found * factor + addend, starts)
    return minima


def odd_sketches(sizes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """1024 bits for each text, set where an odd number of its shingles falls on them.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    sketches = np.zeros((len(sizes), 16), np.uint64)
    np.bitwise_xor.at(sketches, (np.repeat(np.arange(len(sizes)), sizes), (found >> np.uint64(6)).astype(np.int64) & 15),
                      np.uint64(1) << (found & np.uint64(63)))
    return sketches


def _lists(values: np.ndarray) -> pa.ListArray:
    """A matrix as one list per row."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def sign(docs: DataFrame) -> DataFrame:
    """Each row of ``doc_id``, ``body`` and ``text`` with its number of shingles ``n``, the hash ``content`` of their
    set, the ``keys`` and ``bits`` of its signature and its odd ``sketch``. The last four are null without shingles."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, SEGMENT_CHARS):
                sizes, found = shingles(texts)
                full = sizes > 0
                ends = np.cumsum(sizes)
                contents = [xxhash.xxh3_128_digest(found[end - n:end].tobytes()) if n else None for n, end in zip(sizes, ends)]
                minima = signatures(sizes[full], found) if full.any() else np.zeros((0, BANDS * ROWS), np.uint64)
                keys = np.zeros((len(minima), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    keys = mix(keys + minima[:, i::ROWS])
                one_bit = ((mix(minima) >> np.uint64(40)) & np.uint64(1)).astype(np.uint8)
                bits = np.packbits(np.pad(one_bit, ((0, 0), (0, -one_bit.shape[1] % 64))), axis=1)
                place = pa.array(np.cumsum(full) - 1, mask=~full)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("body"), pa.array(sizes), pa.array(contents, pa.binary()),
                     _lists(keys).take(place), _lists(bits.view(np.int64)).take(place),
                     _lists(odd_sketches(sizes[full], found)).take(place)],
                    ["doc_id", "body", "n", "content", "keys", "bits", "sketch"])

    return docs.select("doc_id", "body", "text").mapInArrow(
        signed, "doc_id long, body long, n long, content binary, keys array<long>, bits array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of each row of ``node`` and ``text``."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_parts(batch, SEGMENT_CHARS):
                sizes, found = shingles(texts)
                offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(found.view(np.int64)))], ["node", "shingles"])

    return docs.select("node", "text").mapInArrow(made, "node struct<doc_id: long, body: long>, shingles array<long>")


def _differing(x: str, y: str, n_words: int) -> Column:
    """How many bits differ between two lists of 64-bit words."""
    return sum((F.bit_count(F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))) for i in range(n_words)), F.lit(0))


def _may_be_similar(x: str, y: str) -> Column:
    """Whether sizes, signature bits and sketches of two texts allow the least similarity."""
    smaller, larger = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    return ((100 * smaller >= PERCENT * larger)
            & (_differing(f"{x}.bits", f"{y}.bits", -(-BANDS * ROWS // 64)) <= most_differing_bits())
            & ((100 + PERCENT) * _differing(f"{x}.sketch", f"{y}.sketch", 16) <= (100 - PERCENT) * (smaller + larger)))


def confirmed(pairs: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """Of pairs of nodes (``a``, ``b``) those whose full sets are similar. ``rows`` hold all texts."""
    pairs = write_parquet(pairs, f"{folder}/pairs")
    nodes = write_parquet(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), f"{folder}/nodes")
    texts = rows.join(nodes, (F.col("doc_id") == F.col("node.doc_id")) & (F.col("body") == F.col("node.body")))
    sets = write_parquet(shingle_sets(texts).dropDuplicates(["node"]), f"{folder}/sets")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return write_parquet(pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").filter(
        100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"), f"{folder}/links")


def link(texts: DataFrame, rows: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` of every text that is linked with a different one.

    ``texts`` have one row per set of shingles: a number ``id``, ``node``, ``n``, ``keys``, ``bits`` and ``sketch``.
    """
    # The merge hint keeps both sides shuffled at every size: a hot key is then split, and none of this is broadcast.
    postings = texts.select("id", F.explode("keys").alias("key"))
    sizes = write_parquet(postings.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1"), f"{folder}/sizes")
    # A text has at most one entry per band. The original of a family of copies shares more keys with
    # them than they do among each other, so it comes first under its keys.
    together = write_parquet(postings.join(sizes.hint("merge"), "key").groupBy("id").agg(
        F.collect_list("key").alias("keys"), F.sum("size").alias("shared")), f"{folder}/together")
    met = write_parquet(together.join(texts.select("id", "node", "n", "bits", "sketch"), "id").select(
        "node", "n", "bits", "sketch", "shared", F.explode("keys").alias("key")), f"{folder}/met")
    firsts = write_parquet(met.groupBy("key").agg(
        F.min_by(F.struct("node", "n", "bits", "sketch"), F.struct(-F.col("shared"), "node")).alias("first")), f"{folder}/firsts")
    meetings = write_parquet(met.join(firsts, "key").select("key", "node", "n", "bits", "sketch", "first"), f"{folder}/meetings")

    spokes = meetings.filter("node != first.node").select(F.struct("node", "n", "bits", "sketch").alias("x"), F.col("first").alias("y")).filter(
        _may_be_similar("x", "y"))
    links = confirmed(spokes.select(F.col("y.node").alias("a"), F.col("x.node").alias("b")).distinct(), rows, f"{folder}/first")
    found = write_parquet(components(links, f"{folder}/first/components"), f"{folder}/found")

    placed = write_parquet(meetings.join(found.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        "key", "node", F.col("first.node").alias("first"), "n", "bits", "sketch",
        F.coalesce("component", "node").alias("component")), f"{folder}/placed")
    main = write_parquet(placed.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("other")).filter(
        "main != other").select("key", "main"), f"{folder}/main")
    left = write_parquet(placed.join(main, "key"), f"{folder}/left")
    # Whoever is outside a key's main component meets all others there; everyone has met the first.
    rest = left.filter("component != main AND node != first").alias("x").join(
        left.filter("node != first").alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component")) & _may_be_similar("x", "y"))
    more = confirmed(rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(),
                     rows, f"{folder}/second")
    if more.isEmpty():
        return found
    return write_parquet(components(found.toDF("a", "b").union(more), f"{folder}/second/components"), f"{folder}/all")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links reach) and ``kept``."""
    folder = run_folder(docs.sparkSession, "minhash")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.xxhash64("text").alias("body"), "text")
    signed = write_parquet(sign(rows), f"{folder}/signed")
    node = F.struct("doc_id", "body")
    texts = write_parquet(signed.filter("n > 0").groupBy("content").agg(
        F.min(node).alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("bits").alias("bits"),
        F.first("sketch").alias("sketch")).withColumn("id", F.monotonically_increasing_id()),
        f"{folder}/texts")
    found = link(texts, rows, folder).withColumnRenamed("node", "linked")
    placed = write_parquet(texts.join(found, F.col("node") == F.col("linked"), "left").select(
        F.col("content").alias("of"), F.coalesce("component", "node").getField("doc_id").alias("component_id")), f"{folder}/components")
    named = signed.join(placed, F.col("content") == F.col("of"), "left")
    return named.select(
        F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component_id", "doc_id"), F.lit(LAST_ID)).alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))
