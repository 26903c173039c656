"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact and never forms all pairs of a group of copies.

1. Shingles are ordered from the rarest to the most frequent in the corpus. Two similar
   sets must share one of the first fifth of their shingles (their prefixes), and a shingle
   that only one text has cannot be shared, so most texts have nothing to look for.
2. Texts with the same prefix and size become one group, and groups meet where their
   prefixes share a shingle. Sizes and the number of unshared shingles rule pairs out.
3. In each such meeting everyone is first compared with one central member. Large
   families of copies become connected that way in a number of steps that grows with their size.
4. Only texts that share a prefix shingle and are still unconnected are compared with each other,
   unless a bitmap of their shingles shows that too many differ.

Defined results for odd rows: a text with fewer than five words has its whole sequence as
one shingle; a null or empty text has none and is linked with nothing. Equal texts are linked.
Rows that repeat a doc_id are texts of their own that report the same id; the
smallest id of a component never is null unless all its ids are. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.packs import Pack, build_packs, count_keys, joined_sums, mix, totals, unpack
from quire.sources.storage import run_folder, write_parquet

WORDS = 5
#: Least similarity, in hundredths.
PERCENT = 80
#: Words whose shingles are made together, unless one text alone has more.
BLOCK_WORDS = 1 << 17
#: Stands for a null doc_id where ids are ranked: after all others.
LAST_ID = (1 << 63) - 1
DESCRIBED = ["doc_id", "row_key", "n", "text", "alone", "group", "prefix", "parity", "content"]


def shingles(hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each text has, and their 64-bit hashes, ascending, text after text."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(hashes))
    starts = at[(at + WORDS <= ends) | ((at == ends - lengths[owners]) & (at + WORDS > ends))]
    joined = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        inside = starts + i < ends[starts]
        joined[inside] = mix(joined[inside] + np.uint64(i + 1)) + hashes[starts[inside] + i]
    joined, owners = mix(joined), owners[starts]
    order = np.lexsort((joined, owners))
    joined, owners = joined[order], owners[order]
    first = np.r_[True, (joined[1:] != joined[:-1]) | (owners[1:] != owners[:-1])][:len(joined)]
    return np.bincount(owners[first], minlength=len(lengths)), joined[first]


def shingled(pack: Pack) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts of a pack in blocks, each with its ``shingles``: only one block's words take room at a time."""
    ends = np.cumsum(pack.lengths)
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_WORDS)) + 1).tolist(), len(ends)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        codes = pack.codes[ends[first] - pack.lengths[first]:ends[last - 1]]
        yield slice(first, last), *shingles(pack.words[codes], pack.lengths[first:last])


def _shingle_counts(pack: Pack, _: int) -> tuple[np.ndarray, np.ndarray]:
    return count_keys(np.concatenate([found for _, _, found in shingled(pack)]))


def parity(found: np.ndarray) -> np.ndarray:
    """1024 bits, each telling whether an odd number of shingles falls on it: two sets differ in at least
    as many shingles as these bits differ."""
    bits = np.bincount((found % np.uint64(1024)).astype(np.int64), minlength=1024) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _describe(rows: pd.DataFrame, answers: pd.DataFrame) -> Iterator[dict]:
    """Each text of a pack with its size and, if its prefix is shared, what the join needs."""
    pack = unpack(next(rows.itertuples()))
    blocks, sums = list(shingled(pack)), joined_sums(answers)
    distinct, _ = count_keys(np.concatenate([found for _, _, found in blocks]))
    for block, sizes, found in blocks:
        texts = sums[np.searchsorted(distinct, found)]     # that hold the shingle
        order = np.lexsort((found, texts, np.repeat(np.arange(len(sizes)), sizes)))
        for doc_id, row_key, start, n in zip(pack.doc_ids[block], pack.row_keys[block], np.cumsum(sizes) - sizes, sizes):
            row = dict.fromkeys(DESCRIBED) | {"doc_id": doc_id, "row_key": row_key, "n": n}
            mine = order[start:start + n]
            prefix = mine[:n - (PERCENT * n + 99) // 100 + 1] if n else mine
            shared = found[prefix[texts[prefix] > 1]]
            if len(shared):
                content = found[start:start + n].tobytes()
                alone = int((texts[mine] == 1).sum())
                group = xxhash.xxh3_64_intdigest(found[prefix].tobytes() + bytes(f"{n} {alone}", "ascii"))
                row |= {"text": xxhash.xxh3_128_digest(content), "alone": alone, "group": group - 2**63,
                        "prefix": shared.view(np.int64), "parity": parity(found[start:start + n]), "content": content}
            yield row


def describe(docs: DataFrame, folder: str, row_key: Column | None = None) -> DataFrame:
    """Each document with its number of shingles; if it may have a partner, also its shingles and prefix."""
    packs = build_packs(docs, f"{folder}/packs", row_key=row_key)
    n_shingles = packs.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    answers = totals(packs, _shingle_counts, n_shingles, np.uint32)

    def described(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        table = pd.DataFrame(list(_describe(rows, found)), columns=DESCRIBED, dtype=object)
        return table.astype({"doc_id": "Int64", "row_key": "Int64", "n": "int64", "alone": "Int64", "group": "Int64"})

    texts = packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInPandas(described, (
        "doc_id long, row_key long, n long, text binary, alone long, group long, prefix array<long>, parity array<long>, content binary"))
    return write_parquet(texts, f"{folder}/texts")


def _possible(a: str, b: str) -> Column:
    """Whether two groups can be similar: at most the shingles that neither has alone are shared."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone"))
    return 100 * most >= PERCENT * (F.col(f"{a}.n") + F.col(f"{b}.n") - most)


def _alike(a: str, b: str) -> Column:
    """Whether the parities of two texts allow them to be similar."""
    differ = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda n, x: n + x)
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def verified(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Of pairs of texts (``a``, ``b``) those that are similar."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["of_a"], batch["of_b"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    return pairs.join(contents.toDF("a", "of_a"), "a").join(contents.toDF("b", "of_b"), "b").mapInPandas(
        similar, "a binary, b binary")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link (``a``, ``b``).

    Every round hangs the larger neighbours of a node, then the smaller ones, under
    the smallest, until nothing changes.
    """

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    state, edges, step = None, links.filter("a != b"), 0
    while True:
        edges = write_parquet(edges, f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a"))
        hung = lowest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        under = lowest(hung)
        edges = under.select("a", F.col("low").alias("b")).union(
            under.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()
        state, step = now, step + 1


def link(texts: DataFrame, folder: str) -> DataFrame:
    """``node`` (a text) and ``component`` of every text that is similar to a different one."""
    members = write_parquet(texts.filter("text IS NOT NULL").select("text", "group", "n", "alone", "parity").dropDuplicates(["text"]),
                            f"{folder}/members")
    contents = write_parquet(
        texts.filter("text IS NOT NULL").select("text", "content").dropDuplicates(["text"]), f"{folder}/contents")
    postings = write_parquet(
        texts.select(F.explode("prefix").alias("shingle"), "group", "n", "alone").distinct(), f"{folder}/postings")

    # Everyone with the central member of each meeting, and the members of a group with one of them.
    central = postings.groupBy("shingle").agg(
        F.min(F.struct("alone", "group", "n")).alias("c"), F.count("*").alias("size")).filter("size > 1")
    meetings = postings.alias("p").join(central.select("shingle", "c.*").alias("c"), "shingle").filter(
        (F.col("p.group") != F.col("c.group")) & _possible("p", "c")).select(
        F.col("c.group").alias("central"), F.col("p.group").alias("group")).distinct()
    heads = members.groupBy("group").agg(F.min("text").alias("a"))
    within = members.join(heads, "group").select("a", F.col("text").alias("b"))
    across = meetings.join(heads.withColumnRenamed("group", "central"), "central").join(members, "group").select(
        "a", F.col("text").alias("b"))
    first = write_parquet(verified(within.union(across).filter("a != b").distinct(), contents), f"{folder}/first")

    # What shares a prefix shingle and is not connected yet.
    found = write_parquet(components(first, f"{folder}/first-components"), f"{folder}/found")
    placed = write_parquet(
        members.join(found, members["text"] == found["node"], "left").select(
            "text", "group", "parity", F.coalesce("component", "text").alias("component")), f"{folder}/placed")
    meeting = postings.join(placed, "group")
    main = meeting.groupBy("shingle").agg(
        F.min(F.struct("alone", "component")).alias("m"), F.min("component").alias("low"),
        F.max("component").alias("high")).filter("low != high").select("shingle", F.col("m.component").alias("main"))
    left = write_parquet(meeting.join(main, "shingle"), f"{folder}/open")
    rest = left.filter("component != main").alias("x").join(
        left.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
        & _possible("x", "y") & _alike("x", "y")).select(
        F.least("x.text", "y.text").alias("a"), F.greatest("x.text", "y.text").alias("b")).distinct()
    second = write_parquet(verified(rest, contents), f"{folder}/second")
    if second.isEmpty():
        return found
    return components(found.toDF("a", "b").union(second), f"{folder}/components")


def _placed(docs: DataFrame, folder: str, row_key: Column | None = None) -> DataFrame:
    """Each document with its ``n`` shingles and its ``component``, which is null if nothing can be similar."""
    texts = describe(docs, folder, row_key)
    # Written first, as are the minima below: Spark splits a hot key only where both sides are read as they are.
    found = write_parquet(link(texts, folder), f"{folder}/placed-texts")
    return texts.join(found, texts["text"] == found["node"], "left").select(
        "doc_id", "row_key", "n", F.coalesce("component", "text").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach."""
    folder = run_folder(docs.sparkSession, "near-duplicates")
    named = write_parquet(_placed(docs, folder), f"{folder}/named")
    linked = named.filter("component IS NOT NULL")
    smallest = write_parquet(linked.groupBy("component").agg(F.min("doc_id").alias("smallest")), f"{folder}/smallest")
    alone = named.filter("component IS NULL").select("doc_id", "n", F.lit(None).cast("long").alias("smallest"))
    return linked.join(smallest, "component").select("doc_id", "n", "smallest").union(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, but of each component only one row: that with the smallest doc_id.

    Null ids come last. Rows with the same id are told apart by their texts; of rows
    that agree in both, any one stays. Texts without words are linked with nothing and all stay.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       "text", F.xxhash64("text").alias("row_key"))
    linked = write_parquet(_placed(rows, folder, F.col("row_key")).filter("component IS NOT NULL").groupBy(
        "component", "doc_id", "row_key").agg(F.count("*").alias("times")), f"{folder}/linked")
    first = write_parquet(linked.groupBy("component").agg(F.min(F.struct("doc_id", "row_key")).alias("first")), f"{folder}/first-rows")
    # Everything but the rows that stay as they are: those to drop, and those to keep once of several times.
    judged = write_parquet(linked.join(first, "component").select(
        "doc_id", "row_key", "times", (F.struct("doc_id", "row_key") == F.col("first")).alias("stays")).filter(
        "NOT stays OR times > 1"), f"{folder}/judged")
    kept = rows.join(judged, ["doc_id", "row_key"], "left_anti").select("row.*")
    repeated = judged.filter("stays")
    if repeated.isEmpty():
        return kept
    once = rows.join(repeated, ["doc_id", "row_key"], "left_semi").groupBy("doc_id", "row_key").agg(F.first("row").alias("row"))
    return kept.union(once.select("row.*"))
