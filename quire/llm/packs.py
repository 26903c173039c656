"""Texts as packs of numbered words, and counts of anything over all packs.

A pack holds the words of some thousand documents: each distinct word as a 64-bit
hash, and the texts as positions in that list. Words are runs of anything but ASCII
white space with A-Z in lower case.

``totals`` answers how often each key of each pack occurs in all packs together.
Every pack sends its distinct keys once, sorted and cut into ranges; a range is
summed in one task and the sums go back in the order in which the keys came. A
frequent key costs one entry per pack, so there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import text_parts

#: Characters of text in a pack, unless one text alone has more.
PACK_CHARS = 10_000_000
#: Characters of text that are split into words at a time, unless one text alone has more.
SEGMENT_CHARS = 1 << 20
#: Keys that one task sums.
KEYS_PER_RANGE = 1_000_000
PACK_TYPE = pa.schema([("doc_ids", pa.list_(pa.int64())), ("row_keys", pa.list_(pa.int64())), ("lengths", pa.binary()),
                       ("words", pa.binary()), ("codes", pa.binary()), ("n_words", pa.int64()), ("group", pa.int32())])


@dataclass
class Pack:
    doc_ids: list           # one per document; None for null
    row_keys: list          # what else tells documents apart; None if nothing was given
    lengths: np.ndarray     # words of each document
    words: np.ndarray       # uint64 hashes of the distinct words
    codes: np.ndarray       # positions in ``words``, document after document

    @property
    def owners(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, bytes of equal weight together so that they compress well."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _hashed_words(texts: list[str | None]) -> tuple[list[int], np.ndarray]:
    """How many words each text has, and the 64-bit hashes of all of them, text after text."""
    split = [x.encode().lower().split() if x else [] for x in texts]
    flat = np.empty(sum(map(len, split)), object)
    flat[:] = [w for x in split for w in x]
    codes, words = pd.factorize(flat)
    return [len(x) for x in split], np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))[codes]


def _pack(rows: pa.RecordBatch) -> dict:
    # Words are Python objects, several times as large as their text, so only those of one segment exist at a time.
    segments = [_hashed_words(texts) for _, texts in text_parts(rows, SEGMENT_CHARS)]
    codes, words = pd.factorize(np.concatenate([hashes for _, hashes in segments]))
    order = np.argsort(-np.bincount(codes, minlength=len(words)), kind="stable")  # frequent words get small numbers
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    return {"doc_ids": rows.column("doc_id").to_pylist(), "row_keys": rows.column("row_key").to_pylist(),
            "lengths": _packed(np.array([n for lengths, _ in segments for n in lengths])), "words": words[order].tobytes(),
            "codes": _packed(place[codes]), "n_words": len(codes)}


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    start = size = 0
    for i, n in enumerate(sizes.tolist()):
        if size and size + n > PACK_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += n
    yield slice(start, len(sizes))


def build_packs(docs: DataFrame, path: str, apart: Callable[[int | None], int] = lambda _: 0,
                row_key: Column | None = None) -> DataFrame:
    """Write the documents as packs and read them back.

    ``apart`` gives each doc_id a group; a pack holds documents of one ``group``. ``row_key`` is a
    whole number, never null, that stays with each document where doc_ids may repeat.
    """

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            groups = np.array([apart(x) for x in batch.column("doc_id").to_pylist()])
            for group in np.unique(groups):
                rows = np.flatnonzero(groups == group)
                for part in _parts(sizes[rows]):
                    yield pa.RecordBatch.from_pylist([_pack(batch.take(pa.array(rows[part]))) | {"group": int(group)}], PACK_TYPE)

    schema = "doc_ids array<long>, row_keys array<long>, lengths binary, words binary, codes binary, n_words long, group int"
    key = F.lit(None) if row_key is None else row_key
    rows = docs.select(F.col("doc_id").cast("long"), "text", key.cast("long").alias("row_key"))
    rows.mapInArrow(packs, schema).withColumn("pack", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(schema + ", pack long").parquet(path)


def unpack(row) -> Pack:
    """The pack in one row of a pack table."""
    return Pack([None if pd.isna(x) else int(x) for x in row.doc_ids],
                [None if pd.isna(x) else int(x) for x in row.row_keys], _unpacked(row.lengths),
                np.frombuffer(row.words, np.uint64), _unpacked(row.codes))


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and how often each occurs."""
    distinct, counts = np.unique(keys, return_counts=True)
    return distinct, counts.astype(np.uint32)


def totals(packs: DataFrame, keys: Callable[[Pack, int], tuple[np.ndarray, np.ndarray]],
           n_keys: int, key_type: type = np.uint64, gaps: bool = False) -> DataFrame:
    """Per pack and range of keys, the sums over all packs: ``pack``, ``range``, ``sums``, ``n_odd``.

    ``keys`` returns the ascending distinct 64-bit keys of a pack (and group) and their counts. ``sums``
    line up with these keys; their first byte is the number of bytes of each. ``n_odd`` is the number of odd keys in the range with a sum above 0.
    ``n_keys`` is about how many keys there are; with a ``key_type`` of 32 bits, keys that agree in
    their first 40 bits or more are summed together. ``gaps`` sends the distances between such keys, which take
    less room on disk and more time.
    """
    bits = max(8, int(np.ceil(np.log2(max(n_keys, 1) / KEYS_PER_RANGE))))
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def sent_keys(found: np.ndarray) -> bytes:
        return _packed(np.diff(found, prepend=found.dtype.type(0))) if gaps else found.tobytes()

    def read_keys(data: bytes) -> np.ndarray:
        return np.cumsum(_unpacked(data)).astype(key_type) if gaps else np.frombuffer(data, key_type)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found, counts = keys(unpack(row), row.group)
                ends = np.append(np.searchsorted(found, starts), len(found))
                if key_type is np.uint32:
                    found = (found << np.uint64(bits)) >> np.uint64(32)
                found, counts = found.astype(key_type), counts.astype(np.uint32)
                full = np.flatnonzero(np.diff(ends))
                yield pd.DataFrame({"pack": row.pack, "range": full,
                                    "keys": [sent_keys(found[ends[i]:ends[i + 1]]) for i in full],
                                    "counts": [counts[ends[i]:ends[i + 1]].tobytes() for i in full]})

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        keys = [read_keys(x) for x in group["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in group["counts"]])
        sums = np.bincount(place, counts, len(distinct))
        back = np.split(sums.astype(np.min_scalar_type(int(sums.max())))[place],
                        np.cumsum([len(x) for x in keys])[:-1])
        return pd.DataFrame({"pack": group["pack"], "range": group["range"], "sums": [bytes([x.itemsize]) + x.tobytes() for x in back],
                             "n_odd": int(((distinct % 2 == 1) & (sums > 0)).sum())})

    requests = packs.mapInPandas(sent, "pack long, range long, keys binary, counts binary")
    return requests.groupBy("range").applyInPandas(summed, "pack long, range long, sums binary, n_odd long")


def joined_sums(answers: pd.DataFrame) -> np.ndarray:
    """The sums of one pack in the order of its keys."""
    rows = answers.sort_values("range")["sums"]
    return np.concatenate([np.frombuffer(x, f"u{x[0]}", offset=1) for x in rows]) if len(rows) else np.zeros(0, np.uint32)
