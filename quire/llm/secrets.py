"""Secrets in texts, found through a trigram index.

For each rule the literal strings that every match must hold are read off its
pattern and turned into a Boolean query over trigrams: a text can match only if
it holds all trigrams of at least one alternative. While a batch of texts is
scanned, the postings (trigram -> texts) of the trigrams that the rules ask for
are built, the query picks the candidates by intersecting them, and only the
candidates are searched with the pattern. Rules whose pattern promises no
trigram, such as long hexadecimal strings, are searched for in every text.

Trigrams are folded to lower case, so a query may let through too many texts but
never too few. Positions are code points; an end is exclusive. A null or empty
text has no spans, repeated rows give repeated results, and further columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.batches import segments

#: Characters of text that are indexed at a time.
SEGMENT_CHARS = 4 << 20


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    min_length: int = 0     # of the group that holds the secret; shorter matches are dropped
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _literals(tree) -> list[set[str]]:
    """Runs of literal text that each match holds in full: per run, its alternatives."""
    runs: list[set[str]] = [{""}]
    for kind, value in tree:
        if kind is regex_tree.LITERAL:
            runs[-1] = {x + chr(value) for x in runs[-1]}
        elif kind is regex_tree.SUBPATTERN:
            inner = _literals(value[-1])
            runs[-1] = {x + y for x in runs[-1] for y in inner[0]}
            runs += inner[1:]
        elif kind is regex_tree.BRANCH and all(len(x := _literals(b)) == 1 for b in value[1]):
            runs[-1] = {x + y for x in runs[-1] for b in value[1] for y in _literals(b)[0]}
        elif kind is regex_tree.MAX_REPEAT and value[:2] == (0, 1) and len(x := _literals(value[2])) == 1:
            runs[-1] |= {a + b for a in runs[-1] for b in x[0]}
        else:
            runs.append({""})
    return runs


def trigram_query(pattern: str) -> list[list[set[bytes]]]:
    """What a matching text holds: of every entry, all trigrams of at least one alternative.

    An empty query means that the pattern promises no trigram.
    """
    query = []
    for run in _literals(regex_tree.parse(pattern)):
        folded = [x.encode().lower() for x in run]
        if all(len(x) >= 3 for x in folded):
            query.append([{x[i:i + 3] for i in range(len(x) - 2)} for x in folded])
    return query


def _number(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def postings(texts: list[bytes], trigrams: set[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram the positions of the texts that hold it, ascending."""
    joined = np.frombuffer(b"\x00\x00".join(texts).lower() + b"\x00\x00", np.uint8).astype(np.int32)
    codes = (joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]
    asked = np.zeros(1 << 24, bool)
    asked[[_number(t) for t in trigrams]] = True
    at = np.flatnonzero(asked[codes])
    owner = np.searchsorted(np.cumsum([len(x) + 2 for x in texts]), at, "right")
    return {t: np.unique(owner[codes[at] == _number(t)]) for t in trigrams}


def candidates(query: list[list[set[bytes]]], index: dict[bytes, np.ndarray], n: int) -> np.ndarray:
    """The texts that satisfy a trigram query; all ``n`` for an empty one."""
    left = np.arange(n)
    for alternatives in query:
        hits = []
        for trigrams in alternatives:
            found = left
            for t in trigrams:
                found = np.intersect1d(found, index[t], assume_unique=True)
            hits.append(found)
        left = np.unique(np.concatenate(hits))
    return left


def scan(texts: list[str], rules=RULES) -> list[list[tuple[int, int, int]]]:
    """Per text its spans, sorted: start, the rule's position in ``rules``, end."""
    found: list[list] = [[] for _ in texts]
    queries = [trigram_query(rule.pattern) for rule in rules]
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    asked = {t for query in queries for alternatives in query for trigrams in alternatives for t in trigrams}
    for part in segments(texts, SEGMENT_CHARS):
        segment = texts[part]
        index = postings([x.encode() for x in segment], asked)
        for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
            for i in candidates(query, index, len(segment)):
                found[part.start + i] += [
                    (m.start(), order, m.end()) for m in pattern.finditer(segment[i])
                    if m.end(rule.group) - m.start(rule.group) >= rule.min_length]
    return [sorted(x) for x in found]


def find(docs: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document."""

    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scan([x or "" for x in batch.column("text").to_pylist()], rules)
            listed = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(listed, pa.list_(span))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        spans, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def digest(docs: DataFrame, checked: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Per document: how often each checked kind occurs, a hash of their spans, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return find(docs).select(
        "doc_id", *map(number, checked),
        F.sha2(joined(F.filter("spans", lambda x: x.kind.isin(*checked))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
