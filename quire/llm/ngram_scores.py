"""Log probabilities of texts under a model of up to three words learned from the corpus itself.

The probability of a word after others mixes maximum-likelihood estimates: of the three
words together, of the last two, of the word alone, and of any word alike. How much each
counts depends on how often the words before were seen; these weights are learned by expectation
maximisation on counts that leave out the texts they are tried on (deleted
interpolation): a tenth of the training texts is scored with its own counts taken away.
The weights up to pairs come first; those of three words then mix with the pair model.

Words are counted by 64-bit keys. Runs of two and three words use the leading 40 bits or more of theirs, so about
one in four thousand may share its count with another.

Words are runs of anything but ASCII white space with A-Z in lower case; every text
closes with an end, which also stands before its first word. A null or empty text is
just an end. Texts learn or are held out by their doc_id; without an id they are held
out. Repeated rows are scored alike and further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.packs import Pack, build_packs, count_keys, joined_sums, mix, totals, unpack
from quire.sources.storage import run_folder, write_parquet

#: Groups of texts: held out, used to learn the weights (and for counts), used for counts only.
HELD_OUT, TUNING, TRAINING = 0, 1, 2
END = np.uint64(0x9E3779B97F4A7C15)
#: Added to every count in the plain word model.
SMOOTHING = 0.1
ROUNDS = 60
#: Steps to a factor of two in which ratios of estimates are told apart while learning weights.
STEPS = 4
#: Tokens whose estimates are in memory together.
TOKENS_AT_ONCE = 1 << 18


def group_of(doc_id: int | None) -> int:
    """Where a text belongs: a tenth is held out, a tenth tunes the weights, the rest only counts."""
    return HELD_OUT if doc_id is None else min(zlib.crc32(str(doc_id).encode()) % 10, TRAINING)


class Facts(NamedTuple):
    """Every token's text, and the corpus counts of the token, the runs it closes and what stands before it."""

    owner: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    word_before: np.ndarray
    pair_before: np.ndarray


def _keys(pack: Pack) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token, ends included: its text, its key, and those of the pair and triple it closes. Words have odd keys."""
    n = len(pack.lengths)
    ends = np.cumsum(pack.lengths)
    starts = ends + np.arange(n) - pack.lengths
    tokens = np.insert(pack.words[pack.codes], ends, END)
    before = np.roll(tokens, 1)
    before[starts] = END
    pairs = mix(mix(before) + tokens * np.uint64(3))
    before = np.roll(pairs, 1)
    before[starts] = END
    return np.repeat(np.arange(n), pack.lengths + 1), mix(tokens) | np.uint64(1), pairs, mix(before + tokens * np.uint64(5))


def _word_counts(pack: Pack, group: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = count_keys(_keys(pack)[1])
    return keys, counts * np.uint32(group != HELD_OUT)


def _run_counts(pack: Pack, group: int) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = count_keys(np.concatenate(_keys(pack)[2:]))
    return keys, counts * np.uint32(group != HELD_OUT)


def _facts(pack: Pack, answers: pd.DataFrame, deleted: bool) -> Facts:
    """What the corpus counts say of every token.

    ``deleted`` takes the pack's own counts, which must be part of the corpus counts, away.
    """
    owners, words, pairs, triples = _keys(pack)

    def counted(keys: np.ndarray, of_words: bool) -> np.ndarray:
        _, place, own = np.unique(keys, return_inverse=True, return_counts=True)
        sums = joined_sums(answers[answers["of_words"] == of_words])
        return (sums - own.astype(np.uint32) if deleted else sums)[place]

    word = counted(words, True)
    pair, triple = np.split(counted(np.concatenate([pairs, triples]), False), 2)
    first = np.r_[True, owners[1:] != owners[:-1]]
    # The token before a text's first is the end of another text (of the last one for the pack's first).
    return Facts(owners, word, pair, triple, np.roll(word, 1), np.where(first, 0, np.roll(pair, 1)))


def _bucket(context: np.ndarray) -> np.ndarray:
    """The frequency class of a context: 0 if unseen, then one per doubling."""
    return np.frexp(context.astype(float))[1]


def _mixed(weights: np.ndarray, context: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    return (weights[_bucket(context)].T * estimates).sum(axis=0)


def _cells(context: np.ndarray, estimates: np.ndarray) -> pd.DataFrame:
    """Tokens counted by class and by the ratios of the estimates to the last one, in steps; -1 for an estimate of zero."""
    with np.errstate(divide="ignore"):
        steps = np.where(estimates[:-1] > 0, np.maximum(np.round((np.log2(estimates[:-1] / estimates[-1]) + 32) * STEPS), 0), -1)
    table = pd.DataFrame({"bucket": _bucket(context)} | {f"ratio{i}": x.astype(int) for i, x in enumerate(steps)})
    return table.value_counts().rename("n").reset_index()


def learn_weights(cells: pd.DataFrame) -> np.ndarray:
    """Mixture weights (frequency class x estimate) by expectation maximisation.

    ``cells`` counts held-out tokens by class and by the ratios of the estimates
    to the last one, in steps; -1 stands for an estimate of zero.
    """
    names = [c for c in cells if c.startswith("ratio")]
    n = len(names) + 1
    weights = np.full((65, n), 1 / n)
    ratios = np.stack([np.where(cells[c] < 0, 0, 2.0 ** (cells[c] / STEPS - 32)) for c in names]
                      + [np.ones(len(cells))], axis=1)
    for _ in range(ROUNDS):
        parts = weights[cells["bucket"]] * ratios
        parts *= (cells["n"].to_numpy() / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(cells["bucket"], parts[:, i], 65) for i in range(n)], axis=1)
        weights = (sums + 1 / n) / (sums.sum(axis=1, keepdims=True) + 1)
    weights[0, 1:] += weights[0, 0] / (n - 1)
    weights[0, 0] = 0
    return weights


def score(docs: DataFrame) -> DataFrame:
    """Per document: ``held_out``, its tokens, the known ones, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability under smoothed single-word counts, ``score`` under the mixture.
    """
    folder = run_folder(docs.sparkSession, "ngram-scores")
    # The group is told from the number of a pack, so that picking one from the counts takes no join.
    packs = build_packs(docs, f"{folder}/packs", group_of).withColumn("pack", F.col("pack") * 3 + F.col("group"))
    size = packs.agg(
        F.coalesce(F.sum(F.col("n_words") + F.size("doc_ids")), F.lit(0)).alias("all"),
        F.coalesce(F.sum(F.when(F.col("group") != HELD_OUT, F.col("n_words") + F.size("doc_ids"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.octet_length("words") / 8 + 1), F.lit(0)).alias("distinct"),
    ).first()
    words = write_parquet(totals(packs, _word_counts, size["distinct"]), f"{folder}/words")
    runs = write_parquet(totals(packs, _run_counts, 2 * size["all"], np.uint32, gaps=True), f"{folder}/runs")
    answers = words.withColumn("of_words", F.lit(True)).union(runs.withColumn("of_words", F.lit(False)))
    n_tokens = size["n"]
    n_words = words.groupBy("range").agg(F.max("n_odd").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def by_pack(table: DataFrame):
        return table.groupBy("pack")

    def up_to_pairs(facts: Facts) -> np.ndarray:
        return np.stack([facts.pair / np.maximum(facts.word_before, 1), facts.word / max(n_tokens, 1),
                         np.full(len(facts.word), 1 / (n_words + 1))])

    def tuned(context: str, estimates: Callable[[Facts], np.ndarray], n_ratios: int) -> np.ndarray:
        """The weights of some estimates, learned on texts whose own counts are taken away."""
        names = ["bucket", *(f"ratio{i}" for i in range(n_ratios))]

        def cells(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
            if not len(rows):
                return pd.DataFrame({x: [] for x in [*names, "n"]})
            facts = _facts(unpack(next(rows.itertuples())), found, deleted=True)
            return _cells(getattr(facts, context), estimates(facts))

        tuning = F.col("pack") % 3 == TUNING
        seen = by_pack(packs.filter(tuning)).cogroup(by_pack(answers.filter(tuning))).applyInPandas(
            cells, ", ".join(f"{x} int" for x in names) + ", n long")
        return learn_weights(seen.groupBy(*names).agg(F.sum("n").alias("n")).toPandas())

    pair_weights = tuned("word_before", up_to_pairs, 2)

    def up_to_triples(facts: Facts) -> np.ndarray:
        return np.stack([np.minimum(facts.triple / np.maximum(facts.pair_before, 1), 1),
                         _mixed(pair_weights, facts.word_before, up_to_pairs(facts))])

    weights = tuned("pair_before", up_to_triples, 1)

    def scores(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        pack = unpack(row)
        facts = _facts(pack, found, deleted=False)
        n = len(pack.lengths)
        mixed = np.empty(len(facts.word))
        for start in range(0, len(mixed), TOKENS_AT_ONCE):
            part = Facts(*(x[start:start + TOKENS_AT_ONCE] for x in facts))
            mixed[start:start + TOKENS_AT_ONCE] = _mixed(weights, part.pair_before, up_to_triples(part))
        plain = (facts.word + SMOOTHING) / (n_tokens + SMOOTHING * (n_words + 1))
        return pd.DataFrame({
            "doc_id": pd.array(pack.doc_ids, "Int64"), "held_out": row.group == HELD_OUT,
            "n_tokens": pack.lengths + 1, "n_known": np.bincount(facts.owner, facts.word > 0, n).astype(int),
            "train_tokens": n_tokens, "base_score": np.bincount(facts.owner, np.log10(plain), n),
            "score": np.bincount(facts.owner, np.log10(mixed), n)})

    return by_pack(packs).cogroup(by_pack(answers)).applyInPandas(scores, (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
