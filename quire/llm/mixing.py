"""How often to use each document so that the mix of domains matches target weights.

A naive Bayes classifier over telling words, fitted on a sample of the labelled documents, gives every
document a probability for each domain (``good``, ``poor`` and ``toxic``). Documents
then get rates of use, none below zero, whose expected words per domain come as close
as possible to the targets in the least-squares sense. Projected gradient steps find
them: a round sums the expected words over all documents, and each document's rate
follows from the few numbers of all rounds so far, so nothing is kept per document.

Defined results for odd rows: a null or empty text has no words and the shares of the
sample as probabilities. Repeated rows get equal rates. Labels that are null count as
good and not toxic. Without any usable label, or any word that tells domains apart,
nothing speaks for or against a document, and each is used once.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import let, words
from quire.sources.storage import run_folder, write_parquet

DOMAINS = ("good", "poor", "toxic")
TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}
#: Labelled documents that the classifier learns from; those whose ids have the smallest hashes.
SAMPLE_ROWS = 5_000
#: Words and word endings that the classifier knows: those whose frequency differs most between domains.
FEATURES = 500
#: The logarithm of how much more frequent a known word is at least in some domain than in the first: tenfold.
#: Words of the language itself, which come together by the dozen, would otherwise outweigh the telling ones.
LEAST_GAIN = 2.3
MAX_ROUNDS = 30
CLOSE_ENOUGH = 1e-4


def _features(text: Column) -> Column:
    """Each word and, as many kinds of poor text show there, its last three characters."""
    return let(words(F.lower(text)), lambda ws: F.concat(ws, F.transform(ws, lambda w: F.substring(w, -3, 3))))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, dict[str | None, float]]:
    """Per domain the log weight of a text without known words (under None), and what each known word adds."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").otherwise("good")
    sample = labels.filter("doc_id IS NOT NULL").select("doc_id", domain.alias("domain")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    counts = [F.count(F.when(F.col("domain") == d, 1)).alias(d) for d in DOMAINS]
    sizes = known.agg(*counts).first()
    seen = known.select("domain", F.explode(F.array_distinct(_features(F.col("text")))).alias("word"))
    share = {d: (F.col(d) + 0.5) / (sizes[d] + 1.0) for d in DOMAINS}
    gains = {d: F.log(share[d] / share[DOMAINS[0]]) for d in DOMAINS[1:]}
    absent = {d: F.log((1 - share[d]) / (1 - share[DOMAINS[0]])) for d in DOMAINS[1:]}
    differences = F.greatest(*[F.when(gains[d] >= LEAST_GAIN, share[d] - share[DOMAINS[0]]).otherwise(0)
                               for d in DOMAINS[1:]])
    best = seen.groupBy("word").agg(*counts).select("word", differences.alias("differs"), *[
        gains[d].alias(d) for d in gains], *[absent[d].alias(f"no_{d}") for d in gains]).filter("differs > 0").orderBy(F.desc("differs"), "word").limit(FEATURES)
    found = best.collect()
    total = sum(sizes) + len(DOMAINS)
    # A text starts from what it says that no known word occurs; each one that does occur takes that back.
    return {d: {None: log((sizes[d] + 1) / total) + sum(x[f"no_{d}"] for x in found if d in gains)}
            | {x["word"]: x[d] - x[f"no_{d}"] if d in gains else 0.0 for x in found} for d in DOMAINS}


def posteriors(docs: DataFrame, model: dict[str, dict[str | None, float]]) -> DataFrame:
    """``row`` (the document), ``n_words`` and the probability of each domain."""
    names = [w for w in model[DOMAINS[0]] if w is not None]
    known = F.array(*map(F.lit, names)).cast("array<string>")

    def evidence(hits: Column, domain: str) -> Column:
        gains = F.array(*[F.lit(float(model[domain][w])) for w in names]).cast("array<double>")
        return F.aggregate(hits, F.lit(model[domain][None]), lambda a, at: a + F.get(gains, at))

    def scored(found: Column) -> Column:
        hits = F.transform(F.array_intersect(found, known), lambda w: (F.array_position(known, w) - 1).cast("int"))
        return let(hits, lambda h: F.struct(
            (F.size(found) / 2).cast("long").alias("n_words"), *[evidence(h, d).alias(d) for d in DOMAINS]))

    rows = docs.select(F.struct("*").alias("row"), let(_features(F.col("text")), scored).alias("s"))
    top = F.greatest(*[F.col(f"s.{d}") for d in DOMAINS])
    weights = {d: F.exp(F.col(f"s.{d}") - top) for d in DOMAINS}
    return rows.select("row", F.col("s.n_words"), *[(w / sum(weights.values())).alias(d) for d, w in weights.items()])


def _rate(steps: list[dict[str, float]]) -> Column:
    """A document's rate after these steps from 1, each cut off at zero."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    table = F.array(*[F.struct(*[F.lit(float(s[d])).alias(d) for d in DOMAINS]) for s in steps])
    return F.aggregate(table, rate, lambda r, s: F.greatest(
        F.lit(0.0), r - sum((F.col(d) * s[d] for d in DOMAINS[1:]), F.col(DOMAINS[0]) * s[DOMAINS[0]])))


def fit_rates(members: DataFrame, targets: dict[str, float], n_words: float | None = None) -> tuple[Column, float]:
    """The rate of each row of ``members`` (``n_words`` and a probability per domain), and by how much the mix misses.

    The miss is the largest difference between a domain's expected words and its target, as a share of the mix.

    ``n_words`` is the size of the mix; by default all of the domain with the largest target has its place in it.
    A domain with fewer words than its place asks for is used more than once, unless no document
    more likely belongs to it than not: then it is asked for the words it has.
    """

    def expected(steps: list[dict[str, float]]) -> dict[str, float]:
        sums = [F.coalesce(F.sum(_rate(steps) * F.col("n_words") * F.col(d)), F.lit(0.0)) for d in DOMAINS]
        return dict(zip(DOMAINS, members.agg(*sums).first()))

    supply = expected([])
    main = max(targets, key=targets.__getitem__)
    size = n_words or supply[main] / targets[main]
    likeliest = members.agg(*[F.coalesce(F.max(d), F.lit(0.0)).alias(d) for d in DOMAINS]).first()
    wanted = {d: size * targets[d] if likeliest[d] > 0.5 else min(size * targets[d], supply[d]) for d in DOMAINS}
    steps: list[dict[str, float]] = []
    now = supply
    while len(steps) < MAX_ROUNDS and any(
            abs(now[d] - wanted[d]) > CLOSE_ENOUGH * size for d in DOMAINS if supply[d] > 0):
        steps.append({d: (now[d] - wanted[d]) / max(supply[d], 1.0) for d in DOMAINS})
        now = expected(steps)
    return _rate(steps), max(abs(now[d] - size * targets[d]) for d in DOMAINS) / size if size else 0.0


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``row`` (the document), ``n_words``, the domain probabilities, ``rate``, ``target_miss`` and ``copies``.

    ``target_miss`` tells by how much the mix misses its targets (see ``fit_rates``); null if nothing was fitted. ``copies`` is the rate as a whole number: its fraction is the chance of one more, drawn from the row's hash.
    """
    model = fit(docs, labels)
    members = write_parquet(posteriors(docs, model), f"{run_folder(docs.sparkSession, 'mixing')}/members")
    chance = F.pmod(F.xxhash64("row.doc_id", "row.text"), F.lit(1 << 20)) / (1 << 20)
    telling = any(word is not None for word in model[DOMAINS[0]])
    rate, miss = fit_rates(members, targets) if telling else (F.lit(1.0), None)
    return members.withColumn("rate", rate).withColumn("target_miss", F.lit(miss).cast("double")).withColumn(
        "copies", F.floor(F.round("rate", 2) + chance))


def rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, the domain probabilities, ``rate``, ``copies`` and ``target_miss``."""
    narrow = docs.select("doc_id", "text")
    return mix(narrow, labels, targets).select("row.doc_id", "n_words", *DOMAINS, "rate", "copies", "target_miss")


def apply(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The mixed documents with all their columns, each as often as its copies say."""
    found = mix(docs, labels, targets).filter("copies > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
