"""Held-out accuracy against a classifier that is really fitted again without each text."""

import os
import random
import re
from collections import Counter
from math import log

from quire import jobs
from quire.operators.domains import SMOOTHING, domain_holdout_accuracy
from quire.operators.search import folded

SCHEMA = "id long, text string, domain string"
# Messages made up for the test.
ROWS = [
    ("bánh mì và phở", "food"), ("Phở, bánh cuốn", "food"), ("banh mi", "food"), ("menu phở", "retail"),
    ("giỏ hàng", "retail"), ("đơn hàng giỏ", "retail"), ("menu phở", "food"), ("menu phở", "food"),
    ("", "food"), (None, "retail"), ("!!", "travel"), ("vé bay", "travel"), ("vé tàu bay", "travel"),
    ("one text", "printing"), ("one text", "printing"), ("word " * 5000 + "hàng", "retail"), ("no domain", None),
]


def words(text):
    return set(re.findall(r"\w+", folded(text or "")))


def refitted(rows):
    """Per domain documents and correct ones, fitting once per row on the rows with other texts."""
    rows = [(text or "", domain) for text, domain in rows if domain is not None]
    found = {}
    for text, domain in rows:
        rest = [(words(t), d) for t, d in rows if t != text]
        sizes = Counter(d for _, d in rest)
        telling = [w for w in words(text) if any(w in ws for ws, _ in rest)]
        scores = {d: round(log(n) + sum(
            log((sum(w in ws for ws, e in rest if e == d) + SMOOTHING) / (n + 2 * SMOOTHING)) for w in telling), 9)
            for d, n in sizes.items()}
        named = min(scores, key=lambda d: (-scores[d], d), default=None)
        for key in (domain, None):
            documents, correct = found.get(key, (0, 0))
            found[key] = documents + 1, correct + (named == domain)
    return found


def outcome(spark, rows):
    found = domain_holdout_accuracy(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)).collect()
    assert all(x.accuracy == x.correct / x.documents for x in found)
    return {x.domain: (x.documents, x.correct) for x in found}


def test_equals_fitting_again_without_each_text(spark):
    found = outcome(spark, ROWS)
    assert found == refitted(ROWS)
    assert found["printing"] == (2, 0)
    pick = random.Random(5)
    vocabulary = ["phở", "hàng", "vé", "menu", "giỏ", "bay"]
    rows = [(" ".join(pick.choices(vocabulary, k=pick.randint(0, 4))), pick.choice("abc")) for _ in range(80)]
    assert outcome(spark, rows) == refitted(rows)


def test_small_tables(spark):
    assert outcome(spark, []) == {}
    assert outcome(spark, [("alone", "food")]) == {"food": (1, 0), None: (1, 0)}


def test_learns_domains_but_not_noise(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    overall = jobs.domain_holdout_accuracy(spark, root).where("domain IS NULL").first()
    rows = [(x.text, x.domain) for x in spark.read.parquet(f"{root}/labelled_text.parquet").collect()]
    assert overall.documents == len(rows) and overall.accuracy >= 0.7
    labels = [d for _, d in rows]
    random.Random(7).shuffle(labels)
    documents, correct = outcome(spark, list(zip([t for t, _ in rows], labels)))[None]
    assert correct / documents <= max(Counter(labels).values()) / documents + 0.05
