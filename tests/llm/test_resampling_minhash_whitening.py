"""Resampling, MinHash duplicates and whitening against plain versions of their rules, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.odd_rows import documents, texts

from quire.llm import minhash, resampling, stars, whitening


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def lowered(text):
    return (text or "").encode().lower().decode()


def expected_draw(rows, target, longest=1):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 10_000 for x in runs]

    found = [(i, *features(x)) for i, x in rows]
    source, wanted = (Counter(b for x in part for b in x) for part in ([x[2] for x in found], [features(x)[1] for x in target]))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))
            for b in source}
    out = []
    for i, n_words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((n_words, i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((x for x in out if x[0] >= 20), key=lambda x: (-x[4], x[1] is None, x[1] or 0))
    drawn = {id(x): rank for rank, x in enumerate(enough[:10 * len(enough) // 100], 1)}
    return sorted([(*x[1:], drawn.get(id(x))) for x in out], key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, longest):
    target = ["Alpha beta gamma", "zeta zeta eta delta", None, ""]
    wanted = expected_draw(texts(), target, longest)
    assert sum(x[-1] is not None for x in wanted) > 2
    found = resampling.resample(documents(spark), spark.createDataFrame([(x,) for x in target], "text string"), longest=longest)
    assert rows_of(found) == wanted


def test_drawn_documents_keep_their_columns(spark):
    docs, target = documents(spark), spark.createDataFrame([("alpha",)], "text string")
    drawn = resampling.draw(docs, target)
    ranked = resampling.resample(docs, target).filter("rank IS NOT NULL")
    assert drawn.schema == docs.schema
    assert {x.doc_id for x in drawn.collect()} == {x.doc_id for x in ranked.collect()}


def components(rows):
    sets = []
    for _, text in rows:
        words = lowered(text).encode().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        ids[g] += [] if i is None else [i]
    return sorted([(i, len(s), c := min(ids[g], default=None), i == c) for (i, _), s, g in zip(rows, sets, group)], key=repr)


def test_minhash_finds_every_component(spark):
    wanted = components(texts())
    assert sum(not x[-1] for x in wanted) > 10
    assert rows_of(minhash.near_duplicates(documents(spark))) == wanted


def test_minhash_chains_and_barely_similar_texts(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(40)]     # each overlaps its neighbours only
    for i in range(60):                                                      # pairs around the least similarity
        base = [f"{i}-{j}" for j in range(103)]
        rows += [(1000 + 2 * i, " ".join(base)), (1001 + 2 * i, " ".join(base[:rng.randint(80, 86)]))]
    common = [f"c{j}" for j in range(60)]                                    # a passage that makes half of each text
    rows += [(2000 + i, " ".join(common + [f"{i}+{j}" for j in range(50)])) for i in range(30)]
    wanted = components(rows)
    assert 40 < sum(not x[-1] for x in wanted) < 95
    assert rows_of(minhash.near_duplicates(documents(spark, rows))) == wanted


def test_signature_bits_allow_for_the_least_similarity():
    assert 20 < minhash.most_differing_bits() < 60


def test_components_of_any_links(spark, scratch):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(0, i) for i in range(400, 500)] + [(7, 7)]
    group = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in range(len(group)):
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = stars.components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/components")
    assert {x.node: x.component for x in found.collect()} == group
    assert stars.components(spark.createDataFrame([], "a long, b long"), f"{scratch}/none").count() == 0


def vectors(n, size, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((n, size)) * np.linspace(3, 1, size)).astype(np.float32)


@pytest.mark.parametrize("size", [6, 40])
def test_whitening(spark, size):
    data = vectors(300, size)
    rows = [(i, [float(c) for c in x]) for i, x in enumerate(data)]
    rows += [(1000 + i, rows[3][1]) for i in range(50)] + [(None, rows[4][1]), (5, rows[5][1])]
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * size), (2003, [None] * size), (2004, [1.0, 2.0]),
           (2005, [float("inf")] * size)]
    table = spark.createDataFrame([(*x, 1) for x in rows + odd], "vec_id long, embedding array<float>, x int")
    found = whitening.whiten(table).toPandas()
    assert len(found) == 4 * len(rows) and set(found["vec_id"].dropna()) == {i for i, _ in rows if i is not None}

    whole = np.floor(256 * data.astype(float)).astype(int)
    n, sums = len(whole), whole.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(whole.T, bias=True))
    first = found[found["vec_id"] < 300].drop_duplicates(["vec_id", "component"]).set_index(["component", "vec_id"]).sort_index()
    for k in range(1, 5):
        part, direction = first.loc[k], turn[:, -k]
        exact = (whole - sums / n) @ direction / np.sqrt(values[-k])
        mine = part["whitened"].to_numpy()
        assert np.abs(mine * np.sign(mine @ exact) - exact).max() < 1e-9
        assert (part["n"] == n).all() and (part["deviation"] == ((n * whole - sums) ** 2).sum(axis=1)).all()
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_whitening_of_few_directions(spark):
    schema = "vec_id long, embedding array<float>"
    line = [(i, [float(i), 2.0 * i, 1.0]) for i in range(20)]
    assert whitening.whiten(spark.createDataFrame(line, schema)).select("component").distinct().count() == 1
    for rows in ([], [(1, [1.0, 2.0])], [(1, None)], [(1, [1.0]), (2, [1.0])]):
        found = whitening.whiten(spark.createDataFrame(rows, schema))
        assert found.count() == 0 and found.columns[0] == "vec_id"


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert resampling.resample(docs, docs).count() == minhash.near_duplicates(docs).count() == 0
