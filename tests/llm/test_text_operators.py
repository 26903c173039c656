"""Each text operator against a plain version of its rule, on made-up rows that include odd ones."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from llm.odd_rows import documents, texts

from quire.llm import (line_dedup, mixing, near_duplicates, ngram_scores, packs, pieces, private_data, quality, secrets)

SPACE = " \t\n\x0b\f\r"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_measures(spark):
    def expected(text):
        words, lines = tokens(text), [x for x in (text or "").split("\n") if x.strip(SPACE)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        n = len(words)
        return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                len(repeated), n < 20 or 100 * len(repeated) > 30 * n)

    found = quality.judge(quality.ledger(documents(spark))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert rows_of(found) == sorted([(i, *expected(x)) for i, x in texts()], key=repr)


def test_quality_ablation_counts_what_only_one_rule_rejects(spark):
    entries = spark.createDataFrame([(1, 0b1), (2, 0b11), (3, 0), (4, 0b1000)], "doc_id long, failed_rules long")
    found = {x.rule: (x.n_failed, x.n_only_this) for x in quality.ablation(entries).collect()}
    assert (found["few_words"], found["repeated_passages"], found["symbols"]) == ((2, 1), (1, 0), (1, 1))


@pytest.mark.parametrize("hot_rows", [1_000, 3])
def test_line_dedup(spark, hot_rows):
    held = defaultdict(set)
    for i, x in texts():
        for line in (x or "").split("\n"):
            key = lowered(line.strip(SPACE))
            if len(key) >= 40:
                held[key].add(-1 if i is None else i)

    def expected(i, text):
        lines = (text or "").split("\n")
        keys = [lowered(x.strip(SPACE)) for x in lines]
        kept = [x for x, k in zip(lines, keys)
                if len(held[k]) < 5 or max(held[k]) == (-1 if i is None else i)]
        return i, len(lines), len(lines) - len(kept), sha("\n".join(kept))

    wanted = sorted([expected(i, x) for i, x in texts()], key=repr)
    assert sum(x[2] for x in wanted) == 12
    assert rows_of(line_dedup.digest(documents(spark), hot_rows=hot_rows)) == wanted


def test_line_dedup_keeps_columns(spark):
    docs = documents(spark)
    assert line_dedup.apply(docs).schema.simpleString() == docs.schema.simpleString()


def components(rows, similarity=80):
    sets = []
    for _, text in rows:
        words = lowered(text).encode().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows):
        ids[g] += [] if i is None else [i]
    return [(i, len(s), min(ids[g], default=None)) for (i, _), s, g in zip(rows, sets, group)]


def test_near_duplicates(spark):
    wanted = components(texts())
    assert sum(i != c for i, _, c in wanted) > 10
    assert rows_of(near_duplicates.near_duplicates(documents(spark))) == sorted(wanted, key=repr)


def test_chains_of_near_duplicates_without_a_central_text(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[5 * i:5 * i + 100])) for i in range(40)]     # each overlaps its neighbours only
    wanted = components(rows)
    assert {c for _, _, c in wanted} == {0}
    assert rows_of(near_duplicates.near_duplicates(documents(spark, rows))) == sorted(wanted, key=repr)


def test_one_row_of_each_component_stays(spark):
    copied, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, "a text that only this row has"), (3, other), (3, other),
            (3, other + " end"), (None, third), (None, third + " end"), (None, other), (None, "one more text of its own"),
            (2**60 + 1, copied), (4, None), (4, None), (None, "")]
    found = near_duplicates.keep_one(documents(spark, rows))
    assert found.columns == documents(spark, rows).columns
    kept = Counter((x.doc_id, x.text) for x in found.collect())
    assert kept.total() == 8 and max(kept, key=kept.get) == (4, None)
    assert {(1, copied), (2, rows[2][1]), rows[9], (4, None), (None, "")} < set(kept)
    assert sum(i == 3 for i, _ in kept) == 1 and sum((x or "").startswith(third) for _, x in kept) == 1


def test_ngram_scores(spark):
    split = [(i, lowered(x).encode().split() + [None]) for i, x in texts()]
    held_out = [i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in split]
    counts = Counter(w for (_, words), out in zip(split, held_out) if not out for w in words)
    n, v = sum(counts.values()), len(counts)
    wanted = [(i, out, len(words), sum(w in counts for w in words), n,
               round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), 6))
              for (i, words), out in zip(split, held_out)]
    found = ngram_scores.score(documents(spark)).collect()
    assert sorted([(*x[:5], round(x[5], 6)) for x in found], key=repr) == sorted(wanted, key=repr)
    assert all(x.score < 0 and math.isfinite(x.score) for x in found)


def test_word_pairs_predict_better_than_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = ngram_scores.score(docs).filter("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held.s > held.b


def test_score_mixes_counts_of_up_to_three_words(spark, monkeypatch):
    learned = []
    learn = ngram_scores.learn_weights
    monkeypatch.setattr(ngram_scores, "learn_weights", lambda cells: learned.append(learn(cells)) or learned[-1])
    words = "a b c d a b".split()
    choose = random.Random(5)
    rows = [(i, " ".join(choose.choices(words, k=choose.randrange(12)))) for i in range(60)] + [(60, None), (None, "a b new")]
    found = {x.doc_id: x.score for x in ngram_scores.score(documents(spark, rows)).collect()}
    split = {i: [None, *(text or "").split(), None] for i, text in rows}
    counts = Counter()
    for i, text in split.items():
        if i is not None and zlib.crc32(str(i).encode()) % 10:
            counts.update((x,) for x in text[1:])
            counts.update(zip(text, text[1:]))
            counts.update(zip(text, text[1:], text[2:]))
    n, v = sum(c for k, c in counts.items() if len(k) == 1), sum(len(k) == 1 for k in counts)

    def chance(text, at):
        """The probability of one word, from plain counts and the learned weights."""
        before = counts[text[at - 1],]
        lower = learned[0][before.bit_length()] @ [
            counts[text[at - 1], text[at]] / max(before, 1), counts[text[at],] / n, 1 / (v + 1)]
        pair = counts[text[at - 2], text[at - 1]] if at > 1 else 0
        triple = counts[tuple(text[at - 2:at + 1])] if at > 1 else 0
        return learned[1][pair.bit_length()] @ [triple / max(pair, 1), lower]

    assert len(learned) == 2 and learned[1][1:, 0].max() > 0
    for i, text in split.items():
        assert found[i] == pytest.approx(sum(math.log10(chance(text, at)) for at in range(1, len(text))))


PRIVATE = [
    "a@b.co_d@e.fr x@y .@a.b é@a.b. a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.1.1", None, "",
    "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111", "+1 (555) 010-9999 ++49 30 1234567 +12",
    "😀 mail a@b.co 10.0.0.1", "1 " * 3000, "a@b.co " * 250,
]


def test_private_data(spark):
    def luhn(digits):
        return sum(int(c) * 2 - 9 * (int(c) > 4) if i % 2 else int(c) for i, c in enumerate(digits[::-1])) % 10 == 0

    def expected(text):
        rules = [
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
            ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
        found = sorted((m.start(), k, name, m.end()) for k, (name, pattern, valid) in enumerate(rules)
                       for m in re.finditer(pattern, text or "") if valid(m[0]))
        return sha(",".join(f"{name}:{start}:{end}" for start, _, name, end in found))

    found = private_data.digest(private_data.find(documents(spark, list(enumerate(PRIVATE)))))
    assert {x.doc_id: x.base_sha256 for x in found.collect()} == {i: expected(x) for i, x in enumerate(PRIVATE)}


def test_account_numbers_and_context(spark):
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32"), (2, "GB82WEST12345698765432"), (3, "GB83WEST12345698765432")]
    found = {x.doc_id: [(s.kind, round(s.score, 1)) for s in x.spans]
             for x in private_data.find(documents(spark, rows)).collect()}
    assert found == {1: [("iban", 0.9)], 2: [("iban", 0.7)], 3: []}


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers in texts made up for the test.
    austrian, polish, german = "AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"
    rows = [(1, f"IBAN {austrian} BIC BKAUATWW"), (2, f"{polish} EUR 100"), (3, f"{austrian} {german} {polish} 2024"),
            (4, f"QQ12 3456 7890 {austrian} AG"), (5, "AT62 1904 3002 3457 3201 BIC")]
    found = {x.doc_id: [rows[x.doc_id - 1][1][s.start:s.end] for s in x.spans if s.kind == "iban"]
             for x in private_data.find(documents(spark, rows)).collect()}
    assert found == {1: [austrian], 2: [polish], 3: [austrian, german, polish], 4: [austrian], 5: []}


def test_large_ids_beside_null_ones_stay_exact(spark):
    large, text = 2**60 + 1, "some words that two rows of this table share"
    docs = documents(spark, [(large, text), (None, text), (None, None)])
    for found in (secrets.digest(docs), ngram_scores.score(docs), near_duplicates.near_duplicates(docs)):
        assert {x.doc_id for x in found.collect()} == {large, None}
    assert {x.component_id for x in near_duplicates.near_duplicates(docs).collect()} == {large, None}


def test_counts_beyond_32_bits():
    sums = packs.joined_sums(pd.DataFrame({"range": [1, 0], "sums": [
        b"\x08" + np.array([2**40], np.uint64).tobytes(), b"\x01\x05\x07"]}))
    assert sums.tolist() == [5, 7, 2**40]


def most_bytes(work):
    """What a call returns, and the most memory that it held."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_memory_for_packs_follows_their_codes_and_not_their_words():
    rng = random.Random(5)
    rows = [" ".join(f"word{rng.randrange(30_000)}" for _ in range(500)) for _ in range(2_000)]
    n_words = 500 * len(rows)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(rows))), "text": rows, "row_key": pa.nulls(len(rows), pa.int64())})
    packed, held = most_bytes(lambda: packs._pack(batch))
    assert packed["n_words"] == n_words and held < 80 * n_words

    table = pd.DataFrame([packed | {"pack": 0, "group": 0}])
    (keys, counts), held = most_bytes(lambda: near_duplicates._shingle_counts(packs.unpack(next(table.itertuples())), 0))
    assert counts.sum() == 496 * len(rows) and held < 70 * n_words
    answers = pd.DataFrame({"range": [0], "sums": [b"\x01" + counts.astype(np.uint8).tobytes()]})
    described, held = most_bytes(lambda: [x["n"] for x in near_duplicates._describe(table, answers)])
    assert described == [496] * len(rows) and held < 70 * n_words


def test_secrets_match_their_patterns(spark):
    rng = random.Random(2)
    # Made up for the test: fragments that secrets consist of, in any order.
    bits = ["PassWord", "secret", "api_key", "apikey", "TOKEN", '"', "'", " ", " ", ": ", "=", ":= ", "AKIA", "Z" * 12, "A9" * 8, "abcd1234",
            "0af3" * 8, "f" * 31, "0" * 7, "é", "😀", "\n", "x.y-z_/+="]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 30)))) for i in range(600)]
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]

    def expected(text):
        spans = sorted((m.start(), k, name, m.end()) for k, (name, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least)
        return sha(",".join(f"{name}:{start}:{end}" for start, _, name, end in spans))

    found = {x.doc_id: x.base_sha256 for x in secrets.digest(documents(spark, rows)).collect()}
    assert found == {i: expected(x) for i, x in rows} and len(set(found.values())) > 100


def test_secrets(spark):
    rows = [(1, 'PassWord = "abcd1234" token:short'), (2, "AKIA" + "Z" * 16 + " AKIAX"), (3, "é " + "0af3" * 8), (4, None)]
    found = {x.doc_id: x.spans for x in secrets.digest(documents(spark, rows)).collect()}
    assert found == {1: "assign:0:20", 2: "access:0:20", 3: "hex:2:34", 4: ""}


def test_trigram_queries_hold_what_every_match_holds():
    [alternatives] = secrets.trigram_query("(?:abcd|xyz)[0-9]+")
    assert sorted(map(sorted, alternatives)) == [[b"abc", b"bcd"], [b"xyz"]]
    assert secrets.trigram_query("[0-9a-f]+") == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_pieces_round_trip_and_score_best(spark):
    vocabulary = pieces.load_vocabulary()
    found = pieces.decode(pieces.encode(documents(spark), vocabulary), vocabulary)
    assert rows_of(found.select("doc_id", "text")) == sorted(texts(), key=repr)

    small = pieces.Vocabulary({"a": (-2.0, 0), "b": (-2.0, 1), "ab": (-3.0, 2), "ba": (-1.0, 3), "aba": (-9.0, 4)}, [], [])
    assert pieces.split_words(["ab", "aba", "abb", "b"], small) == [[2], [0, 3], [2, 1], [1]]


def test_mix_meets_its_targets(spark):
    rows = [(i, f"plain words number {i} " * 5) for i in range(60)] + [(100 + i, "awful ### ### " * 5) for i in range(30)]
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in rows[::2]], "doc_id long, quality int, toxic int")
    found = mixing.rates(documents(spark, rows), labels, {"good": 0.9, "poor": 0.1, "toxic": 0.0}).toPandas()
    words = {d: (found[d] * found["n_words"] * found["rate"]).sum() for d in mixing.DOMAINS}
    assert abs(words["poor"] / sum(words.values()) - 0.1) < 0.01 and found["target_miss"].max() < 0.01
    assert (found["rate"] >= 0).all() and (found[found["doc_id"] < 100]["copies"] >= 1).mean() > 0.95


def test_mix_repeats_scarce_domains(spark):
    rows = [(i, f"plain words number {i} " * 5) for i in range(60)] + [(100 + i, "awful ### ### " * 5) for i in range(4)]
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i, _ in rows], "doc_id long, quality int, toxic int")
    found = mixing.rates(documents(spark, rows), labels, {"good": 0.8, "poor": 0.1, "toxic": 0.1}).toPandas()
    words = {d: (found[d] * found["n_words"] * found["rate"]).sum() for d in mixing.DOMAINS}
    assert abs(words["poor"] / words["good"] - 0.1 / 0.8) < 0.01
    plain = found["doc_id"] < 100
    assert (found[~plain]["copies"] >= 2).all() and found[plain]["rate"].between(0.95, 1.05).all()


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [quality.judge(quality.ledger(docs)), line_dedup.digest(docs), near_duplicates.near_duplicates(docs),
               ngram_scores.score(docs), private_data.digest(private_data.find(docs)), secrets.digest(docs),
               mixing.rates(docs, labels)]
    assert [x.count() for x in results] == [0] * len(results)


def test_mix_without_labels_keeps_odd_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert mixing.rates(documents(spark), labels).count() == len(texts())
    unmatched = spark.createDataFrame([(10**6, 0, 1)], labels.schema)
    for none_usable in (labels, unmatched):
        assert [x.copies for x in mixing.rates(documents(spark), none_usable).collect()] == [1] * len(texts())
