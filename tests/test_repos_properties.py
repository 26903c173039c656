"""Randomized checks of the repos rules against a plain-Python statement of them."""

import json
import random

from quire.functions.repos import decode_repos, decode_repos_keep_null, first_repeat
from quire.sources.tables import prepare

ALPHABET = ["a", "B", "é", "/", "\\", '"', " ", "ư", "\t", "x"]


def _text(rng: random.Random) -> str | None:
    kind = rng.randrange(8)
    if kind == 0:
        return None
    if kind == 1:
        return rng.choice(["", " ", "[", "]", "{}", "null", "7", '"a"', '["a"', "[1,]", "not json"])
    items = []
    for _ in range(rng.randrange(6)):
        pick = rng.randrange(6)
        if pick < 3:
            items.append("".join(rng.choice(ALPHABET) for _ in range(rng.randrange(4))) or "u")
        elif pick == 3:
            items.append(rng.randrange(-5, 5))
        elif pick == 4:
            items.append(None)
        else:
            items.append(rng.choice([{"a": 1}, ["n"], True]))
    if rng.random() < 0.3 and items:
        items.append(items[0])
    text = json.dumps(items, ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", ": ")]))
    return text if kind != 7 else json.dumps({"repos": items})


def _decoded(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return []
    return [v for v in value if isinstance(v, str)] if isinstance(value, list) else []


def _first_repeat(urls):
    seen = set()
    for url in urls:
        if url in seen:
            return url
        seen.add(url)
    return None


def test_decoding_and_repeats_match_the_rules(spark):
    rng = random.Random(11)
    texts = [_text(rng) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, raw string")
    got = df.select(
        "id", decode_repos("raw").alias("d"), decode_repos_keep_null("raw").alias("k"),
        first_repeat(decode_repos("raw")).alias("r"),
    ).collect()
    for row in got:
        text = texts[row.id]
        expected = _decoded(text)
        assert row.d == expected, text
        assert row.k == (None if text is None else expected), text
        assert row.r == _first_repeat(expected), text


def test_objects_may_repeat_a_key(spark):
    raw = prepare(spark).createDataFrame([('[{"k":1,"k":2},"b"]',)], "repos string")
    assert raw.select(decode_repos("repos")).first()[0] == ["b"]
