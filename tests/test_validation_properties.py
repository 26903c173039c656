"""Randomized checks of the date and blank-text rules against plain Python."""

import random
import re
from datetime import date

from quire.functions.validation import is_blank, real_day

SPACES = [" ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\ufeff", "\u202f"]


def _day_text(rng: random.Random) -> str | None:
    pick = rng.randrange(6)
    if pick == 0:
        return None
    y, m, d = rng.randrange(1990, 2031), rng.randrange(0, 14), rng.randrange(0, 33)
    if pick == 1:
        return f"{y}-{m}-{d}"
    if pick == 2:
        return rng.choice(["", "2026/08/20", "22/08/2026", "20260820", "hôm qua", "2026-08-15T10:00:00Z",
                           " 2026-08-01", "2026-08-01 "])
    return f"{y:04d}-{m:02d}-{d:02d}"


def _python_day(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def _blank_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return None
    parts = [rng.choice(SPACES) for _ in range(rng.randrange(4))]
    if rng.random() < 0.5:
        parts.insert(rng.randrange(len(parts) + 1), rng.choice(["a", "Đ", "x y", "\u200b"]))
    return "".join(parts)


def test_real_days_match_python(spark):
    rng = random.Random(5)
    texts = [_day_text(rng) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    for row in df.select("id", real_day("t").alias("d")).collect():
        assert row.d == _python_day(texts[row.id]), texts[row.id]


def test_blank_text_matches_python_strip(spark):
    rng = random.Random(9)
    texts = [_blank_text(rng) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, t string")
    for row in df.select("id", is_blank("t").alias("b")).collect():
        text = texts[row.id]
        # Python's strip() keeps the byte-order mark, which the rule counts as white space.
        expected = text is None or text.replace("\ufeff", "").strip() == ""
        assert row.b == expected, repr(text)
