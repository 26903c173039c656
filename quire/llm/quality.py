"""Quality rules as a ledger: every rule runs once, its verdict is one bit.

``ledger`` measures each text, evaluates every rule of ``RULES`` and keeps the
failures as bits of one number beside the measurements. A policy is then only a
mask over those bits: a new policy version, or the question what one rule costs,
needs no second look at the texts.

Defined results for odd rows: a null or empty text has no words and fails
``few_words``; repeated rows are judged each on its own; a null id is kept as it
is; further columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import SPACE, let, words

#: Words in a window that counts as repeated when a text holds it twice; a power of two.
WINDOW = 8

#: Rule name -> when a text with the measurements ``m`` fails it. The position is the rule's bit,
#: so new rules go to the end.
RULES = {
    "few_words": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "few_letters": lambda m: 100 * m.n_letter_words < 70 * m.n_words,
    "capitals": lambda m: 100 * m.n_capitals > 40 * m.word_chars,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words) | (m.word_chars > 12 * m.n_words),
}

#: Policy version -> the rules that reject a text.
POLICIES = {
    "length-and-repetition": ("few_words", "repeated_passages"),
    "prose": tuple(RULES),
}


def _paired(hashes: Column, apart: int) -> Column:
    """The hash of each entry together with the one ``apart`` places further on."""
    return let(hashes, lambda a: F.transform(a, lambda h, i: F.xxhash64(h, F.get(a, i + apart))))


def _repeated_words(tokens: Column) -> Column:
    """Words inside the windows that occur twice or more in the text, first occurrence included."""

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = let(placed, lambda p: F.transform(
            F.filter(p, lambda x, i: (i > 0) & (F.get(p, i - 1).h == x.h)
                     | (F.coalesce(F.get(p, i + 1).h == x.h, F.lit(False)))),
            lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            F.array_sort(repeated), start,
            lambda a, at: F.struct((a.n + at + WINDOW - F.greatest(at, a.end)).alias("n"), (at + WINDOW).alias("end")),
            lambda a: a.n)

    def count(hashes: Column) -> Column:
        # A window's hash joins those of its halves, so each width costs one step per word.
        joined, width = hashes, 1
        while width < WINDOW:
            joined = _paired(joined, width)
            width *= 2
        windows = F.slice(joined, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), count)


def measure(text: Column) -> Column:
    """All measurements of a text, as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))

    def counts(tokens: Column) -> Column:
        numbers = {
            "n_words": F.size(tokens),
            "word_chars": F.char_length(F.array_join(tokens, "")),
            "n_symbols": F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
            "n_lines": let(lines, F.size),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": _repeated_words(tokens),
            "n_letter_words": F.size(F.filter(tokens, lambda w: w.rlike(r"\p{L}"))),
            "n_capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in numbers.items()])

    return let(words(text), counts)


def failures(measured: Column) -> Column:
    """The failed rules of one measured text, a bit each."""
    bits = [F.when(rule(measured), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def mask(rules) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(name) for name in rules)


def passes(failed: Column, policy: str) -> Column:
    """Whether a text with these failure bits is kept under a policy version."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed_rules`` (bits) of every document."""
    measured = docs.select(F.col("doc_id"), measure(F.col("text")).alias("m"))
    return measured.select("doc_id", "m.*", failures(F.col("m")).alias("failed_rules"))


def judge(entries: DataFrame, policy: str = "prose") -> DataFrame:
    """Apply one policy version to a ledger: ``base_failed`` (length and repetition) and ``kept``."""
    failed = F.col("failed_rules")
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(failed, "length-and-repetition")).alias("base_failed"),
        (passes(failed, "length-and-repetition") & passes(failed, policy)).alias("kept"),
        "failed_rules", "n_lines", "n_letter_words", "n_capitals",
    )


def ablation(entries: DataFrame, policy: str = "prose") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per bit pattern, so what is compared with the
    rules is at most one row per pattern.
    """
    patterns = entries.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")
    ).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    each = patterns.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )


def keep_good(docs: DataFrame, policy: str = "prose") -> DataFrame:
    """The documents that a policy version keeps, with all their columns."""
    return docs.filter(passes(failures(measure(docs["text"])), policy))
