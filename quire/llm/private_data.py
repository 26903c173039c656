"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds: ``email``, ``ip`` (parts up to 255), ``card`` (12 to 19 digits passing the
Luhn check), ``phone`` (a plus sign and 9 to 15 digits) and ``iban`` (an account
number whose remainder modulo 97 is 1). A confirmed span starts from its kind's
score and gains when one of the kind's context words stands just before it.

Positions are code points; an end is exclusive. A null or empty text has no
spans, repeated rows give repeated results, and further columns are ignored.

Spark's functions return what a pattern matches but not where. The pieces
between the matches give the places: a match starts where everything before it ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import let, running_totals

#: Characters before a span in which context words count.
NEARBY = 40
CONTEXT_GAIN = 0.2


@dataclass(frozen=True)
class Kind:
    name: str
    hint: str           # a pattern found in every text that holds the kind, quick to rule texts out
    pattern: str
    score: float        # of a confirmed span without context
    context: str        # words that make it more likely, as alternatives


#: Country codes of account numbers by the number's length.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers as long as their country's are, so that a word after one is not taken for its last group.

    Others take all groups that follow, up to a number of a listed country.
    """
    def sized(length: int, codes: str) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    end = "(?![A-Za-z0-9])"
    listed = f"(?:{'|'.join(sized(*x) for x in ACCOUNT_LENGTHS.items())}){end}"
    other = f"[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!{listed}))?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{end}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{listed}|{other})"


# The patterns begin only where a run of their first characters begins (or the previous match ended)
# and never give back what they took, so long runs of letters or digits cost one pass.
KINDS = (
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.8, "e-?mail|mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11}",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         0.7, "card|credit|debit|visa|mastercard|amex"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
         _account_pattern(), 0.7, "iban|account|bank|transfer"),
)


def _no_spans() -> Column:
    """An empty list of spans: place, the kind's position in KINDS, kind, end and score."""
    return F.array().cast("array<struct<start:int,order:int,kind:string,end:int,score:double>>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number leaves 1: its first four characters go last, A-Z count as 10-35."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    values = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""),
                         lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return luhn(_digits(found))
    if kind == "phone":
        return F.char_length(_digits(found)).between(9, 15)
    if kind == "iban":
        return mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans_of(text: Column, order: int, kind: Kind) -> Column:
    """The confirmed spans of one kind: (start, order, kind, end, score)."""
    nearby = f"(?i)\\b(?:{kind.context})\\b"

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(found))
        pairs = F.arrays_zip(found.alias("match"), gaps.alias("gap"))

        def span(pair: Column, end: Column) -> Column:
            near = F.substring(pair.gap, -NEARBY, NEARBY).rlike(nearby)
            return F.struct(
                (end - F.char_length(pair["match"])).alias("start"), F.lit(order).alias("order"),
                F.lit(kind.name).alias("kind"), end.alias("end"),
                (kind.score + F.when(near, CONTEXT_GAIN).otherwise(0.0)).alias("score"))

        def spans_at(ends: Column) -> Column:
            every = F.transform(pairs, lambda x, i: F.when(_confirmed(kind.name, x["match"]), span(x, F.get(ends, i))))
            return F.filter(every, lambda x: x.isNotNull())

        lengths = F.transform(pairs, lambda x: F.char_length(x["match"]) + F.char_length(x.gap))
        return let(let(lengths, running_totals), spans_at)

    found = F.when(text.rlike(kind.hint), F.regexp_extract_all(text, F.lit(kind.pattern), 0))
    return let(found, lambda f: F.when(F.size(f) > 0, placed(f)).otherwise(_no_spans()))


def spans(text: Column) -> Column:
    """All confirmed spans of a text in order of their start, then of their kind in KINDS."""

    def of(value: Column) -> Column:
        return F.array_sort(F.concat(*[_spans_of(value, i, kind) for i, kind in enumerate(KINDS)]))

    return let(F.coalesce(text, F.lit("")), of)


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, order, kind, end, score) of every document."""
    return docs.select(F.col("doc_id"), spans(F.col("text")).alias("spans"))


def joined(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def digest(found: DataFrame, checked: tuple[str, ...] = ("email", "ip", "card", "phone")) -> DataFrame:
    """Per document: how often each kind occurs, a hash of the checked kinds' spans, all spans and their scores."""
    listed = F.col("spans")

    def number(kind: str) -> Column:
        return F.size(F.filter(listed, lambda x: x.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in checked],
        F.sha2(joined(F.filter(listed, lambda x: x.kind.isin(*checked))), 256).alias("base_sha256"),
        joined(listed).alias("spans"),
        F.transform(listed, lambda x: F.round(x.score, 2)).alias("scores"),
    )
