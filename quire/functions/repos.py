"""Decoding project.repos, which is stored as raw JSON text.

A JSON array keeps its string elements in order; numbers, null, objects and
nested arrays are dropped. Null, empty, malformed or non-array text decodes to
an empty list. Parsing goes through Spark's variant type, which keeps the
element kinds apart (a plain cast to array<string> would turn 7 into "7").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.calendar import col_of


def decode_repos(raw: str | Column) -> Column:
    """array<string> of the URL strings in the JSON text; [] for anything else."""
    raw = col_of(raw)
    items = F.try_variant_get(F.try_parse_json(raw), "$", "array<variant>")
    # The parser stops after the first value. The text is one value alone if it also is one as
    # the only element of a list and as a member of an object.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit("}")))
    items = F.when((F.size(listed) == 1) & member.isNotNull(), items)
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    return F.coalesce(F.transform(strings, lambda x: x.cast("string")), F.array().cast("array<string>"))


def decode_repos_keep_null(raw: str | Column) -> Column:
    """As decode_repos, but a null stays null so it can be told apart from []."""
    raw = col_of(raw)
    return F.when(raw.isNull(), F.lit(None).cast("array<string>")).otherwise(decode_repos(raw))


def encode_repos(urls: str | Column) -> Column:
    """Compact JSON text of a URL list, as the stored column holds it; null stays null."""
    return F.to_json(col_of(urls))


def first_repeat(urls: str | Column) -> Column:
    """The first element (by position) equal to an earlier one; exact, case-sensitive."""
    urls = col_of(urls)
    repeats = F.filter(urls, lambda x, i: F.array_position(urls, x) <= i)
    return F.get(repeats, 0)
