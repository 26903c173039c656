"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, and tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


#: Entries of a list that are summed in one go.
CHUNK = 100


def _summed(numbers: Column) -> Column:
    first = F.array().cast("array<int>")
    return F.aggregate(numbers, first, lambda sums, x: F.concat(
        sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + x)))


def running_totals(numbers: Column) -> Column:
    """The sum of each entry of a non-empty list and all before it.

    Sums run within chunks and then over the chunks, as adding to a list copies it.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / CHUNK).cast("int")),
                         lambda c: _summed(F.slice(numbers, c * CHUNK + 1, CHUNK)))

    def joined(parts: Column) -> Column:
        ends = _summed(F.transform(parts, lambda p: F.element_at(p, -1)))
        return let(ends, lambda e: F.flatten(F.transform(
            parts, lambda p, c: F.transform(p, lambda x: x + F.coalesce(F.get(e, c - 1), F.lit(0))))))

    return let(chunks, joined)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text; a column ``n_chars`` follows it."""
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return docs.withColumns(changed)
