"""Input-shape checks shared by the bulk writes.

A request names the fields it supplies in ``set_fields``: a listed field whose
value is null means "clear it", an unlisted one means "keep it". Each check
below is a boolean column; ``first_error`` reports the first that fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.calendar import col_of

# White space for blank checks: ASCII white space, every Unicode space separator
# (no-break spaces included) and the byte-order mark.
_BLANK = r"^[\s\p{Z}\x{FEFF}]*$"
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def listed(field: str, fields: str | Column = "set_fields") -> Column:
    return F.coalesce(F.array_contains(col_of(fields), F.lit(field)), F.lit(False))


def is_blank(text: str | Column) -> Column:
    """True for null, empty or white-space-only text."""
    text = col_of(text)
    return text.isNull() | text.rlike(_BLANK)


def real_day(text: str | Column) -> Column:
    """The date written exactly yyyy-MM-dd, or null if the text is not a real date."""
    text = col_of(text)
    return F.when(text.rlike(_DAY_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def is_real_day(text: str | Column) -> Column:
    return F.coalesce(real_day(text).isNotNull(), F.lit(False))


def in_domain(value: str | Column, allowed: Sequence[str]) -> Column:
    return F.coalesce(col_of(value).isin(*allowed), F.lit(False))


def first_error(*checks: tuple[str, Column]) -> Column:
    """Name of the first failing check, or null when every check passes.

    Each check is (error name, column that is true when the row fails).
    """
    return F.coalesce(*(F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in checks),
                      F.lit(None).cast("string"))
