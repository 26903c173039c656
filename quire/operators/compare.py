"""How two copies of the book differ, field by field."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.calendar import utc_text
from quire.functions.repos import decode_repos, encode_repos
from quire.sources.tables import Tables


def _shown(field: T.StructField) -> Column:
    """A field as text: instants in UTC, and repos as the list it stands for, with none the same as null."""
    value = F.col(field.name)
    if field.name == "repos":
        urls = decode_repos(value)
        value = F.when(F.size(urls) > 0, encode_repos(urls))
    elif isinstance(field.dataType, T.TimestampType):
        value = utc_text(value)
    return value.cast("string").alias(field.name)


def book_compare(before: Tables, after: Tables) -> DataFrame:
    """A row per field whose text differs: ``table_name``, ``id``, ``change``, ``column_name``, ``before``, ``after``.

    Rows are matched by table and id, which is unique. A row that only one of the books has (``added`` or
    ``removed``) shows its fields that are not null.
    """
    found = []
    for name, old in before.items():
        new = after.get(name)
        fields = [f for f in old.schema.fields if f.name != "id"]
        sides = [df.select("id", F.struct(*map(_shown, fields)).alias(side)) for df, side in ((old, "old"), (new, "new"))]
        pairs = sides[0].join(sides[1], "id", "full_outer")
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("old")[f.name].alias("before"),
                                    F.col("new")[f.name].alias("after")) for f in fields])
        differing = F.filter(values, lambda v: ~v["before"].eqNullSafe(v["after"]))
        found.append(pairs.select(F.lit(name).alias("table_name"), "id", change.alias("change"), F.inline(differing)))
    return reduce(DataFrame.unionAll, found)
