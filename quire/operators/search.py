"""Finding words anywhere in the book, however they were typed."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import Tables

SEARCHED = {
    "client": ("name", "phone", "telegram", "zalo", "facebook", "note"),
    "project": ("name", "description", "note"),
    "task": ("title", "note"),
    "payment": ("note",),
}


def folded(text: str) -> str:
    """The text without accents, in lower case and with single spaces."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.lower().replace("đ", "d")).strip()


def book_search(t: Tables, words: str, client_id: int | None = None) -> DataFrame:
    """A row per field that contains the words, folded on both sides, as one run of characters.

    ``client_id`` is the client itself or that of the row's project; a given one keeps only its rows. Words
    that fold to nothing find nothing.
    """
    wanted = folded(words)

    @F.pandas_udf("boolean")
    def mentions(values: pd.Series) -> pd.Series:
        return values.map(lambda x: wanted in folded(x))

    owners = t.project.select(F.col("id").alias("_project"), F.col("client_id").alias("_client"))
    found = []
    for name, columns in SEARCHED.items():
        owner = {"client": "id", "project": "client_id"}.get(name, "project_id")
        fields = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
        hits = t.get(name).select("id", F.col(owner).alias("client_id"), fields.alias("field")).where(
            F.col("field.value").isNotNull() & F.lit(bool(wanted))).select("id", "client_id", "field.*").where(mentions("value"))
        if owner == "project_id":
            hits = hits.join(owners, F.col("client_id") == F.col("_project"), "left").withColumn("client_id", F.col("_client"))
        found.append(hits.select(F.lit(name).alias("table_name"), "id", "column_name", "value", "client_id"))
    rows = reduce(DataFrame.unionAll, found)
    return rows if client_id is None else rows.where(F.col("client_id") == client_id)
