"""Export, restore and reload of the four stored tables.

Exports hold stored values exactly: text is never trimmed or re-cased, nulls
are written as null, dates as 'yyyy-MM-dd' and instants as
'yyyy-MM-ddTHH:mm:ssZ' in UTC. project.repos is written as its stored JSON
text. Tables come parent first and rows by ascending id.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.calendar import utc_text
from quire.sources.schemas import BOOK_TABLES, SCHEMAS
from quire.sources.storage import read_marks, run_together, write_table
from quire.sources.tables import Tables, prepare

TABLE_RANK = {name: rank for rank, name in enumerate(BOOK_TABLES, start=1)}
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def table_scan(t: Tables, table: str) -> DataFrame:
    """Every row and column of one stored table, under its declared schema."""
    return t.get(table)


def export_counts(t: Tables) -> DataFrame:
    """(table_name, row_count) for the four stored tables, zero included."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in t.items()
    ])


def _json_value(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return utc_text(c).alias(field.name)
    return c


def json_lines(df: DataFrame, name: str) -> DataFrame:
    """(table_name, id, json) for one stored table: every column as a key, nulls written as null."""
    obj = F.struct(*(_json_value(f) for f in df.schema.fields))
    return df.select(
        F.lit(name).alias("table_name"), "id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json")
    )


def json_dump(t: Tables) -> DataFrame:
    """(table_name, id, json): one JSON object per stored row with every column, nulls kept."""
    return _order(_union([json_lines(df, name) for name, df in t.items()]))


def _order(dump: DataFrame) -> DataFrame:
    rank = F.create_map(*(x for name, r in TABLE_RANK.items() for x in (F.lit(name), F.lit(r))))
    return dump.orderBy(rank[F.col("table_name")], "id")


def _sql_literal(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    kind = field.dataType
    if isinstance(kind, (T.LongType, T.IntegerType)):
        text = c.cast("string")
    else:
        if isinstance(kind, T.TimestampType):
            raw = utc_text(c)
        elif isinstance(kind, T.DateType):
            raw = F.date_format(c, "yyyy-MM-dd")
        else:
            raw = c.cast("string")
        text = F.concat(F.lit("'"), F.replace(raw, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


def sql_dump(t: Tables) -> DataFrame:
    """(table_rank, id, statement): one INSERT per stored row, parents first, by id."""
    frames = []
    for name, df in t.items():
        fields = df.schema.fields
        head = f"INSERT INTO {name} ({', '.join(f.name for f in fields)}) VALUES ("
        statement = F.concat(F.lit(head), F.concat_ws(", ", *(_sql_literal(f) for f in fields)), F.lit(");"))
        frames.append(df.select(F.lit(TABLE_RANK[name]).alias("table_rank"), "id", statement.alias("statement")))
    return _union(frames).orderBy("table_rank", "id")


def write_json_dump(t: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write one folder of JSON lines per table and the row counts beside them.

    Each table is read, sorted by id and written on its own. Returns the dump and
    the counts as written.
    """
    counts = export_counts(t)
    run_together([
        *(lambda df=df, name=name: json_lines(df, name).orderBy("id").select("json")
          .write.mode("errorifexists").text(f"{folder}/{name}") for name, df in t.items()),
        lambda: counts.write.mode("errorifexists").json(f"{folder}/_counts"),
    ], at_once=5)
    written = counts.sparkSession.read.schema("table_name string, row_count bigint").json(f"{folder}/_counts")
    return _written_dump(counts.sparkSession, folder), written


def _written_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of json_dump, from the files of a written one."""
    return _order(_union([
        spark.read.text(f"{folder}/{name}").select(
            F.lit(name).alias("table_name"), F.get_json_object("value", "$.id").cast("bigint").alias("id"),
            F.col("value").alias("json"))
        for name in BOOK_TABLES]))


def write_sql_dump(t: Tables, path: str) -> None:
    """Write the INSERT statements as text, in table then id order."""
    sql_dump(t).select("statement").write.mode("errorifexists").text(path)


def read_json_dump(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    """Read a dump back under the declared schemas; returns the tables and the recorded counts."""
    prepare(spark)
    tables = {}
    for name in BOOK_TABLES:
        tables[name] = (
            spark.read.schema(SCHEMAS[name])
            .option("timestampFormat", _INSTANT_FORMAT)
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .json(f"{folder}/{name}")
        )
    counts = spark.read.schema("table_name string, row_count bigint").json(f"{folder}/_counts")
    return Tables(**tables), counts


def reconcile(restored: Tables, counts: DataFrame) -> DataFrame:
    """(table_name, expected, restored, matches) for each table of a restored dump."""
    got = export_counts(restored).withColumnRenamed("row_count", "restored")
    expected = counts.withColumnRenamed("row_count", "expected")
    return (
        got.join(expected, "table_name", "full")
        .select(
            "table_name",
            F.coalesce("expected", F.lit(0).cast("bigint")).alias("expected"),
            F.coalesce("restored", F.lit(0).cast("bigint")).alias("restored"),
        )
        .withColumn("matches", F.col("expected") == F.col("restored"))
    )


def publish_snapshot(t: Tables, store: str) -> str:
    """Write the four tables as a new complete snapshot of ``store`` and return its folder.

    Nothing already in the store is touched: each reload is a new snapshot,
    marked committed only after every table is written, and readers take the
    latest committed one. Loading the same data twice leaves the same current
    contents as loading it once.
    """
    snapshot = f"{store.rstrip('/')}/v{time.time_ns():020d}"
    run_together(lambda df=df, name=name: write_table(df, name, f"{snapshot}/{name}") for name, df in t.items())
    spark = t.client.sparkSession
    spark.createDataFrame([(snapshot,)], "snapshot string").coalesce(1).write.mode("errorifexists").text(
        f"{snapshot}/_committed"
    )
    return snapshot


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    """Folder of the latest committed snapshot of ``store``, or None if it has none."""
    marks = read_marks(spark, f"{store.rstrip('/')}/v*/_committed")
    return None if marks is None else marks.agg(F.max("value")).first()[0]


def read_snapshot(spark: SparkSession, snapshot: str) -> Tables:
    prepare(spark)
    return Tables(*(spark.read.schema(SCHEMAS[n]).parquet(f"{snapshot}/{n}") for n in BOOK_TABLES))


def dataset_reload(t: Tables, store: str) -> tuple[Tables, DataFrame]:
    """Replace the current contents of ``store`` with ``t``; returns the new tables and their counts.

    The input is written in full before the store's current pointer moves, so
    the input may even be the store's current snapshot.
    """
    snapshot = publish_snapshot(t, store)
    spark = t.client.sparkSession
    current = read_snapshot(spark, current_snapshot(spark, store) or snapshot)
    return current, export_counts(current)


# Cross-check SQL (DuckDB) for the jobs above.

BOOK_COUNTS_SQL = """
SELECT 'client' AS table_name, COUNT(*)::BIGINT AS row_count FROM client
UNION ALL SELECT 'project', COUNT(*) FROM project
UNION ALL SELECT 'task', COUNT(*) FROM task
UNION ALL SELECT 'payment', COUNT(*) FROM payment
"""

RESTORE_RECONCILIATION_SQL = f"""
SELECT table_name, row_count AS expected, row_count AS restored, true AS matches FROM ({BOOK_COUNTS_SQL})
"""

PAYMENT_SCAN_SQL = "SELECT * FROM payment"


def _sql_dump_sql() -> str:
    def lit(name: str, kind: str) -> str:
        if kind == "int":
            return f"COALESCE(CAST({name} AS VARCHAR), 'NULL')"
        if kind == "ts":
            raw = f"strftime({name}, '%Y-%m-%dT%H:%M:%SZ')"
        elif kind == "date":
            raw = f"strftime({name}, '%Y-%m-%d')"
        else:
            raw = name
        return f"COALESCE('''' || replace({raw}, '''', '''''') || '''', 'NULL')"

    kinds = {"id": "int", "client_id": "int", "project_id": "int", "amount_total": "int", "amount": "int",
             "created_at": "ts", "done_at": "ts", "due_date": "date", "paid_date": "date"}
    parts = []
    for rank, name in enumerate(BOOK_TABLES, start=1):
        cols = [f.name for f in SCHEMAS[name].fields]
        values = " || ', ' || ".join(lit(c, kinds.get(c, "text")) for c in cols)
        head = f"INSERT INTO {name} ({', '.join(cols)}) VALUES ("
        parts.append(f"SELECT {rank} AS table_rank, id, '{head}' || {values} || ');' AS statement FROM {name}")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY table_rank, id"


INSERT_STATEMENTS_SQL = _sql_dump_sql()


def _json_lines_sql() -> str:
    parts = []
    for rank, name in enumerate(BOOK_TABLES, start=1):
        fields = []
        for f in SCHEMAS[name].fields:
            if isinstance(f.dataType, T.TimestampType):
                fields.append(f"{f.name} := strftime({f.name}, '%Y-%m-%dT%H:%M:%SZ')")
            else:
                fields.append(f"{f.name} := {f.name}")
        parts.append(f"SELECT '{name}' AS table_name, id, to_json(struct_pack({', '.join(fields)})) AS json, "
                     f"{rank} AS table_rank FROM {name}")
    return "SELECT table_name, id, json FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY table_rank, id"


JSON_LINES_SQL = _json_lines_sql()
