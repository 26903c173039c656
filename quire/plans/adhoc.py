"""Read-only ad-hoc SQL over the four stored tables.

Comments and one trailing ``;`` are set aside; what is left must start with SELECT or WITH. Spark then
analyses it as a query named in a WITH clause, which runs nothing and admits no writes or session
commands. The analysed plan shows what the query would do beyond reading: pass rows to an outside program or
call Java methods. Either is refused, wherever it stands; text in quotes is only text. Mistakes
in a query surface as Spark's own errors. Parameters bind to ``?`` by position. Views
of the caller that bear the tables' names stay as they are. This is a guard against accidents, not a sandbox.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quire.functions.repos import decode_repos
from quire.sources.tables import Tables

PREVIEW_ROWS = 200

#: What may hold a semicolon or a comment sign without being one, and comments, which may hold others. Hints are no comments.
_QUOTED_OR_COMMENT = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*(?!\+)(?:/\*.*?\*/|(?!\*/).)*\*/""", re.DOTALL)
#: Nodes of an analysed plan that do more than read tables.
REFUSED_NODES = {"ScriptTransformation": "pass rows to a program", "CallMethodViaReflection": "call Java methods",
                 "TryReflect": "call Java methods"}


class QueryRefused(ValueError):
    """The text is not a single read-only query; nothing was run."""


@contextmanager
def registered_views(spark: SparkSession, t: Tables) -> Iterator[None]:
    """Temp views client, project (repos as array<string>), task and payment, for as long as the block runs.

    Views of the caller with these names are put back afterwards.
    """
    own = {x.name: spark.table(x.name) for x in spark.catalog.listTables() if x.isTemporary}
    for name, df in t.items():
        if name == "project":
            df = df.withColumn("repos", decode_repos("repos"))
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name, _ in t.items():
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def single_query(sql: str) -> str:
    """The text without comments and its last ``;``; raise QueryRefused unless one SELECT or WITH is left."""
    text = _QUOTED_OR_COMMENT.sub(lambda m: " " if m[0].startswith(("--", "/*")) else m[0], sql).strip()
    text = text.removesuffix(";").rstrip()
    if not re.match(r"(?:select|with)\b", text, re.IGNORECASE):
        raise QueryRefused("a query starts with SELECT or WITH")
    if ";" in _QUOTED_OR_COMMENT.sub("", text):
        raise QueryRefused("only a single query is allowed")
    return text


def _nodes(node) -> Iterator[str]:
    """The class name of every operator and expression of an analysed plan, those of subqueries included."""
    yield node.getClass().getSimpleName()
    parts = [node.children()]
    if hasattr(node, "subqueries") and node.getClass().getName().startswith("org.apache.spark.sql.catalyst.plans"):
        parts += [node.expressions(), node.subqueries(), node.innerChildren()]
    for part in parts:
        items = part.iterator()
        while items.hasNext():
            yield from _nodes(items.next())


def adhoc_sql(spark: SparkSession, t: Tables, sql: str, params: Sequence[object] | None = None) -> DataFrame:
    """Run one read-only query with positional parameters; raise QueryRefused otherwise."""
    args, body = list(params or []) or None, single_query(sql)
    with registered_views(spark, t):
        try:
            asked = spark.sql(f"WITH asked AS (\n{body}\n) SELECT * FROM asked", args=args)
        except ParseException as error:
            if _is_command(spark, body):
                raise QueryRefused("only a query is allowed") from error
            raise
        for name in _nodes(asked._jdf.queryExecution().analyzed()):
            if name in REFUSED_NODES:
                raise QueryRefused(f"a query cannot {REFUSED_NODES[name]}")
        return spark.sql(body, args=args)


def _is_command(spark: SparkSession, sql: str) -> bool:
    """Whether a text that is no query is a complete statement of another kind, or none at all."""
    try:
        spark.sql(f"EXPLAIN {sql}")
    except ParseException as error:
        return "end of input" in str(error)
    except AnalysisException:
        return True
    return True


@dataclass(frozen=True)
class Preview:
    columns: list[str]
    row_count: int
    truncated: bool
    rows: DataFrame


def preview(result: DataFrame, limit: int = PREVIEW_ROWS) -> Preview:
    """The first ``limit`` rows of a result, with the full count; exactly ``limit`` is not truncated."""
    count = result.count()
    return Preview(result.columns, count, count > limit, result.limit(limit))


def preview_summary(spark: SparkSession, result: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """One row: row_count, truncated, shown and columns of a result capped for display."""
    p = preview(result, limit)
    schema = T.StructType([
        T.StructField("row_count", T.LongType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("shown", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
    ])
    return spark.createDataFrame([(p.row_count, p.truncated, min(p.row_count, limit), p.columns)], schema)


# Cross-check SQL (DuckDB) for the bundled examples.

PROJECTS_BY_STATUS_SQL = "SELECT status, COUNT(*)::BIGINT AS n FROM project GROUP BY status"

CLIENT_PREVIEW_SQL = """
SELECT COUNT(*)::BIGINT AS row_count, COUNT(*) > 200 AS truncated, LEAST(COUNT(*), 200)::BIGINT AS shown,
       ['id', 'name'] AS columns
  FROM client
"""
