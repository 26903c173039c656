"""Repository links of projects: decoding, repeats, unnesting and sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.repos import decode_repos, first_repeat


def repos_decode(project: DataFrame) -> DataFrame:
    """(id, repos): the stored JSON text decoded to a list of URL strings."""
    return project.select("id", decode_repos("repos").alias("repos"))


def repos_duplicates(project: DataFrame) -> DataFrame:
    """(id, url) for projects whose list repeats a URL, naming the first repeat."""
    return (
        repos_decode(project)
        .select("id", first_repeat("repos").alias("url"))
        .where(F.col("url").isNotNull())
    )


def repos_unnest(project: DataFrame) -> DataFrame:
    """One row per URL of each project: (project_id, position from 0, url)."""
    return repos_decode(project).select(
        F.col("id").alias("project_id"), F.posexplode("repos").alias("position", "url")
    )


def shared_repos(project: DataFrame) -> DataFrame:
    """URLs listed by two or more distinct projects, with those project ids ascending."""
    pairs = repos_unnest(project).select("url", "project_id").distinct()
    return (
        pairs.groupBy("url")
        .agg(F.count(F.lit(1)).alias("projects"), F.array_sort(F.collect_list("project_id")).alias("project_ids"))
        .where(F.col("projects") >= 2)
    )


# Cross-check SQL (DuckDB) for the jobs above.

def _decoded(select: str) -> str:
    from quire.functions.repos_sql import DECODED_REPOS

    return f"WITH dec AS ({DECODED_REPOS})\n{select}"


REPOS_DECODE_SQL = _decoded("SELECT id, repos FROM dec")

REPOS_DUPLICATES_SQL = _decoded("""
SELECT id, url FROM (
  SELECT id, url, pos, ROW_NUMBER() OVER (PARTITION BY id ORDER BY pos) AS k FROM (
    SELECT id, u.url, u.pos,
           ROW_NUMBER() OVER (PARTITION BY id, u.url ORDER BY u.pos) AS seen
      FROM dec, UNNEST(repos) WITH ORDINALITY AS u(url, pos))
   WHERE seen = 2)
 WHERE k = 1""")

REPOS_UNNEST_SQL = _decoded("""
SELECT id AS project_id, CAST(u.pos - 1 AS INTEGER) AS position, u.url
  FROM dec, UNNEST(repos) WITH ORDINALITY AS u(url, pos)""")

SHARED_REPOS_SQL = _decoded("""
SELECT url, COUNT(*)::BIGINT AS projects, list(id ORDER BY id) AS project_ids FROM (
  SELECT DISTINCT id, u.url FROM dec, UNNEST(repos) AS u(url))
 GROUP BY url HAVING COUNT(*) >= 2""")
