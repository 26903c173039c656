"""Data migrations from the older shapes of the book to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.repos import decode_repos_keep_null, encode_repos
from quire.operators.ledger import project_balances
from quire.sources.schemas import CLIENT, PROJECT
from quire.sources.tables import Tables

# Note written on every opening-balance payment: "balance carried over when the
# payment table was split off; the date is an estimate".
OPENING_BALANCE_NOTE = "Số dư chuyển sang khi tách bảng payment — ngày là ước lượng"

# Current project columns, with repos as a list of URLs.
PROJECT_COLUMNS = tuple(f.name for f in PROJECT.fields)
CLIENT_COLUMNS = tuple(f.name for f in CLIENT.fields)


def opening_balance_backfill(project_legacy: DataFrame) -> DataFrame:
    """One opening payment per legacy project with a positive running paid total.

    The payment is dated by the UTC calendar day the project was created; ids
    are left for the ledger to assign.
    """
    return project_legacy.where(F.col("amount_paid") > 0).select(
        F.col("id").alias("project_id"),
        F.col("amount_paid").alias("amount"),
        F.to_date(F.col("created_at")).alias("paid_date"),
        F.lit(OPENING_BALANCE_NOTE).alias("note"),
    )


def opening_payments(project_legacy: DataFrame) -> DataFrame:
    """The opening payments as ledger rows of a new book.

    There is at most one per project, so it takes the project's id and creation time.
    """
    created = project_legacy.select(F.col("id").alias("project_id"), "created_at")
    return opening_balance_backfill(project_legacy).join(created, "project_id").select(
        F.col("project_id").alias("id"), "project_id", "amount", "paid_date", "note", "created_at")


def repos_collapse(project: DataFrame, repo: DataFrame) -> DataFrame:
    """(id, repos): each project's link URLs in link-id order; null when it has no links."""
    lists = repo.groupBy("project_id").agg(
        F.array_sort(F.collect_list(F.struct("id", "url"))).alias("_links")
    ).select(F.col("project_id").alias("id"), F.col("_links.url").alias("repos"))
    return project.select("id").join(lists, "id", "left")


def schema_upgrade(df: DataFrame, table: str) -> DataFrame:
    """Bring an older-shape project or client frame to the current columns, in order.

    Missing columns are added as null; columns the current schema lacks (such as
    a running paid total) are not carried. Project repos come out as a list.
    """
    if table == "project":
        cols = []
        for name in PROJECT_COLUMNS:
            kind = "array<string>" if name == "repos" else PROJECT[name].dataType.simpleString()
            if name not in df.columns:
                cols.append(F.lit(None).cast(kind).alias(name))
            elif name == "repos" and df.schema["repos"].dataType.simpleString() == "string":
                cols.append(decode_repos_keep_null("repos").alias(name))
            else:
                cols.append(F.col(name).cast(kind).alias(name))
        return df.select(*cols)
    if table == "client":
        return df.select(*(
            F.col(name) if name in df.columns else F.lit(None).cast(CLIENT[name].dataType).alias(name)
            for name in CLIENT_COLUMNS
        ))
    raise ValueError(f"no older shape is known for table {table!r}")


def legacy_migration(project_legacy: DataFrame, repo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(migrated projects, opening payments) from legacy projects and their repo links.

    Projects keep their columns, gain a null description and the repo URLs in
    link-id order (null without links); the running paid total becomes one
    opening payment per project.
    """
    upgraded = schema_upgrade(project_legacy, "project").drop("repos")
    repos = repos_collapse(project_legacy, repo)
    projects = upgraded.join(repos, "id", "left").select(*PROJECT_COLUMNS)
    return projects, opening_balance_backfill(project_legacy)


def stored_projects(projects: DataFrame) -> DataFrame:
    """Migrated projects as the current book stores them: repos as JSON text."""
    return projects.withColumn("repos", encode_repos("repos"))


def listed_projects(stored: DataFrame) -> DataFrame:
    """The reverse of ``stored_projects``."""
    return stored.withColumn("repos", F.from_json("repos", "array<string>"))


def reconcile_upgrade(book: Tables, project_legacy: DataFrame) -> DataFrame:
    """Per migrated project: its figures in the new book beside its old running paid total."""
    before = project_legacy.select("id", F.col("amount_paid").alias("paid_before"))
    client = book.client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return (
        project_balances(listed_projects(book.project), book.payment)
        .join(before, "id")
        .join(client, "client_id", "left")
        .select(
            F.col("id").alias("project_id"), "client_id", "client_name", "paid_before",
            F.col("amount_paid").alias("paid_after"), "outstanding",
            F.coalesce("repos", F.array().cast("array<string>")).alias("repos"),
            (F.col("paid_before") == F.col("amount_paid")).alias("matches"),
        )
    )


# Cross-check SQL (DuckDB) for the jobs above.

OPENING_BALANCE_SQL = """
SELECT id AS project_id, amount_paid AS amount, CAST(timezone('UTC', created_at) AS DATE) AS paid_date,
       'Số dư chuyển sang khi tách bảng payment — ngày là ước lượng' AS note
  FROM project_legacy WHERE amount_paid > 0
"""

REPO_LISTS_SQL = """
SELECT p.id, (SELECT list(r.url ORDER BY r.id) FROM repo r WHERE r.project_id = p.id) AS repos
  FROM project p
"""

UPGRADED_LEGACY_PROJECTS_SQL = """
SELECT id, client_id, name, status, amount_total, note, created_at,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR[]) AS repos
  FROM project_legacy
"""

MIGRATED_LEGACY_PROJECTS_SQL = """
SELECT p.id, p.client_id, p.name, p.status, p.amount_total, p.note, p.created_at,
       CAST(NULL AS VARCHAR) AS description,
       (SELECT list(r.url ORDER BY r.id) FROM repo r WHERE r.project_id = p.id) AS repos
  FROM project_legacy p
"""

UPGRADED_BOOK_SQL = """
SELECT p.id AS project_id, p.client_id, c.name AS client_name, p.amount_paid AS paid_before,
       greatest(p.amount_paid, 0) AS paid_after, p.amount_total - greatest(p.amount_paid, 0) AS outstanding,
       COALESCE((SELECT list(r.url ORDER BY r.id) FROM repo r WHERE r.project_id = p.id), []) AS repos,
       p.amount_paid >= 0 AS matches
  FROM project_legacy p LEFT JOIN client_legacy c ON c.id = p.client_id
"""
