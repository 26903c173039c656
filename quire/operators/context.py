"""Rows with the names of what they belong to: tasks and payments in context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import Tables

TASK_COLUMNS = ("id", "title", "status", "due_date", "note", "project_id", "project_name", "client_name")
PAYMENT_COLUMNS = ("id", "amount", "paid_date", "note", "project_id", "project_name", "client_name")


def _project_names(t: Tables, how: str) -> DataFrame:
    """(project_id, project_name, client_id, client_name) for every project."""
    client = t.client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return t.project.select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"), "client_id"
    ).join(client, "client_id", how)


def task_context_full(t: Tables, task: DataFrame | None = None) -> DataFrame:
    """Tasks with project and client names plus the project's client_id (for filtering)."""
    task = t.task if task is None else task
    return task.join(_project_names(t, "left"), "project_id", "left")


def task_context(t: Tables, task: DataFrame | None = None) -> DataFrame:
    """Every task with its project and client names; personal tasks keep null names."""
    return task_context_full(t, task).select(*TASK_COLUMNS)


def payment_context_full(t: Tables, payment: DataFrame | None = None) -> DataFrame:
    payment = t.payment if payment is None else payment
    return payment.join(_project_names(t, "inner"), "project_id", "inner")


def payment_context(t: Tables, payment: DataFrame | None = None) -> DataFrame:
    """Payments whose project and client exist, with their names."""
    return payment_context_full(t, payment).select(*PAYMENT_COLUMNS)
