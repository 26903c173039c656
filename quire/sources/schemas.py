"""Declared schemas of the stored book, its older shapes and its request logs.

Every reader in the library goes through these, so nothing is ever inferred
from the files. Columns are listed in physical order, which is also the order
the exports write them in.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CLIENT = _schema(
    ("id", _L), ("name", _S), ("phone", _S), ("note", _S), ("created_at", _TS),
    ("telegram", _S), ("zalo", _S), ("facebook", _S),
)

# repos is stored as the raw JSON text it was written with; readers decode it.
PROJECT = _schema(
    ("id", _L), ("client_id", _L), ("name", _S), ("status", _S), ("amount_total", _L),
    ("note", _S), ("created_at", _TS), ("description", _S), ("repos", _S),
)

TASK = _schema(
    ("id", _L), ("project_id", _L), ("title", _S), ("status", _S), ("due_date", _D),
    ("note", _S), ("created_at", _TS), ("done_at", _TS),
)

PAYMENT = _schema(
    ("id", _L), ("project_id", _L), ("amount", _L), ("paid_date", _D), ("note", _S),
    ("created_at", _TS),
)

# The link table that preceded project.repos.
REPO = _schema(
    ("id", _L), ("project_id", _L), ("url", _S), ("label", _S), ("created_at", _TS),
)

# Projects as they were before the ledger existed, with a running paid total.
PROJECT_LEGACY = _schema(
    ("id", _L), ("client_id", _L), ("name", _S), ("status", _S), ("amount_total", _L),
    ("amount_paid", _L), ("note", _S), ("created_at", _TS),
)

# Clients as they were before the contact channels were added.
CLIENT_LEGACY = _schema(
    ("id", _L), ("name", _S), ("phone", _S), ("note", _S), ("created_at", _TS),
)

PAYMENT_REQUEST = _schema(
    ("seq", _L), ("received_at", _TS), ("project_id", _L), ("amount", _L),
    ("paid_date", _S), ("note", _S),
)

_FIELDS = T.ArrayType(_S)

TASK_CHANGE = _schema(
    ("seq", _L), ("at", _TS), ("op", _S), ("id", _L), ("set_fields", _FIELDS),
    ("title", _S), ("status", _S), ("due_date", _S), ("note", _S), ("project_id", _L),
)

PROJECT_CHANGE = _schema(
    ("seq", _L), ("at", _TS), ("op", _S), ("id", _L), ("set_fields", _FIELDS),
    ("client_id", _L), ("name", _S), ("status", _S), ("amount_total", _L),
    ("description", _S), ("note", _S), ("repos", T.ArrayType(_S)),
)

CLIENT_REQUEST = _schema(
    ("seq", _L), ("at", _TS), ("op", _S), ("id", _L), ("set_fields", _FIELDS),
    ("name", _S), ("phone", _S), ("telegram", _S), ("zalo", _S), ("facebook", _S),
    ("note", _S),
)

# Messages from clients with their line of business.
LABELLED_TEXT = _schema(("id", _L), ("text", _S), ("domain", _S))

SCHEMAS: dict[str, T.StructType] = {
    "client": CLIENT,
    "project": PROJECT,
    "task": TASK,
    "payment": PAYMENT,
    "repo": REPO,
    "project_legacy": PROJECT_LEGACY,
    "client_legacy": CLIENT_LEGACY,
    "payment_request": PAYMENT_REQUEST,
    "task_change": TASK_CHANGE,
    "project_change": PROJECT_CHANGE,
    "client_request": CLIENT_REQUEST,
    "labelled_text": LABELLED_TEXT,
}

# The four stored tables, parent before child.
BOOK_TABLES = ("client", "project", "task", "payment")

# Columns a stored row may never leave empty.
REQUIRED = {
    "client": ("id", "name", "created_at"),
    "project": ("id", "client_id", "name", "status", "amount_total", "created_at"),
    "task": ("id", "title", "status", "created_at"),
    "payment": ("id", "project_id", "amount", "paid_date", "created_at"),
}

# Allowed values of the status columns; the match is exact and case-sensitive.
PROJECT_STATUSES = ("active", "paused", "done", "cancelled")
TASK_STATUSES = ("todo", "doing", "done")

CURRENCY = "VND"
