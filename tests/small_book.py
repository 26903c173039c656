"""A small book made up for the tests, built around the cases that balances and dates get wrong.

Client 1 has paid too much for one project, client 2 has a called-off project with money on it,
client 3 has no project. Tasks cycle through statuses and projects, and their due dates run from
a week before to a week after today (2026-08-22 in Asia/Ho_Chi_Minh).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from quire.sources.schemas import CLIENT, PAYMENT, PROJECT, TASK
from quire.sources.tables import Tables

M = 1_000_000
LOADED = datetime(2026, 8, 20, 3, 0, tzinfo=timezone.utc)
TODAY = date(2026, 8, 22)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


CLIENTS = [(i, name, phone, None, LOADED, None, None, None)
           for i, name, phone in [(1, "Hoa", "0900000001"), (2, "Dung", None), (3, "Khoa", "0900000003")]]

PROJECTS = [
    (1, 1, "Paid too much", "active", 10 * M, None, ts("2026-07-31T16:59:59Z"), None, '["https://example.com/one"]'),
    (2, 1, "Partly paid", "paused", 7 * M, None, ts("2026-07-31T17:00:00Z"), None, None),
    (3, 2, "Free of charge", "active", 0, None, ts("2026-08-31T16:59:59Z"), None, '["https://example.com/a","b"]'),
    (4, 2, "Called off", "cancelled", 9 * M, None, ts("2025-12-31T17:00:00Z"), None, None),
]

PAYMENTS = [
    (1, 1, 13 * M, date(2026, 8, 1), None, LOADED),
    (2, 1, -M, date(2026, 8, 1), "typed twice", LOADED),
    (3, 4, 3 * M, date(2025, 12, 31), None, LOADED),
    (4, 1, M, date(2026, 7, 31), None, LOADED),
    (5, 2, 2 * M, TODAY, None, LOADED),
]

TASKS = [
    (i, (1, 1, 1, 2, None)[(i - 1) % 5], f"Task {i}", ("doing", "todo", "todo", "todo", "done")[(i - 1) % 5],
     None if i % 4 == 0 else TODAY + timedelta(days=i - 8), None, LOADED, None)
    for i in range(1, 16)
]


def book(spark, clients=CLIENTS, projects=PROJECTS, tasks=TASKS, payments=PAYMENTS) -> Tables:
    return Tables(
        spark.createDataFrame(list(clients), CLIENT),
        spark.createDataFrame(list(projects), PROJECT),
        spark.createDataFrame(list(tasks), TASK),
        spark.createDataFrame(list(payments), PAYMENT),
    )
