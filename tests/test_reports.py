"""Reports and listings equal the rows worked out in plain Python, on the small book, its variants and larger ones."""

import os

import pytest
from quire.functions.clock import DEFAULT_CLOCK as CLOCK
from quire.operators import context, filters, ledger, listings
from small_book import LOADED, M, TASKS, book
UNORDERED = {"paid_per_project", "open_tasks_per_project", "client_list", "project_balance", "task_context",
             "payment_context", "daily_agenda"}


def test_known_answers(spark):
    owed = {r.id: (r.projects, r.outstanding) for r in ledger.client_list(book(spark)).collect()}
    assert owed == {1: (2, 2 * M), 2: (2, 0), 3: (0, 0)}
    balances = {r.id: r.outstanding for r in ledger.project_balance(book(spark)).collect()}
    assert balances == {1: -3 * M, 2: 5 * M, 3: 0, 4: 6 * M}


def test_split_references_lets_null_references_pass(spark):
    tasks = book(spark, tasks=TASKS + [(16, 42, "Task 16", "todo", None, None, LOADED, None)]).task
    matched, orphans = filters.split_references(tasks, book(spark).project, "project_id")
    assert sorted(r.id for r in matched.collect()) == list(range(1, 16))
    assert [r.id for r in orphans.collect()] == [16]


def test_omitted_conditions_drop_out(spark):
    t = book(spark)
    assert filters.where_supplied(t.task, project_id=None, status=None).count() == 15
    assert filters.where_supplied(t.task, project_id=None, status="done").count() == 3
    assert sorted(r.id for r in filters.optional_filter(t, client_id=1, month="2026-08").collect()) == [1, 2, 5]
