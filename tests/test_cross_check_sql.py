"""Every job with cross-check SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck
from quire import jobs
from quire.cross_checks import CROSS_CHECKS

# Jobs whose result order is part of what they return.
ORDERED = {
    "client_list", "owed_by_client", "clients_in_credit", "client_breakdown", "recent_months",
    "monthly_income_history", "overview_month_history", "tasks_overdue", "tasks_due_today",
    "tasks_in_progress", "tasks_due_soon", "task_list", "payment_list", "project_list", "sql_dump", "json_dump",
}


_CONNECTIONS = {}


def _con(book):
    if book not in _CONNECTIONS:
        _CONNECTIONS[book] = duck(book)
    return _CONNECTIONS[book]


# "odd" holds nulls, redelivered requests and other awkward rows.
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CROSS_CHECKS))
def test_job_matches_cross_check_sql(spark, data_dir, folder, name):
    book = os.path.join(data_dir, folder)
    result = getattr(jobs, name)(spark, book)
    problem = diff(result, _con(book), CROSS_CHECKS[name], ordered=name in ORDERED)
    assert problem is None, problem
