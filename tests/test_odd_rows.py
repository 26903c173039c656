"""Every job runs over the book copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from quire import jobs
from quire.cross_checks import CROSS_CHECKS

# Jobs without cross-check SQL; the others are compared on these rows in test_cross_check_sql.
NAMES = sorted({"paying_clients_per_month_approx", "payment_amount_quantiles", "json_dump",
                "task_changes_apply", "project_changes_apply", "client_requests_apply"} - set(CROSS_CHECKS))


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_rows(spark, data_dir, name):
    result = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    result.collect()
