"""The command-line runner lists the jobs and writes a job's result to a new folder."""

import os

import pytest

from quire.__main__ import job_names, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"owed_by_client", "monthly_overview", "payment_stream_balances"} <= set(listed)


def test_writes_a_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "cli-owed")
    main(["owed_by_client", os.path.join(data_dir, "sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns[0] == "client_id" and written.count() >= 1


def test_passes_parameters_on(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    main(["monthly_overview", root, os.path.join(scratch, "cli-july"), "--month", "2026-07"])
    assert spark.read.parquet(os.path.join(scratch, "cli-july")).first().month == "2026-07"
    main(["client_statements", root, os.path.join(scratch, "cli-client"), "--client-id", "1", "--month", "2026-07"])
    lines = spark.read.parquet(os.path.join(scratch, "cli-client")).collect()
    assert {(x.client_id, x.line_date.strftime("%Y-%m")) for x in lines} <= {(1, "2026-07")}
    with pytest.raises(SystemExit):
        main(["owed_by_client", root, "--month", "2026-07"])
