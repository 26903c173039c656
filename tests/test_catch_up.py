"""A kept book: runs take what came in since the last one, and count once however often they are repeated."""

import os

import pytest
from pyspark.sql import functions as F

from quire import jobs
from quire.__main__ import main
from quire.functions.clock import Clock
from quire.plans import catch_up
from quire.sources.tables import load_tables, read_table

FIRST, SECOND = "2026-07-31T17:00:00Z", "2026-08-21T18:30:00Z"


def test_runs_apply_every_request_once(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.001"), f"{scratch}/kept"
    runs = jobs.book_catch_up(spark, root, store)
    found = {(x.run_at, x.log): tuple(x)[2:] for x in runs.collect()}
    assert len(found) == 8
    for log in catch_up.LOGS:
        requests = read_table(spark, root, log).select("seq").distinct().count()
        assert sum(applied + rejected for (_, name), (applied, rejected, _) in found.items() if name == log) == requests
    book = catch_up.current_book(spark, store)
    assert load_tables(spark, book).task.count() == found[max(found)[0], "task_change"][2]
    rejects = spark.read.parquet(f"{book}/rejects/*")
    assert rejects.columns == ["run_at", "log", "seq", "error"]

    again = {(x.run_at, x.log): tuple(x)[2:] for x in jobs.book_catch_up(spark, root, store).collect()}
    assert again == found and catch_up.current_book(spark, store) == book
    with pytest.raises(ValueError):
        catch_up.catch_up(spark, root, store, Clock.at("2026-08-01T00:00:00Z"))


def test_a_broken_run_is_repeated(spark, data_dir, scratch, monkeypatch):
    root, store = os.path.join(data_dir, "sf0.001"), f"{scratch}/broken"

    def fail(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setitem(catch_up.LOGS, "task_change", ("task", fail))
        with pytest.raises(RuntimeError):
            catch_up.catch_up(spark, root, store, Clock.at(FIRST))
    assert catch_up.current_book(spark, store) == store
    report = catch_up.catch_up(spark, root, store, Clock.at(FIRST)).collect()
    whole = catch_up.catch_up(spark, root, f"{scratch}/whole", Clock.at(FIRST)).collect()
    assert sorted(report) == sorted(whole)


def test_later_jobs_read_the_kept_book(spark, data_dir, scratch):
    root, store = os.path.join(data_dir, "sf0.001"), f"{scratch}/from-shell"
    main(["book_catch_up", root, f"{scratch}/report", "--store", store, "--now", SECOND])
    main(["payment_list", store, f"{scratch}/payments", "--limit", "200", "--now", SECOND])
    top = load_tables(spark, root).payment.agg(F.max("id")).first()[0]
    assert spark.read.parquet(f"{scratch}/payments").filter(F.col("id") > top).count() > 0
