"""Two books compared field by field, against rows worked out in plain Python."""

import os

from pyspark.sql import functions as F

from quire import jobs
from quire.operators.compare import book_compare
from quire.sources.tables import load_tables
from small_book import CLIENTS, LOADED, PAYMENTS, PROJECTS, TASKS, M, book, ts


def test_each_differing_field_once(spark):
    clients = [(1, "hoa", "0900000001", None, LOADED, None, None, None), CLIENTS[1], (9, "", None, None, LOADED, None, None, None)]
    projects = [
        (*PROJECTS[0][:8], '[ "https://example.com/one", 7 ]'),        # the same list, written otherwise
        (*PROJECTS[1][:6], ts("2026-07-31T17:00:01Z"), None, "[]"),    # no list and an empty one are the same
        (*PROJECTS[2][:8], '["b"]'),
        PROJECTS[3],
    ]
    before = book(spark)
    after = book(spark, clients=clients, projects=projects, payments=[*PAYMENTS[:4], (5, 2, M, None, None, LOADED)])
    loaded = "2026-08-20T03:00:00Z"
    expected = {
        ("client", 1, "changed", "name", "Hoa", "hoa"),
        ("client", 3, "removed", "name", "Khoa", None),
        ("client", 3, "removed", "phone", "0900000003", None),
        ("client", 3, "removed", "created_at", loaded, None),
        ("client", 9, "added", "name", None, ""),
        ("client", 9, "added", "created_at", None, loaded),
        ("project", 2, "changed", "created_at", "2026-07-31T17:00:00Z", "2026-07-31T17:00:01Z"),
        ("project", 3, "changed", "repos", '["https://example.com/a","b"]', '["b"]'),
        ("payment", 5, "changed", "amount", "2000000", "1000000"),
        ("payment", 5, "changed", "paid_date", "2026-08-22", None),
    }
    found = book_compare(before, after)
    assert found.columns == ["table_name", "id", "change", "column_name", "before", "after"]
    rows = [tuple(x) for x in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)

    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(x) for x in book_compare(after, before).collect()} == {
        (t, i, swapped[c], name, b, a) for t, i, c, name, a, b in expected}
    assert book_compare(before, before).isEmpty()


def test_an_empty_book_gains_everything(spark):
    empty = book(spark, clients=[], projects=[], tasks=[], payments=[])
    found = book_compare(empty, book(spark)).groupBy("table_name").agg(F.count_distinct("id")).collect()
    assert dict(map(tuple, found)) == {
        "client": len(CLIENTS), "project": len(PROJECTS), "task": len(TASKS), "payment": len(PAYMENTS)}


def test_waiting_requests_and_backups(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    waiting = jobs.book_compare(spark, root)
    assert waiting.count() == waiting.select("table_name", "id", "column_name").distinct().count() > 0
    store = f"{scratch}/compared"
    jobs.book_catch_up(spark, root, store, ["2026-08-21T18:30:00Z"])
    assert jobs.book_compare(spark, root, backup=root).isEmpty()
    since = jobs.book_compare(spark, root, backup=store)
    added = since.where("change = 'removed' AND table_name = 'payment'").select("id").distinct().count()
    assert added == load_tables(spark, jobs.catch_up.current_book(spark, store)).payment.count() - load_tables(
        spark, root).payment.count()
