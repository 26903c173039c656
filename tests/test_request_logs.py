"""The four request logs applied in one run: later logs see what earlier ones added."""

import glob
import os

from quire import jobs
from quire.sources.schemas import SCHEMAS
from quire.sources.storage import shared_root
from quire.sources.tables import load_tables
from small_book import LOADED, M, book

# Requests made up for the test. The book ends with client 3, project 4, task 15 and payment 5.
LOGS = {
    "client_request": [
        (1, LOADED, "add", None, ["name"], "Lan", None, None, None, None, None),
        (2, LOADED, "update", 4, ["name"], "Lan Anh", None, None, None, None, None),
        (3, LOADED, "add", None, ["name"], " ", None, None, None, None, None),
    ],
    "project_change": [
        (1, LOADED, "add", None, ["name", "amount_total"], 4, "Shop", None, 5 * M, None, None, None),
        (2, LOADED, "update", 4, ["status"], None, None, "active", None, None, None, None),
        (3, LOADED, "add", None, ["name"], 99, "Nobody's", None, None, None, None, None),
    ],
    "task_change": [
        (1, LOADED, "add", None, ["title", "project_id"], "Design", None, None, None, 5),
        (2, LOADED, "add", None, ["title", "project_id"], "Build", None, None, None, 5),
        (3, LOADED, "done", 16, [], None, None, None, None, None),
    ],
    "payment_request": [
        (1, LOADED, 5, 2 * M, None, None),
        (1, LOADED, 5, 2 * M, None, None),
        (2, LOADED, 5, 0, None, None),
    ],
}


def test_later_logs_see_earlier_ones(spark, scratch):
    root = os.path.join(scratch, "logged-book")
    for name, df in book(spark).items():
        df.write.parquet(f"{root}/{name}.parquet")
    for name, rows in LOGS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    found = {r.id: tuple(r)[1:] for r in jobs.request_logs_apply(spark, root).collect()}
    assert found[3] == ("Khoa", 0, 0, 0)
    assert found[4] == ("Lan Anh", 1, 1, 3 * M)
    assert found[1][1:] == (2, 12, (10 - 13) * M + (7 - 2) * M)     # overpaid one project, owes for the other
    assert found[2][1::2] == (2, 9 * M - 3 * M)

    run = max(glob.glob(shared_root(spark).replace("file:", "") + "/quire-runs/request_logs_apply/*"))
    assert [df.count() for _, df in load_tables(spark, run).items()] == [4, 5, 17, 6]
    rejects = {tuple(r) for r in spark.read.parquet(*glob.glob(f"{run}/rejects/*")).collect()}
    assert rejects == {("client_request", 3, "missing_name"), ("project_change", 3, "unknown_client"),
                       ("payment_request", 2, "zero_amount")}
