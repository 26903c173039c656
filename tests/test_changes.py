"""Bulk changes: patch semantics, done_at rules, id allocation and validation."""

import random
from datetime import date, timedelta, timezone

import pytest

from small_book import LOADED, M, book, ts
from quire.functions.clock import Clock
from quire.operators import changes
from quire.sources.schemas import CLIENT_REQUEST, PAYMENT_REQUEST, PROJECT_CHANGE, TASK_CHANGE

CLOCK = Clock.at("2026-08-21T18:30:00Z")
AT = ts("2026-08-21T10:00:00Z")


@pytest.fixture(scope="module")
def t(spark):
    return book(spark)


def task_req(spark, *rows):
    """rows: (seq, op, id, set_fields, title, status, due_date, note, project_id)."""
    full = [(s, AT + timedelta(minutes=s), op, i, f, ti, st, d, n, p) for s, op, i, f, ti, st, d, n, p in rows]
    return spark.createDataFrame(full, TASK_CHANGE)


def by_id(df):
    return {r.id: r for r in df.collect()}


def test_task_done_keeps_done_tasks_untouched(spark, t):
    req = task_req(spark, (1, "done", 5, [], None, None, None, None, None),
                   (2, "done", 1, [], None, None, None, None, None),
                   (3, "done", 1, [], None, None, None, None, None),
                   (4, "done", 99, [], None, None, None, None, None))
    change = changes.task_done(t, req, CLOCK)
    rows = by_id(change.report)
    assert rows[5].status == "done" and rows[5].done_at is None
    assert rows[1].status == "done" and rows[1].done_at is not None
    assert [(r.seq, r.error) for r in change.rejects.collect()] == [(4, "unknown_task")]
    again = changes.task_done(t.with_table("task", change.table), req, CLOCK)
    assert sorted(again.table.collect()) == sorted(change.table.collect())


def test_task_update_sets_done_at_from_status(spark, t):
    req = task_req(spark, (1, "update", 5, ["status"], None, "done", None, None, None),
                   (2, "update", 1, ["status"], None, "todo", None, None, None),
                   (3, "update", 2, ["note"], None, None, None, "waiting", None))
    rows = by_id(changes.task_update(t, req, CLOCK).report)
    assert rows[5].done_at.replace(tzinfo=timezone.utc) == CLOCK.now
    assert rows[1].status == "todo" and rows[1].done_at is None
    assert rows[2].note == "waiting" and rows[2].status == "todo"


def test_patch_omits_clears_or_rejects(spark, t):
    req = task_req(spark, (1, "update", 3, ["title"], "Renamed", None, None, None, None),
                   (2, "update", 4, ["note", "project_id"], None, None, None, None, None),
                   (3, "update", 10, [], None, None, None, None, None))
    change = changes.task_update(t, req, CLOCK)
    rows = by_id(change.report)
    assert rows[3].title == "Renamed" and rows[3].project_id == 1
    assert rows[4].note is None and rows[4].project_id is None
    assert [(r.seq, r.error) for r in change.rejects.collect()] == [(3, "empty_patch")]


def test_task_update_checks_in_order(spark, t):
    req = task_req(spark, (1, "update", 1, ["title"], "  ", None, None, None, None),
                   (2, "update", 1, ["status"], None, "Done", None, None, None),
                   (3, "update", 1, ["due_date"], None, None, "2026-02-31", None, None),
                   (4, "update", 1, ["due_date"], None, None, "2026-2-3", None, None),
                   (5, "update", 1, ["project_id"], None, None, None, None, 77),
                   (6, "update", 77, ["note"], None, None, None, "x", None))
    errors = dict((r.seq, r.error) for r in changes.task_update(t, req, CLOCK).rejects.collect())
    assert errors == {1: "blank_title", 2: "bad_status", 3: "bad_date", 4: "bad_date", 5: "unknown_project",
                      6: "unknown_task"}


def test_task_add_allocates_ids_and_never_sets_done_at(spark, t):
    req = task_req(spark, (10, "add", None, ["title", "status"], "A", "done", None, None, None),
                   (11, "add", None, ["title"], " ", None, None, None, None),
                   (12, "add", None, ["title", "project_id", "due_date"], "B", None, "2026-09-01", None, 3),
                   (13, "add", None, ["title", "project_id"], "C", None, None, None, 42))
    report = {r.seq: r for r in changes.task_add(t, req, CLOCK).report.collect()}
    assert (report[10].id, report[10].status, report[10].done_at) == (16, "done", None)
    assert report[11].error == "blank_title" and report[11].id is None
    assert (report[12].id, report[12].status, report[12].due_date) == (17, "todo", date(2026, 9, 1))
    assert report[13].error == "unknown_project"


def test_payment_requests_apply(spark, t):
    req = spark.createDataFrame([
        (1, LOADED, 1, 5 * M, None, None),
        (2, LOADED, 1, 5 * M, None, None),
        (2, LOADED, 1, 5 * M, None, None),
        (3, LOADED, 99, 0, None, None),
        (4, LOADED, 2, 0, None, None),
        (5, LOADED, 2, M, "2026-02-31", None),
        (6, LOADED, 3, -M, "2026-08-01", "reversal"),
    ], PAYMENT_REQUEST)
    change = changes.payment_requests_apply(t, req, CLOCK)
    report = {r.seq: r for r in change.report.collect()}
    assert (report[1].payment_id, report[1].paid_date, report[1].outstanding_after) == (6, date(2026, 8, 22), -8 * M)
    assert (report[2].payment_id, report[2].outstanding_after) == (7, -13 * M)
    assert report[3].error == "unknown_project" and report[4].error == "zero_amount"
    assert report[5].error == "bad_date"
    assert (report[6].payment_id, report[6].outstanding_after) == (8, M)
    assert change.table.count() == 8


def test_project_add_and_update(spark, t):
    req = spark.createDataFrame([
        (1, AT, "add", None, ["name"], 1, "New", None, None, None, None, None),
        (2, AT, "add", None, ["name", "repos"], 1, "Dup", None, None, None, None, ["a", "b", "b", "a"]),
        (3, AT, "add", None, ["name"], 42, "Nobody's", None, None, None, None, None),
        (4, AT, "add", None, ["name", "amount_total"], 1, "Neg", None, -1, None, None, None),
        (5, AT, "update", 1, ["repos", "status"], None, None, None, None, None, None, []),
        (6, AT, "update", 2, ["status"], None, None, "closed", None, None, None, None),
        (7, AT, "update", 3, ["description", "status"], None, None, None, None, "Scope", None, None),
    ], PROJECT_CHANGE)
    added = {r.seq: r for r in changes.project_add(t, req, CLOCK).report.collect()}
    assert (added[1].id, added[1].project_status, added[1].amount_total) == (5, "active", 0)
    assert added[2].error == "duplicate_url"
    assert added[3].error == "unknown_client" and added[4].error == "negative_price"
    upd = changes.project_update(t, req)
    rows = by_id(upd.report)
    assert rows[1].repos == [] and rows[1].status == "active"
    assert rows[3].description == "Scope" and rows[3].status == "active"
    assert [(r.seq, r.error) for r in upd.rejects.collect()] == [(6, "bad_status")]


def test_client_add_and_update(spark, t):
    req = spark.createDataFrame([
        (1, AT, "add", None, ["name"], "Hoa", None, None, None, None, None),
        (2, AT, "add", None, ["name"], "  ", None, None, None, None, None),
        (3, AT, "update", 1, ["phone"], None, None, None, None, None, None),
        (4, AT, "update", 1, ["phone", "zalo"], None, "0999", None, None, None, None),
        (5, AT, "update", 3, [], None, None, None, None, None, None),
        (6, AT, "update", 44, ["note"], None, None, None, None, None, "hi"),
    ], CLIENT_REQUEST)
    added = {r.seq: r for r in changes.client_add(t, req, CLOCK).report.collect()}
    assert (added[1].id, added[1].name) == (4, "Hoa") and added[2].error == "missing_name"
    upd = changes.client_update(t, req)
    row = by_id(upd.report)[1]
    assert (row.phone, row.zalo, row.name) == ("0999", None, "Hoa")
    assert sorted((r.seq, r.error) for r in upd.rejects.collect()) == [(5, "empty_patch"), (6, "unknown_client")]


def replay_one_at_a_time(tasks, log):
    """Brute force: apply each request in seq order to a dict of task states."""
    state = {r["id"]: dict(r) for r in tasks}
    touched = set()
    for req in sorted(log, key=lambda r: r["seq"]):
        task = state.get(req["id"])
        if task is None:
            continue
        if req["op"] == "done":
            touched.add(req["id"])
            if task["status"] != "done":
                task["status"], task["done_at"] = "done", req["at"]
            continue
        fields = req["set_fields"]
        if not fields or ("status" in fields and req["status"] not in ("todo", "doing", "done")):
            continue
        touched.add(req["id"])
        for f in fields:
            task[f] = req[f]
        if "status" in fields:
            task["done_at"] = req["at"] if req["status"] == "done" else None
    return {i: state[i] for i in touched}


def test_log_replay_equals_one_at_a_time(spark, t):
    rng = random.Random(7)
    statuses = ["todo", "doing", "done", "finished"]
    log = []
    for seq in rng.sample(range(1, 10_000), 400):
        op = rng.choice(["update", "update", "done"])
        task_id = rng.choice([1, 2, 5, 8, 8, 8, 14, 99])
        fields = [] if op == "done" else rng.sample(["status", "note"], rng.randint(0, 2))
        log.append({"seq": seq, "at": AT + timedelta(seconds=seq), "op": op, "id": task_id,
                    "set_fields": fields, "title": None, "status": rng.choice(statuses),
                    "due_date": None, "note": f"n{seq}", "project_id": None})
    df = spark.createDataFrame([tuple(r[f.name] for f in TASK_CHANGE.fields) for r in log], TASK_CHANGE)
    got = by_id(changes.task_log_replay(t.task, df))
    expected = replay_one_at_a_time([r.asDict() for r in t.task.collect()], log)
    assert set(got) == set(expected)
    for i, want in expected.items():
        row = got[i]
        assert (row.status, row.note) == (want["status"], want["note"]), i
        at = row.done_at.replace(tzinfo=timezone.utc) if row.done_at else None
        assert at == want["done_at"], i


def test_task_changes_apply_sees_earlier_adds(spark, t):
    req = task_req(spark, (1, "add", None, ["title"], "Fresh", None, None, None, None),
                   (2, "update", 16, ["status"], None, "doing", None, None, None),
                   (3, "update", 17, ["status"], None, "doing", None, None, None),
                   (4, "add", None, ["title"], "Later", None, None, None, None),
                   (5, "done", 16, [], None, None, None, None, None),
                   (6, "update", 17, ["note"], None, None, None, "later", None))
    change = changes.task_changes_apply(t, req, CLOCK)
    report = {r.seq: (r.status, r.error) for r in change.report.collect()}
    assert report == {1: ("added", None), 2: ("applied", None), 3: ("rejected", "unknown_task"),
                      4: ("added", None), 5: ("applied", None), 6: ("applied", None)}
    rows = by_id(change.table)
    assert rows[16].status == "done" and rows[17].status == "todo" and len(rows) == 17
    assert rows[17].note == "later"


def test_validate_rows_for_each_request_table(spark):
    clients = spark.createDataFrame([
        (1, AT, "add", None, ["name"], "  ", None, None, None, None, None),
        (2, AT, "add", None, ["name"], "Hà", None, None, None, None, None),
    ], CLIENT_REQUEST)
    assert sorted((r.seq, r.error) for r in changes.validate_rows(clients, "client").collect()) == [
        (1, "missing_name"), (2, None)]
    projects = spark.createDataFrame([
        (1, AT, "add", None, ["name", "amount_total"], 1, "P", None, -5, None, None, None),
        (2, AT, "add", None, ["name", "repos"], 1, "P", None, None, None, None, ["x", "x"]),
    ], PROJECT_CHANGE)
    assert sorted((r.seq, r.error) for r in changes.validate_rows(projects, "project").collect()) == [
        (1, "negative_price"), (2, "duplicate_url")]
    payments = spark.createDataFrame([
        (1, LOADED, None, 5, None, None), (2, LOADED, 1, 5, "22/08/2026", None), (3, LOADED, 1, 0, None, None),
        (4, LOADED, 1, 5, "2026-08-22", None),
    ], PAYMENT_REQUEST)
    assert sorted((r.seq, r.error) for r in changes.validate_rows(payments, "payment").collect()) == [
        (1, "missing_field"), (2, "bad_date"), (3, "zero_amount"), (4, None)]


def test_project_changes_apply_sees_earlier_adds(spark, t):
    req = spark.createDataFrame([
        (1, AT, "add", None, ["name"], 2, "Fresh", None, None, None, None, None),
        (2, AT, "update", 5, ["status", "amount_total"], None, None, "paused", 9, None, None, None),
        (3, AT, "update", 6, ["note"], None, None, None, None, None, "early", None),
        (4, AT, "add", None, ["name", "repos"], 2, "Later", None, None, None, None, ["u"]),
        (5, AT, "update", 6, ["repos"], None, None, None, None, None, None, ["v", "w"]),
    ], PROJECT_CHANGE)
    change = changes.project_changes_apply(t, req, CLOCK)
    report = {r.seq: (r.status, r.error) for r in change.report.collect()}
    assert report == {1: ("added", None), 2: ("updated", None), 3: ("rejected", "unknown_project"),
                      4: ("added", None), 5: ("updated", None)}
    rows = by_id(change.table)
    assert (rows[5].status, rows[5].amount_total, rows[5].client_id) == ("paused", 9, 2)
    assert rows[6].repos == '["v","w"]' and rows[6].note is None
    assert rows[1].repos == '["https://example.com/one"]'


def test_client_requests_apply_sees_earlier_adds(spark, t):
    req = spark.createDataFrame([
        (1, AT, "add", None, ["name", "phone"], "Hà", "0900", None, None, None, None),
        (2, AT, "update", 4, ["phone"], None, None, None, None, None, None),
        (3, AT, "update", 5, ["note"], None, None, None, None, None, "x"),
        (4, AT, "add", None, ["name"], "Bình", None, None, None, None, None),
    ], CLIENT_REQUEST)
    change = changes.client_requests_apply(t, req, CLOCK)
    report = {r.seq: (r.status, r.error) for r in change.report.collect()}
    assert report == {1: ("added", None), 2: ("updated", None), 3: ("rejected", "unknown_client"),
                      4: ("added", None)}
    rows = by_id(change.table)
    assert rows[4].name == "Hà" and rows[4].phone is None and rows[5].name == "Bình"


def test_replay_changes_for_each_table(spark, t):
    clients = spark.createDataFrame([
        (1, AT, "update", 2, ["phone"], None, "0111", None, None, None, None),
        (2, AT, "update", 2, ["phone"], None, "0222", None, None, None, None),
        (3, AT, "update", 9, ["phone"], None, "0333", None, None, None, None),
    ], CLIENT_REQUEST)
    assert [(r.id, r.phone) for r in changes.replay_changes(t, "client", clients).collect()] == [(2, "0222")]
    projects = spark.createDataFrame([
        (1, AT, "update", 4, ["status"], None, None, "cancelled", None, None, None, None),
        (2, AT, "update", 4, ["status"], None, None, "closed", None, None, None, None),
    ], PROJECT_CHANGE)
    rows = changes.replay_changes(t, "project", projects).collect()
    assert [(r.id, r.status, r.repos) for r in rows] == [(4, "cancelled", None)]
