"""Repos decoding, exports that keep stored text exactly, and their round trip."""

import os

import pytest

from small_book import CLIENTS, LOADED, PROJECTS, book, ts
from quire.functions.repos import decode_repos, decode_repos_keep_null, first_repeat
from quire.sources import export


def test_repos_decoding_rules(spark):
    raw = ['["a",7,null]', '["a', '{"a":1}', '', None, '["https:\\/\\/x", "b", ["c"], "b"]', '[ ]']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "id long, raw string")
    got = {r.id: (r.d, r.k) for r in df.select(
        "id", decode_repos("raw").alias("d"), decode_repos_keep_null("raw").alias("k")).collect()}
    assert got[0] == (["a"], ["a"])
    assert got[1][0] == [] and got[2][0] == [] and got[3][0] == []
    assert got[4] == ([], None)
    assert got[5][0] == ["https://x", "b", "b"]
    assert got[6][0] == []


@pytest.mark.parametrize("raw,urls", [
    ('["a"] x', []), ('["a"]]', []), ('["a"],["b"]', []), ('["a"]} ', []), (' ["a"] ', ["a"]), ("[[]]", []),
])
def test_text_after_the_list_makes_it_malformed(spark, raw, urls):
    assert spark.createDataFrame([(raw,)], "raw string").select(decode_repos("raw")).first()[0] == urls


def test_first_repeat_is_exact_and_positional(spark):
    df = spark.createDataFrame([(["a", "b", "b", "a"],), (["A", "a"],), ([],)], "urls array<string>")
    assert [r.r for r in df.select(first_repeat("urls").alias("r")).collect()] == ["b", None, None]


# A note made up for the tests, holding a quote, a backslash, a newline, a tab and accents.
TRICKY = "Khách nói: it's \"done\"\\ok\nxong\tnhé"


@pytest.fixture(scope="module")
def tricky(spark):
    clients = CLIENTS + [(7, "Ngọc  ", None, TRICKY, LOADED, None, None, None)]
    projects = PROJECTS + [(9, 7, "O'Brien", "active", 1, None, ts("2026-08-01T00:00:00Z"), None,
                            '["a","b"]')]
    return book(spark, clients=clients, projects=projects)


def test_sql_dump_doubles_quotes_only(tricky):
    rows = {(r.table_rank, r.id): r.statement for r in export.sql_dump(tricky).collect()}
    client = rows[(1, 7)]
    assert client.startswith("INSERT INTO client (id, name, phone, note, created_at, telegram, zalo, facebook) VALUES (")
    assert "'Khách nói: it''s \"done\"\\ok\nxong\tnhé'" in client
    assert "'2026-08-20T03:00:00Z', NULL, NULL, NULL);" in client
    assert "'O''Brien'" in rows[(2, 9)] and "'[\"a\",\"b\"]'" in rows[(2, 9)]
    assert rows[(4, 1)] == ("INSERT INTO payment (id, project_id, amount, paid_date, note, created_at) "
                            "VALUES (1, 1, 13000000, '2026-08-01', NULL, '2026-08-20T03:00:00Z');")


def test_json_dump_keeps_nulls_and_text(tricky):
    import json

    rows = {(r.table_name, r.id): json.loads(r.json) for r in export.json_dump(tricky).collect()}
    client = rows[("client", 7)]
    assert list(client) == ["id", "name", "phone", "note", "created_at", "telegram", "zalo", "facebook"]
    assert client["note"] == TRICKY and client["name"] == "Ngọc  " and client["phone"] is None
    assert client["created_at"] == "2026-08-20T03:00:00Z"
    assert rows[("project", 9)]["repos"] == '["a","b"]'
    assert rows[("project", 2)]["repos"] is None
    assert rows[("payment", 1)]["paid_date"] == "2026-08-01"
    order = [(r.table_name, r.id) for r in export.json_dump(tricky).collect()]
    assert order[0] == ("client", 1) and order[-1] == ("payment", 5)


def test_json_dump_round_trip(spark, tricky, scratch):
    folder = os.path.join(scratch, "dump-round-trip")
    export.write_json_dump(tricky, folder)
    restored, counts = export.read_json_dump(spark, folder)
    for name, df in tricky.items():
        assert sorted(restored.get(name).collect()) == sorted(df.collect()), name
        assert restored.get(name).schema == df.schema
    assert all(r.matches for r in export.reconcile(restored, counts).collect())


def test_reload_twice_equals_once(spark, tricky, scratch):
    store = os.path.join(scratch, "store")
    first, _ = export.dataset_reload(tricky, store)
    second, counts = export.dataset_reload(first, store)
    for name, df in tricky.items():
        assert sorted(second.get(name).collect()) == sorted(df.collect())
    assert dict((r.table_name, r.row_count) for r in counts.collect())["client"] == 4


def test_sql_dump_job_writes_statements_in_order(spark, data_dir):
    import glob

    from quire import jobs
    from quire.sources.storage import shared_root

    runs = shared_root(spark).replace("file:", "") + "/quire-runs/sql_dump/*"
    before = set(glob.glob(runs))
    statements = [r.statement for r in jobs.sql_dump(spark, os.path.join(data_dir, "sf0.1")).collect()]
    (folder,) = set(glob.glob(runs)) - before
    parts = sorted(glob.glob(f"{folder}/part-*"))
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert text == "".join(s + "\n" for s in statements)
    assert statements[0].startswith("INSERT INTO client ") and statements[-1].startswith("INSERT INTO payment ")


def test_json_dump_job_writes_each_table_in_id_order(spark, data_dir):
    import glob
    import json

    from quire import jobs
    from quire.sources.storage import shared_root

    runs = shared_root(spark).replace("file:", "") + "/quire-runs/json_dump/*"
    before = set(glob.glob(runs))
    dump = jobs.json_dump(spark, os.path.join(data_dir, "sf0.1")).collect()
    (folder,) = set(glob.glob(runs)) - before
    for name in ("client", "project", "task", "payment"):
        lines = [line for p in sorted(glob.glob(f"{folder}/{name}/part-*"))
                 for line in open(p, encoding="utf-8").read().split("\n") if line]
        ids = [json.loads(line)["id"] for line in lines]
        assert ids == sorted(ids) and ids == [r.id for r in dump if r.table_name == name], name
