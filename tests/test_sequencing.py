"""Dense numbering and running sums in seq order, checked against brute force, with a hot key."""

import random

from pyspark.sql import functions as F

from quire.functions.sequencing import in_ranges, number_rows, running_sum


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 10 * n), n)
    # Key 7 holds a third of all rows.
    return [(s, 7 if i % 3 == 0 else rng.randint(1, 50), rng.choice([-5, 1, 2, 30])) for i, s in enumerate(seqs)]


def test_number_rows_is_dense_in_seq_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key long, amount long")
    got = {r.seq: r.n for r in number_rows(df, "seq", "n", parts=8).collect()}
    expected = {s: i for i, s in enumerate(sorted(r[0] for r in rows), start=1)}
    assert got == expected


def test_running_sum_per_key_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, key long, amount long")
    got = {r.seq: r.total for r in running_sum(df, ["key"], "seq", "amount", "total", parts=8).collect()}
    totals, expected = {}, {}
    for seq, key, amount in sorted(rows):
        totals[key] = totals.get(key, 0) + amount
        expected[seq] = totals[key]
    assert got == expected


def test_hot_key_is_spread_over_ranges(spark):
    df = spark.createDataFrame(_rows(), "seq long, key long, amount long")
    ranged = df.repartitionByRange(8, "seq").withColumn("part", F.spark_partition_id())
    parts = ranged.where("key = 7").select("part").distinct().count()
    assert parts == 8


def test_empty_input(spark):
    df = spark.createDataFrame([], "seq long, key long, amount long")
    assert number_rows(df, "seq", "n").count() == 0
    assert running_sum(df, ["key"], "seq", "amount", "total").count() == 0


def test_a_hot_task_is_summed_up_range_by_range(spark):
    from quire.operators.changes import _status_changes

    rng = random.Random(9)
    rows, state = [], {}
    for seq in range(1, 601):
        task, op = rng.choice([1, 1, 1, 2, 3]), rng.choice(["done", "update", "update"])
        fields, status = rng.choice([["status"], ["title"]]), rng.choice(["todo", "done"])
        rows.append((seq, task, op, fields, status, seq * 10))
        u, last, first = state.get(task, (None, None, None))
        if op == "done":
            state[task] = (u, seq, seq * 10 if first is None else first)
        elif fields == ["status"]:
            state[task] = ((seq, status, seq * 10), last, None)
    events = spark.createDataFrame(rows, "seq long, id long, op string, set_fields array<string>, status string, at long")
    found = {x.id: (x._u and tuple(x._u), x._last_done, x._first_done_at) for x in _status_changes(events, "at", 6).collect()}
    assert found == state
    largest = in_ranges(events, "seq", 6).groupBy("id", "_part").count().agg({"count": "max"}).first()[0]
    assert largest < 150      # of the 360 or so events of task 1
