"""Deleting with everything that depends on it."""

from quire.operators.integrity import cascade_delete, removal_counts
from small_book import book


def left(spark, table, ids):
    before = book(spark)
    after = cascade_delete(before, table, spark.createDataFrame([(i,) for i in ids], "id long"))
    counts = {x.table_name: (x.removed, x.remaining) for x in removal_counts(before, after).collect()}
    for name, df in after.items():
        assert df.columns == before.get(name).columns and df.count() == counts[name][1]
        assert counts[name][0] == before.get(name).count() - df.count()
    return {name: {x.id for x in df.collect()} for name, df in after.items()}


def test_a_client_goes_with_its_projects(spark):
    found = left(spark, "client", [1, 1, None, 77])
    assert found["client"] == {2, 3} and found["project"] == {3, 4} and found["payment"] == {3}
    assert found["task"] == {5, 10, 15}     # personal tasks


def test_a_project_goes_alone(spark):
    found = left(spark, "project", [2, 2, None])
    assert found["client"] == {1, 2, 3} and found["project"] == {1, 3, 4} and found["payment"] == {1, 2, 3, 4}
    assert found["task"] == set(range(1, 16)) - {4, 9, 14}


def test_nothing_to_delete(spark):
    assert [len(ids) for ids in left(spark, "client", []).values()] == [3, 4, 15, 5]
