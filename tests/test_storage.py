"""Run folders are new every time, writes never overwrite, and concurrent writes report failures."""

import os

import pytest
from pyspark.sql import functions as F

from quire.sources.storage import run_folder, run_together, write_parquet, write_table


def test_run_folders_are_unique(spark):
    assert run_folder(spark, "job") != run_folder(spark, "job")


def test_writes_refuse_an_existing_location(spark, scratch):
    path = os.path.join(scratch, "once")
    back = write_parquet(spark.range(3), path)
    assert back.count() == 3
    with pytest.raises(Exception):
        write_parquet(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_concurrent_writes_all_run_and_failures_surface(spark, scratch):
    paths = [os.path.join(scratch, f"together-{i}") for i in range(3)]
    run_together([lambda p=p: spark.range(10).write.parquet(p) for p in paths])
    assert [spark.read.parquet(p).count() for p in paths] == [10, 10, 10]
    with pytest.raises(Exception):
        run_together([lambda: spark.range(1).write.parquet(paths[0]), lambda: None])


def test_changed_tables_keep_their_partitions(spark, scratch):
    path = os.path.join(scratch, "kept-in-place")
    write_table(spark.range(9, -1, -1, numPartitions=2), "client", path, recluster=False)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).agg(F.collect_list("id").alias("ids")).collect()
    assert sorted(x.ids for x in files) == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9]]
