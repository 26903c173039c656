"""Positions and running totals in a global order, without a one-task window.

A window ordered over a whole table runs in a single task. Instead, rows are
range-partitioned by the order column; each partition numbers or sums its own
rows and adds the totals of the partitions before it. Only one small row per
partition (and key) crosses to the offset step, so hot keys and long logs are
spread over all tasks. The order column must be unique (a request ``seq``).

The range-partitioned rows are checkpointed once, with their partition number
stored as a column, so that the totals and the numbering read the very same
partitions even if a stage is recomputed after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.storage import ensure_checkpoint_dir


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_ranges(df: DataFrame, order: str, parts: int | None = None) -> DataFrame:
    """The rows checkpointed in ranges of ``order``, with the number of their range, ascending, as ``_part``."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_parts(df, parts), order).withColumn("_part", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def number_rows(df: DataFrame, order: str, name: str, parts: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... by ascending ``order`` over the whole DataFrame."""
    ranged = in_ranges(df, order, parts)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: a window over it is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"),
    )
    within = Window.partitionBy("_part").orderBy(order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.row_number().over(within))
        .drop("_part", "_before")
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    parts: int | None = None,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same keys up to this one by ``order``.

    ``opening`` has at most one row per key: the keys and the sum ``_opening`` to start from, 0 without a row.
    It joins the segments' totals, never the rows.

    Segments are (keys, range partition of ``order``): each hot key is split
    over every range partition, and the per-segment totals that carry the sum
    from one segment to the next hold at most one row per key and partition.
    """
    keys = list(keys)
    ranged = in_ranges(df, order, parts)
    seg = ranged.groupBy(*keys, "_part").agg(F.sum(value).alias("_seg"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(*keys, "_part", F.coalesce(F.sum("_seg").over(earlier), F.lit(0)).alias("_before"))
    if opening is not None:
        seg = seg.join(opening, keys, "left").select(
            *keys, "_part", (F.col("_before") + F.coalesce("_opening", F.lit(0))).alias("_before"))
    upto = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(seg, [*keys, "_part"])
        .withColumn(name, F.col("_before") + F.sum(value).over(upto))
        .drop("_part", "_before")
    )
