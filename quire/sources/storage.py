"""Where jobs write: a fresh folder per run under the cluster's shared folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``;
when the session names none, the SQL warehouse folder is used. Every run gets
its own sub-folder, so a job never overwrites or removes anything it did not
make itself in the same run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None under Spark Connect."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/quire-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new location and return a DataFrame reading it back.

    Reading back cuts the lineage: later steps start from the written files,
    which survive lost executors, instead of recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_marks(spark: SparkSession, pattern: str) -> DataFrame | None:
    """The lines (``value``) of small text files that mark finished work; None if there are none yet.

    Any other failure to read is raised: work that cannot be seen must not count as missing.
    """
    try:
        return spark.read.text(pattern)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder DataFrame.checkpoint() writes to: the session's, else one under the shared root.

    Under Spark Connect the server's ``spark.checkpoint.dir`` applies and is left alone.
    """
    sc = _context(spark)
    if sc is None:
        return shared_root(spark)
    current = sc.getCheckpointDir()
    if not current:
        current = f"{shared_root(spark)}/quire-checkpoints"
        sc.setCheckpointDir(current)
    return current


# Keys each stored table is clustered by when written: the columns it is most
# often filtered or joined on, ending in a unique column so that no single key
# value (a hot client or project) has to fit in one file.
CLUSTER_KEYS = {
    "client": ("id",),
    "project": ("client_id", "id"),
    "task": ("project_id", "id"),
    "payment": ("project_id", "paid_date", "id"),
}


def write_table(df: DataFrame, table: str, path: str, recluster: bool = True) -> None:
    """Write one stored table as Parquet, range-clustered and sorted by its lookup keys.

    Files then cover narrow key ranges and their row-group statistics let scans
    skip everything outside a filtered project or client, as an index would.

    Without ``recluster`` rows stay in the partitions they are in and are only sorted
    there: right for a stored table with a few changes, which need not be shuffled whole.
    """
    keys = CLUSTER_KEYS.get(table)
    if keys:
        df = (df.repartitionByRange(*keys) if recluster else df).sortWithinPartitions(*keys)
    df.write.mode("errorifexists").parquet(path)


def run_together(writes: Iterable[Callable[[], object]], at_once: int = 4) -> None:
    """Run independent writes as concurrent Spark jobs, so small ones share the executors.

    Each callable triggers one job (usually a write). The first failure is
    raised after all have finished; nothing is retried here beyond Spark's own
    task retries.
    """
    writes = list(writes)
    if len(writes) <= 1:
        for write in writes:
            write()
        return
    with ThreadPoolExecutor(max_workers=min(at_once, len(writes))) as pool:
        futures = [pool.submit(write) for write in writes]
    for future in futures:
        future.result()
