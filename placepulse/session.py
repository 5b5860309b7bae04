"""Session helpers: where jobs may write scratch tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, a
    folder set with ``SparkContext.setCheckpointDir`` is used; in local mode
    (tests, laptops) a fresh temporary folder takes its place.  On a cluster an
    unset value is an error, because a machine-local folder would not survive
    a lost executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="placepulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


_made: list[str] = []
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    _made.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Delete the scratch folders this process made; returns how many there were.

    Call it once the results that read from them have been stored.
    """
    jvm = spark.sparkContext._jvm
    removed = 0
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        removed += bool(files.delete(path, True))
    return removed


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    The result has no lineage, so lost executors cost no recomputation, and the shuffle
    files that led to it are removed as soon as it is written.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, job)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used before a job overwrites a table it has read from.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads; results in task order.

    Each task submits its own jobs and the scheduler interleaves them, so
    small jobs that cannot fill the cluster on their own run side by side.
    The first failure is raised after every task has finished.
    """
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
