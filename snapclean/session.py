"""Session helpers: the shared checkpoint folder and per-run work folders under it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set, because lineage cuts and job state go there and must survive
    the loss of any executor. Only a local-mode session without one gets a fresh temporary
    folder, so that single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="snapclean-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's outputs, inside the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/snapclean-work/{name}-{uuid.uuid4().hex}"


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """List files in a few tasks for each core. Spark otherwise starts one task for each path, and for a
    thousand small files that takes far longer than to list them. The session's setting comes back afterwards."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of equal ``keys`` in one partition, in as many partitions as the session's shuffles have.

    To group many distinct keys afterwards, a task holds one such partition in memory, not all it read of a table.
    The number is given, as Spark otherwise merges partitions by their compressed size, and records compress so well
    that one task would get millions of them."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and continue from there.

    Unlike cached blocks, a reliable checkpoint survives the loss of any executor; it also cuts
    the plan, which keeps iterative jobs (such as chain walking) from growing their plans.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written to the shared work folder and read again.

    Like :func:`cut_lineage` it survives the loss of any executor. It also gives the planner measured
    sizes: after a checkpoint the estimates of the plan before stay, and a loop of joins multiplies them
    until they have millions of digits.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
