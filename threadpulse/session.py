"""Spark session setup and helpers for checkpointing, caching, iteration and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target rows per partition for tables that iterative jobs scan repeatedly.
MIN_LOOP_ROWS = 50_000
MAX_LOOP_ROWS = 4_000_000

# Number of iterations between checkpoints of an iterative job's state.
CHECKPOINT_INTERVAL = 5


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("threadpulse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which outlives any executor.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to compute it once and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], n_iterations: int
) -> DataFrame:
    """Apply ``step`` ``n_iterations`` times, checkpointing periodically and at the end."""
    for iteration in range(1, n_iterations + 1):
        state = step(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == n_iterations:
            state = materialize(state)
    return state


def estimate_loop_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for a cached table, which adaptive execution cannot resize."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_LOOP_ROWS + 1
    )
    return max(parallelism, n_rows // MAX_LOOP_ROWS + 1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent jobs do not each compute the DataFrame.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread inherits its own copy of the job group, so stopping a query cancels them all.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
