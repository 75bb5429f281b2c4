"""Shared Spark session utilities: scratch storage, small DataFrames and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tardygrade.functions.literals import literal

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENCY_SETTING = "spark.tardygrade.concurrentActions"
DEFAULT_CONCURRENCY = 6

# A small dictionary page makes high-cardinality columns, such as ids and amounts, fall back early
# from dictionary encoding, which is slow to write for them. Spark does not read size statistics.
_STAGING_OPTIONS = {
    "parquet.dictionary.page.size": 16 << 10,
    "parquet.size.statistics.enabled": False,
}

_checkpoint_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder. On a cluster
    such a folder would be invisible to other machines and would vanish with its executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and f"{urlsplit(configured_dir).path.rstrip('/')}/" not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="tardygrade-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size
    statistics, so it is broadcast if and only if it is small.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.options(**_STAGING_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(
        inline(literal(list(rows), f"array<struct<{schema}>>"))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    A model fit is a long chain of short stages; running several keeps executors busy between them.
    """
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(max_workers) as pool:
        # Each thread inherits the caller's job group and tags. After a failure, ``map`` cancels
        # any pending actions.
        wrapped_actions = [
            inheritable_thread_target(spark)(action) for action in actions
        ]
        return list(pool.map(lambda action: action(), wrapped_actions))
