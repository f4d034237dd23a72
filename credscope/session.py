"""Session-level helpers: lineage cuts, stored intermediates and shared folders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame

T = TypeVar("T")
JOBS_AT_A_TIME = 8


def checkpoint_dir(df: DataFrame) -> str | None:
    """The shared checkpoint folder named by the session, registered on first use."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage.

    Operators that read the same intermediate twice (per-partition totals and
    the rows themselves) need both reads to see identical partitions. A
    reliable checkpoint in ``spark.checkpoint.dir`` guarantees that even when
    executors are lost; without a configured folder the rows are persisted
    to memory and disk instead.
    """
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared scratch folder as Parquet, and read back.

    The rows are then fixed, whatever happens to executors, columns can be pruned, and
    joins know the table's true size: Spark broadcasts it only below its own limit in
    bytes. The files stay until that folder is cleaned.
    """
    path = scratch_dir(df.sparkSession, f"stored/{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Runs independent jobs from a few threads, so that small ones share the cluster; results in order."""
    with ThreadPoolExecutor(JOBS_AT_A_TIME) as pool:
        return list(pool.map(lambda job: job(), jobs))


def scratch_dir(spark, name: str) -> str:
    """A folder for intermediate artefacts on shared storage.

    It lies under the session's checkpoint folder, or under the warehouse
    folder when no checkpoint folder is configured.
    """
    base = checkpoint_dir(spark.range(1)) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/credscope/{name}"
