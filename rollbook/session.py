"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that adds a shuffle later in the plan.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run has hundreds of stages, some repeated in loops; the default cache holds 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes plan building much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

ROWS_PER_TASK = 500_000
# Spark sizes tasks by compressed bytes. A row of a few ids compresses to about 5 bytes but takes
# 20 times that in a sort or hash table, so the default thresholds are too high for such rows.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
    "spark.sql.autoBroadcastJoinThreshold": 1 << 20,
    # Use a shuffled hash join for lookup partitions up to this size, which avoids a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": 8 << 20,
}

_min_tasks: ContextVar[int] = ContextVar("least_tasks", default=1)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("rollbook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL setting for the duration of a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        # When blocks overlap across threads, only the one that changed the value restores it.
        if previous is None:
            spark.conf.unset(key)
        elif previous != value:
            spark.conf.set(key, previous)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where Spark won't coalesce partitions automatically."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        partitions = min(partitions, spark.sparkContext.defaultParallelism)
    return max(partitions, _min_tasks.get())


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Scale the task count with ``rows`` for jobs in this block, keeping task size bounded.

    Memory per task stays constant, which avoids spills. Finer-grained session settings are kept.
    Plans evaluated after the block exits are not affected, so materialize them inside it.
    """
    num_tasks = max(rows // ROWS_PER_TASK + 1, _min_tasks.get())
    with ExitStack() as stack:
        stack.callback(_min_tasks.reset, _min_tasks.set(num_tasks))
        if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            stack.enter_context(
                sql_setting(spark, "spark.sql.shuffle.partitions", str(num_tasks))
            )
        for key, max_bytes in _SMALL_TASK_BYTES.items():
            if (current := spark.conf.get(key, None)) is None or _parse_bytes(
                current
            ) > max_bytes:
                stack.enter_context(sql_setting(spark, key, str(max_bytes)))
        yield


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent actions concurrently, so that small jobs don't leave the cluster idle.

    Returns results in input order. If any action fails, the first error is raised after all finish.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
