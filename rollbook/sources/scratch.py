"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing a result there cuts its lineage and keeps it safe from the loss of an executor. It is
written as Parquet, so later plans know its real size and read only the columns they need.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.session import is_local, sql_setting
from rollbook.sources.files import locate

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions fall back to the warehouse."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder or spark.conf.get("spark.sql.warehouse.dir")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in this context instead of waiting for GC."""
    return sql_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


class ScratchFolder:
    """A uniquely named temporary directory, deleted no later than application exit.

    It is created in the shared directory, or as a hidden subdirectory of ``within`` if given.
    """

    def __init__(self, spark: SparkSession, purpose: str, within: str | None = None):
        name = f"rollbook-{purpose}-{uuid.uuid4().hex}"
        self.path = (
            f"{within}/_{name}"
            if within
            else f"{shared_folder(spark).rstrip('/')}/{name}"
        )
        self._system, self._target = locate(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)
        _scoped_folders.get([]).append(self)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to this directory and read it back. Python UDFs get small Arrow batches."""
        spark = df.sparkSession
        with eager_shuffle_cleanup(spark), sql_setting(
            spark, _ARROW_BATCH_BYTES_CONF, "8m"
        ):
            df.write.mode("append").parquet(self.path)
        return spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the directory now. DataFrames backed by it must not be evaluated afterwards."""
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in this context. Persist results elsewhere."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    table: DataFrame
    measures: dict[str, Any]
    folder: ScratchFolder

    @property
    def rows(self) -> int:
        return self.measures["rows"]

    def discard(self) -> None:
        self.folder.discard()


def snapshot(df: DataFrame, purpose: str, **measures: str) -> Snapshot:
    """Materialize ``df`` and collect metrics in a single pass.

    The row count and each SQL aggregate in ``measures`` are observed during the write, so
    iterative algorithms don't need a second pass to check for convergence.
    """
    folder = ScratchFolder(df.sparkSession, purpose)
    observation = Observation()
    metrics = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **measures}.items()
    ]
    return Snapshot(
        folder.store(df.observe(observation, *metrics)), observation.get, folder
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute and store ``df`` once so that multiple branches of a plan can reuse it."""
    return ScratchFolder(df.sparkSession, purpose).store(df)
