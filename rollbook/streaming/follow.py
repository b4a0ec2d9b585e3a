"""Incrementally ingest register files from a directory into a store.

Register rows can arrive years late and must not be dropped, so a watermark could never evict
state. These streams therefore keep all state in the stored tables rather than on the executors.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.registers import SCHEMAS
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.store import Store, Table


def read_register_stream(
    spark: SparkSession,
    folder: str,
    register: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``folder`` using the schema of ``register``."""
    reader = spark.readStream.schema(SCHEMAS[register])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).withColumnRenamed("file_year", "year")


def follow(
    stream: DataFrame,
    store: Store,
    compute_changes: Callable[[DataFrame], Mapping[Table, DataFrame]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch's changes to ``store`` exactly once.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    (such as "10 minutes"). On restart it resumes from its checkpoint. A batch committed just
    before a stop may be replayed, and is skipped because its tag matches the last commit.
    """

    @scratch_scope()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch {batch_id}"
        if store.last_commit().tag != tag:
            store.commit(compute_changes(batch), tag)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.folder}/progress")
        .trigger(**trigger)
        .start()
    )
