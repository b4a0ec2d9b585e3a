"""Read and write sorted tables as single gzip CSV files, in parallel.

A gzip file may contain multiple members, which readers decompress as one stream. Each task formats
and compresses its own range of rows, and the members are concatenated after a header member without
being decompressed. Files are published atomically, and any previous version stays readable until
then. The header member holds an index of member offsets, so reads run in parallel too.
"""

import csv
import gzip
import io
import os
import shutil
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.schema import create_inline_table
from rollbook.session import run_concurrently, task_count
from rollbook.sources.exports import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    MissingOutputError,
)
from rollbook.sources.files import (
    exists,
    locate,
    qualify_path,
    replace_file,
    write_bytes,
)
from rollbook.sources.formats.indexed_gzip import IndexedCsv, open_indexed, with_index
from rollbook.sources.scratch import ScratchFolder, scratch_scope
from rollbook.years import filter_years


@dataclass(frozen=True)
class _StagedFile:
    """A file to assemble at a staging path. ``members`` maps gzip member paths to their sizes."""

    path: str
    members: dict[str, int]


@scratch_scope()
def write_yearly_files(
    ranges: DataFrame, folder: str, names: Mapping[int, str], sort_by: Sequence[str]
) -> None:
    """Write each year in ``names`` to its mapped file name, omitting the ``year`` column.

    ``ranges`` must be range-partitioned by year and ``sort_by``. A year with no rows produces a
    header-only file.
    """
    spark = ranges.sparkSession
    # Stage next to the outputs, because concat and rename only work within one file system.
    staging_dir = ScratchFolder(spark, "members", within=folder).path
    sorted_df = filter_years(ranges, list(names)).sortWithinPartitions("year", *sort_by)
    writer = sorted_df.write.mode("append").partitionBy("year")
    writer.options(**CSV_WRITE_OPTIONS | {"header": False}).csv(staging_dir)
    header = _header_member(ranges.drop("year").columns)
    drafts = {
        year: _plan_staged_file(spark, f"{staging_dir}/year={year}", header)
        for year in names
    }
    if locate(spark, staging_dir)[0].getUri().getScheme() == "file":
        _copy_members_on_executors(spark, list(drafts.values()))
    else:
        run_concurrently(
            spark, [partial(_concatenate, spark, draft) for draft in drafts.values()]
        )
    for year, draft in drafts.items():
        replace_file(spark, draft.path, f"{folder}/{names[year]}")


def read_csv_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a single CSV file, adding a 1-based ``record_no`` column.

    Indexed files are read with one task per split. Without a usable index, a single task streams
    the file, as for any gzip file. The header must match ``schema``, and every fully parsed record
    must have the same number of fields.
    """
    if not exists(spark, path):
        raise MissingOutputError(f"no stored output at {path}")
    if indexed_csv := open_indexed(qualify_path(spark, path)):
        return _read_splits(spark, indexed_csv, StructType.fromDDL(schema))
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.selectExpr(
        f"monotonically_increasing_id() % {2**33} + 1 AS record_no", "*"
    )


def _read_splits(
    spark: SparkSession, file: IndexedCsv, schema: StructType
) -> DataFrame:
    """Read splits in parallel, counting records first so they can be numbered without a shuffle."""
    if file.columns != schema.names:
        raise ValueError(
            f"{file.path} has the columns {file.columns}, not {schema.names}"
        )

    def create_split_ids(num_splits: int) -> DataFrame:
        return spark.range(num_splits, numPartitions=max(num_splits, 1))

    def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [
                sum(map(len, file.read(split_id)))
                for split_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch([counts], ["size"])

    counts_df, split_starts = create_split_ids(file.stretches - 1).mapInArrow(
        count_records, "size bigint"
    ), [1]
    if file.stretches > 1:
        split_starts = list(
            accumulate((count for (count,) in counts_df.collect()), initial=1)
        )
    raw_columns = [f"text{n}" for n in range(len(schema))]

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id in (
            split_id for batch in batches for split_id in batch["id"].to_pylist()
        ):
            start = split_starts[split_id]
            for block in file.read(split_id):
                record_numbers = np.arange(start, start + len(block))
                start = start + len(block)
                yield pa.record_batch(
                    [record_numbers, *block.columns], ["record_no", *raw_columns]
                )

    raw_ddl = ", ".join(f"{column} string" for column in raw_columns)
    raw_df = create_split_ids(file.stretches).mapInArrow(
        read_records, f"record_no bigint, {raw_ddl}"
    )
    typed_columns = [
        raw_df[column].cast(field.dataType).alias(field.name)
        for column, field in zip(raw_columns, schema)
    ]
    return raw_df.select("record_no", *typed_columns)


def _header_member(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return gzip.compress(buffer.getvalue().encode(), mtime=0)


def _plan_staged_file(spark: SparkSession, folder: str, header: bytes) -> _StagedFile:
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    parts = sorted(
        (int(name.split("-")[1]), name) for name in sizes if name.startswith("part-")
    )
    header = with_index(header, [sizes[name] for _, name in parts])
    write_bytes(spark, f"{folder}/header", header)
    sizes["header"] = len(header)
    member_names = ["header", *(name for _, name in parts)]
    return _StagedFile(
        f"{folder}/draft", {f"{folder}/{name}": sizes[name] for name in member_names}
    )


def _copy_members_on_executors(
    spark: SparkSession, drafts: Sequence[_StagedFile]
) -> None:
    """Copy members to their offsets in the staged files in parallel, on a mounted file system.

    Task retries are idempotent: they write the same bytes at the same offset.
    """

    def copy_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spec in batch.to_pylist():
                fd = os.open(spec["draft"], os.O_WRONLY | os.O_CREAT, 0o666)
                with open(fd, "wb") as target, open(spec["member"], "rb") as source:
                    target.seek(spec["start"])
                    # Lock the byte range so network file systems write back only these bytes.
                    os.lockf(fd, os.F_LOCK, spec["size"])
                    shutil.copyfileobj(source, target)
            yield batch

    def to_local_path(path: str) -> str:
        fs, hadoop_path = locate(spark, path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    copy_specs = [
        (to_local_path(draft.path), to_local_path(member), end - size, size)
        for draft in drafts
        for (member, size), end in zip(
            draft.members.items(), accumulate(draft.members.values())
        )
    ]
    schema = "draft string, member string, start bigint, size bigint"
    specs_df = create_inline_table(spark, copy_specs, schema).repartition(
        min(len(copy_specs), task_count(spark))
    )
    specs_df.mapInArrow(copy_members, schema).write.format("noop").mode("append").save()


def _concatenate(spark: SparkSession, draft: _StagedFile) -> None:
    """Concatenate the members into the staged file.

    HDFS relinks the members' blocks. Other stores allow only one writer per file, so the
    compressed bytes are streamed through a small buffer on the driver.
    """
    fs, target = locate(spark, draft.path)
    members = [locate(spark, member)[1] for member in draft.members]
    supports_concat = fs.hasPathCapability(target, "fs.capability.paths.concat")
    stream = fs.create(target, False)
    try:
        for member in [] if supports_concat else members:
            source = fs.open(member)
            try:
                source.transferTo(stream)
            finally:
                source.close()
    finally:
        stream.close()
    if supports_concat:
        path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        sources = spark.sparkContext._gateway.new_array(path_type, len(members))
        sources[:] = members
        fs.concat(target, sources)
