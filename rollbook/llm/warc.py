"""Read and write WARC files (ISO 28500).

Each record is stored as two binary columns. ``head`` holds every byte before the payload: the WARC
header and, for HTTP records, the HTTP header. ``payload`` holds the rest of the content block.
Records round-trip byte for byte.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table
from rollbook.session import task_count
from rollbook.sources.files import list_data_files, list_names, qualify_path
from rollbook.sources.formats import resolve_file_system
from rollbook.sources.scratch import eager_shuffle_cleanup

_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 2**23
_GZIP_WBITS = 31
# The base32 alphabet used by conv(), and the standard one from RFC 4648.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header_field(head: str, name: str) -> str:
    """Return SQL that extracts a WARC header field's value, or null if it is missing."""
    header = rf"substring_index(decode({head}, 'ISO-8859-1'), '\r\n\r\n', 1)"
    return rf"nullif(regexp_extract({header}, r'(?i)\r\n{name}:[ \t]*([^\r]*)', 1), '')"


def sha1_hex_to_base32(sha1_hex: str) -> str:
    """Return SQL that converts a hexadecimal SHA-1 to the uppercase base32 used in WARC digests."""
    groups = (
        f"lpad(conv(substr({sha1_hex}, {pos}, 10), 16, 32), 8, '0')"
        for pos in (1, 11, 21, 31)
    )
    return f"translate(concat({', '.join(groups)}), '{_BASE32HEX_ALPHABET}', '{_BASE32_ALPHABET}')"


def write_warc(
    records: DataFrame, folder: str, prefix: str = "part", level: int = 1
) -> int:
    """Write a ``.warc.gz`` file per partition under an unused ``prefix``; return the record count.

    Each record is a separate gzip member, compressed at ``level``. Files are moved to their final
    name only when complete, so task retries are safe. A null payload is written as empty.
    """
    spark = records.sparkSession
    if any(name.startswith(f"{prefix}-") for name in list_names(spark, folder)):
        raise FileExistsError(f"{folder} already has files called {prefix}")
    write = partial(
        _write_partition, folder=qualify_path(spark, folder), prefix=prefix, level=level
    )
    filled = records.selectExpr("head", "coalesce(payload, X'')")
    with eager_shuffle_cleanup(spark):
        return (
            filled.mapInArrow(write, "records bigint").agg(F.sum("records")).first()[0]
            or 0
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a WARC file or directory into ``file``, ``record_no``, ``head`` and ``payload`` columns.

    Files may be gzipped or uncompressed, and tasks stream them record by record. A malformed or
    truncated file fails the job.
    """
    files = [(file,) for file in list_data_files(spark, qualify_path(spark, path))]
    listing = create_inline_table(spark, files, "file string")
    num_tasks = max(1, min(len(files), task_count(spark)))
    return listing.repartitionByRange(num_tasks, "file").mapInArrow(
        _read_files, "file string, record_no bigint, head binary, payload binary"
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload, using only Content-Length to find where it ends."""
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {header[:20]!r}")
        while not header.endswith(_HEADER_TERMINATOR) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
        ):
            raise ValueError("a record doesn't have the length that it declares")
        has_http_header = (
            _HTTP_CONTENT_TYPE_PATTERN.search(header) and _HEADER_TERMINATOR in block
        )
        start = (
            block.index(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
            if has_http_header
            else 0
        )
        yield header + block[:start], block[start:]


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, prefix: str, level: int
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    task = TaskContext.get()
    if batch is None:
        return
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    name = f"{prefix}-{task.partitionId():05}.warc.gz"
    num_records = 0
    temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
    with fs.open_output_stream(temp_path, compression=None, buffer_size=2**20) as file:
        while batch is not None:
            for head, payload in zip(*batch.columns):
                record = head.as_py() + payload.as_py() + _HEADER_TERMINATOR
                file.write(zlib.compress(record, level, _GZIP_WBITS))
            num_records, batch = num_records + len(batch), next(batches, None)
    fs.move(temp_path, f"{root}/{name}")
    yield pa.record_batch({"records": [num_records]})


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch["file"].to_pylist()):
        fs, path = resolve_file_system(file)
        rows, buffered_bytes = [], 0
        try:
            with io.BufferedReader(fs.open_input_stream(path), 2**20) as stream:
                for record_no, (head, payload) in enumerate(split_records(stream)):
                    rows.append(
                        dict(file=file, record_no=record_no, head=head, payload=payload)
                    )
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
        except (OSError, ValueError) as error:
            raise OSError(f"cannot read {file}: {error}") from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows)
