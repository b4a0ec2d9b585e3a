"""Splittable gzip CSV files, with an index of member offsets for parallel reads.

The index is stored in the extra field of the first member (RFC 1952), which other readers skip. It
lists the end offsets of the header and of each split, a run of consecutive whole members.
"""

import csv
import gzip
import io
import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import pyarrow.csv

from rollbook.sources.formats import open_file

# Above this member count, adjacent members share a split so the index fits in the extra field.
MAX_SPLITS = 2_048

# A gzip header with an extra field and no timestamp, and the subfield ID of the index.
_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_FIELD = b"RX"
_HEADER_STRUCT = struct.Struct("<10sH2sH")
# Block size of the CSV parser, which is also the maximum record size.
_BLOCK_BYTES = 2**22


def with_index(header: bytes, sizes: Sequence[int]) -> bytes:
    """Add an index to the plain gzip member ``header``, given the following members' ``sizes``."""
    step = math.ceil(len(sizes) / MAX_SPLITS) or 1
    split_sizes = [
        sum(sizes[start : start + step]) for start in range(0, len(sizes), step)
    ]
    index = struct.Struct(f"<{len(split_sizes) + 1}Q")
    body = header[len(_START) :]
    ends = accumulate(split_sizes, initial=_HEADER_STRUCT.size + index.size + len(body))
    return (
        _HEADER_STRUCT.pack(_START, index.size + 4, _FIELD, index.size)
        + index.pack(*ends)
        + body
    )


@dataclass(frozen=True)
class IndexedCsv:
    """An indexed gzip CSV file, where split ``n`` spans bytes ``ends[n]`` to ``ends[n + 1]``."""

    path: str
    columns: list[str]
    ends: tuple[int, ...]

    @property
    def stretches(self) -> int:
        return len(self.ends) - 1

    def read(self, split_id: int) -> Iterator[pa.RecordBatch]:
        """Yield a split as batches of string columns. Only unquoted empty fields are null."""
        start, stop = self.ends[split_id : split_id + 2]
        with open_file(self.path) as file:
            yield from pyarrow.csv.open_csv(
                pa.CompressedInputStream(file.get_stream(start, stop - start), "gzip"),
                pyarrow.csv.ReadOptions(
                    column_names=self.columns,
                    block_size=_BLOCK_BYTES,
                    use_threads=False,
                ),
                pyarrow.csv.ParseOptions(newlines_in_values=True),
                pyarrow.csv.ConvertOptions(
                    column_types=dict.fromkeys(self.columns, pa.string()),
                    null_values=[""],
                    strings_can_be_null=True,
                    quoted_strings_can_be_null=False,
                ),
            )


def open_indexed(path: str) -> IndexedCsv | None:
    """Read the index and column names of a gzip CSV file.

    Returns ``None`` if the file has no index or is on a file system that only Hadoop can open.
    Raises ``ValueError`` if the file size doesn't match the index, since gzip itself can't detect
    the loss of whole members.
    """
    try:
        file = open_file(path)
    except (OSError, pa.ArrowException):
        return None
    with file:
        prefix, _, field_id, index_size = _HEADER_STRUCT.unpack(
            file.read(_HEADER_STRUCT.size).ljust(_HEADER_STRUCT.size)
        )
        if (prefix, field_id) != (_START, _FIELD):
            return None
        ends = struct.unpack(f"<{index_size // 8}Q", file.read(index_size))
        if ends[-1] != file.size():
            raise ValueError(
                f"{path} has {file.size()} bytes, but was written with {ends[-1]}"
            )
        header = gzip.decompress(file.read_at(ends[0], 0)).decode()
    return IndexedCsv(path, next(csv.reader(io.StringIO(header))), ends)
