"""Executor-side functions that decode binary delivery files in chunks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from rollbook.sources.formats import stata

# Pickle this module by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Decoder = Callable[..., Iterable[pd.DataFrame]]

DECODERS: dict[str, Decoder] = {".dta": stata.decode}


def as_columns(
    decode: Decoder, path: str, headers: Sequence[str], required: Sequence[str]
) -> Iterator[list[pa.Array]]:
    """Yield the columns matching the lowercase ``headers`` as Arrow arrays, chunk by chunk."""
    for chunk in decode(path, lambda header: header.strip().lower() in headers):
        chunk = chunk.rename(columns=lambda header: header.strip().lower())
        if missing := set(required) - set(chunk.columns):
            raise ValueError(f"no column {', '.join(sorted(missing)).upper()}")
        # These formats have no null strings, so treat empty strings as missing values.
        chunk = chunk.mask(chunk == "")
        yield [
            (
                pa.array(chunk[header], from_pandas=True)
                if header in chunk
                else pa.nulls(len(chunk))
            )
            for header in headers
        ]


def as_cells(decode: Decoder, path: str) -> Iterator[list[pa.Array]]:
    """Yield one column per chunk with each row's cells as strings and value labels as captions."""
    for codes, labels in zip(decode(path, bool), decode(path, bool, labelled=True)):
        columns = [
            [
                {
                    "heading": header,
                    "cell": code,
                    "caption": None if label == code else label,
                }
                for code, label in zip(
                    _to_nullable_strings(codes[header]),
                    _to_nullable_strings(labels[header]),
                )
            ]
            for header in codes.columns
        ]
        yield [pa.array(map(list, zip(*columns)))]


def decode_files(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    arrange: Callable[[Decoder, str], Iterator[list[pa.Array]]],
    decoders: Mapping[str, Decoder],
) -> Iterator[pa.RecordBatch]:
    """Decode each (year, path) file with ``arrange``, adding year, path, chunk and row number."""
    for year, path in (row.values() for batch in batches for row in batch.to_pylist()):
        try:
            decode = decoders["." + path.rpartition(".")[2].lower()]
            for chunk_no, columns in enumerate(arrange(decode, path)):
                num_rows = len(columns[0])
                metadata_columns = [
                    pa.repeat(value, num_rows) for value in (year, path, chunk_no)
                ]
                arrays = [*columns, *metadata_columns, pa.array(range(num_rows))]
                yield pa.record_batch(arrays, names=schema.names).cast(schema)
        except Exception as error:
            raise OSError(f"cannot read {path}: {error!r}") from error


def _to_nullable_strings(values: pd.Series) -> list[str | None]:
    return [None if pd.isna(value) or value == "" else str(value) for value in values]
