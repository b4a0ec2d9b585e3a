"""Read statistical-package files and other binary deliveries in parallel, each file in one task."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.schema import create_inline_table
from rollbook.sources.decoders import (
    DECODERS,
    Decoder,
    as_cells,
    as_columns,
    decode_files,
)
from rollbook.sources.delimited import FILE_ORDER, Delivery
from rollbook.sources.files import list_data_files, qualify_path
from rollbook.sources.layouts import Layout, layout_to_ddl

_POSITION_SCHEMA = "year int, _file string, _block bigint, _line bigint"
_TASKS_PER_CORE = 2


def find_stat_deliveries(
    spark: SparkSession, deliveries: Mapping[int, Delivery]
) -> dict[int, str]:
    """Return the paths, keyed by year, of deliveries whose file extensions require a decoder."""
    return {
        year: delivery.path
        for year, delivery in deliveries.items()
        if any(
            file.lower().endswith(tuple(DECODERS))
            for file in list_data_files(spark, delivery.path)
        )
    }


def scan_stat_files(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    layout: Layout,
    with_file_order: bool = False,
    decoders: Mapping[str, Decoder] = DECODERS,
) -> DataFrame:
    """Read each year's file or directory, returning ``year`` and the ``layout`` columns.

    Codes are returned raw, without applying value labels. ``decoders`` maps file extensions to
    readers. An unreadable file fails the job with an error that includes its path.
    """
    arrange = partial(
        as_columns,
        headers=[field.header.lower() for field in layout],
        required=[field.header.lower() for field in layout if not field.optional],
    )
    return _scan(spark, deliveries, layout_to_ddl(layout), arrange, decoders).select(
        "year",
        *[field.name for field in layout],
        *(FILE_ORDER if with_file_order else []),
    )


def scan_sheets(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    decoders: Mapping[str, Decoder] = DECODERS,
) -> DataFrame:
    """Read sheets with unknown headers as ``year``, ``FILE_ORDER`` and a ``cells`` array."""
    cells_ddl = "cells array<struct<heading: string, cell: string, caption: string>>"
    return _scan(spark, deliveries, cells_ddl, as_cells, decoders)


def _scan(
    spark: SparkSession,
    deliveries: Mapping[int, str],
    columns_ddl: str,
    arrange: Callable,
    decoders: Mapping[str, Decoder],
) -> DataFrame:
    files = [
        (year, file)
        for year, path in deliveries.items()
        for file in list_data_files(spark, qualify_path(spark, path))
    ]
    schema = StructType.fromDDL(f"{columns_ddl}, {_POSITION_SCHEMA}")
    decode = partial(
        decode_files, schema=to_arrow_schema(schema), arrange=arrange, decoders=decoders
    )
    num_partitions = max(
        1, min(len(files), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    files_df = create_inline_table(spark, files, "year int, path string")
    return files_df.repartitionByRange(num_partitions, "path").mapInArrow(
        decode, schema
    )
