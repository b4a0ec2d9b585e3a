"""Readers for plain or compressed delimited text deliveries, whose dialect may vary by year."""

import codecs
import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.operators.ranking import number_rows
from rollbook.operators.schema import cast_columns, harmonize_schema
from rollbook.sources.files import list_data_files, read_first_line
from rollbook.sources.layouts import Layout

# The position of a row in its delivery: sorting by these columns gives file order.
FILE_ORDER = ["_file", "_block", "_line"]
# Each year has its own row number range, so loading one year never renumbers another.
ROW_NUMBERS_PER_YEAR = 10**15

_CHARSETS = {"utf-8": "UTF-8", "iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}


class MissingDeliveryError(FileNotFoundError):
    """Raised when a delivery is not found at its catalog path."""


@dataclass(frozen=True)
class Delivery:
    """A source file, or a directory of part files with the same header.

    Set ``multiline`` if quoted values may contain line breaks. This makes files non-splittable.
    """

    path: str
    separator: str = ","
    encoding: str = "utf-8"
    multiline: bool = False


def scan_delimited(
    spark: SparkSession,
    delivery: Delivery,
    layout: Layout,
    with_file_order: bool = False,
) -> DataFrame:
    """Read the columns in ``layout``, matching them by header name.

    Strings keep their whitespace and leading zeros, and empty fields become null. A missing
    required column or a value that can't be cast to its type raises an error.
    """
    headers, line_sep = _read_header(spark, delivery)
    schema = StructType([StructField(header, StringType()) for header in headers])
    raw_df = _read_raw_csv(
        spark, delivery, line_sep, schema=schema, header=True, enforceSchema=False
    )
    aliases = {field.name: [field.header] for field in layout}
    if with_file_order:
        raw_df = add_file_order(raw_df)
        aliases |= {column: [column] for column in FILE_ORDER}
    optional = [field.name for field in layout if field.optional]
    harmonized_df = harmonize_schema(raw_df, aliases, optional, origin=delivery.path)
    return cast_columns(
        harmonized_df, {f.name: f.data_type for f in layout if f.data_type != "string"}
    )


def scan_cells(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read a file with unknown headers into ``FILE_ORDER`` and an array of string ``cells``."""
    _, line_sep = _read_header(spark, delivery)
    # Read the header as a data row, because Spark would rename duplicate column names.
    headers = _read_raw_csv(spark, delivery, line_sep).first()
    schema = ", ".join(f"cell{index} string" for index in range(len(headers)))
    raw_df = _read_raw_csv(spark, delivery, line_sep, schema=schema, header=True)
    cells = [
        F.struct(
            F.lit(header).cast("string").alias("heading"), F.col(column).alias("cell")
        )
        for header, column in zip(headers, raw_df.columns)
    ]
    return add_file_order(raw_df).select(*FILE_ORDER, F.array(*cells).alias("cells"))


def add_file_order(df: DataFrame) -> DataFrame:
    """Add the ``FILE_ORDER`` columns. ``df`` must come directly from a file scan."""
    return df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _line",
    )


def with_row_no(df: DataFrame, order_by: list[str] = FILE_ORDER) -> DataFrame:
    """Replace the ``order_by`` columns with a ``row_no`` that preserves each year's row order."""
    numbered_df = number_rows(df, ["year", *order_by], "row_no").drop(*order_by)
    return numbered_df.withColumn(
        "row_no", F.expr(f"year * {ROW_NUMBERS_PER_YEAR} + row_no")
    )


def _read_raw_csv(
    spark: SparkSession, delivery: Delivery, line_sep: str, **options
) -> DataFrame:
    encoding = codecs.lookup(delivery.encoding).name
    return spark.read.csv(
        delivery.path,
        sep=delivery.separator,
        encoding=_CHARSETS.get(encoding, encoding),
        multiLine=delivery.multiline,
        lineSep=line_sep if delivery.multiline else None,
        escape='"',
        mode="FAILFAST",
        **options,
    )


def _read_header(spark: SparkSession, delivery: Delivery) -> tuple[list[str], str]:
    part_files = list_data_files(spark, delivery.path)
    first_lines = (read_first_line(spark, part_file) for part_file in part_files)
    header_bytes = next(filter(None, first_lines), None)
    if header_bytes is None:
        raise MissingDeliveryError(f"no delivery at {delivery.path}")
    line = (
        header_bytes.removeprefix(codecs.BOM_UTF8)
        .split(b"\n")[0]
        .decode(delivery.encoding)
    )
    line_sep = "\r\n" if line.endswith("\r") else "\n"
    return next(csv.reader([line], delimiter=delivery.separator)), line_sep
