"""Normalize tables with drifting column names and types to a common schema."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnError(ValueError):
    """Raised when a table contains none of the aliases of a required column."""


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan, so Spark knows their size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def harmonize_schema(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    optional: Sequence[str] = (),
    origin: str = "the table",
) -> DataFrame:
    """Select each column in ``aliases`` by coalescing its source columns in order.

    Header matching ignores case and surrounding whitespace. An ``optional`` column with no matching
    header becomes a null string column; any other missing column raises ``MissingColumnError``.
    """
    available = {
        header.strip().lower(): f"`{header}`" for header in reversed(df.columns)
    }
    select_exprs = []
    for column, headers in aliases.items():
        matches = [
            available[header.lower()]
            for header in headers
            if header.lower() in available
        ]
        if not matches and column not in optional:
            raise MissingColumnError(f"{origin} has no column {' or '.join(headers)}")
        select_exprs.append(
            f"coalesce({', '.join(matches) or 'string(NULL)'}) AS {column}"
        )
    return df.selectExpr(*select_exprs)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns strictly: an invalid value fails the job regardless of ANSI mode."""
    cast_sql = """
        coalesce(try_cast({0} AS {1}),
                 IF({0} IS NULL, NULL, raise_error(concat('{0} is not a valid {1}: ', {0}))))"""
    return df.withColumns(
        {c: F.expr(cast_sql.format(c, dtype)) for c, dtype in types.items()}
    )


def cast_matching(df: DataFrame, substring: str, data_type: str) -> DataFrame:
    """Cast every column whose name contains ``substring``; invalid values become null."""
    matching = [column for column in df.columns if substring in column]
    return df.withColumns(
        {c: F.expr(f"try_cast({c} AS {data_type})") for c in matching}
    )


def mask_inactive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null in rows that are not ``active``."""
    return df.withColumns(
        {column: F.expr(f"IF(active, {column}, NULL)") for column in columns}
    )
