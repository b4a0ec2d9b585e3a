"""Numeric column expressions for string parsing, NaN handling and binary search."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_digits(column: Column | str) -> Column:
    """Check whether a string consists only of ASCII digits."""
    return F.rlike(column, F.lit(r"\A[0-9]+\z"))


def parse_digits(column: str, data_type: str) -> Column:
    """Parse digits as ``data_type``, ignoring surrounding spaces; null if invalid or too large."""
    return F.expr(
        rf"IF({column} RLIKE r'\A *[0-9]+ *\z', try_cast({column} AS {data_type}), NULL)"
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def count_below(
    sorted_array: str, value: str, max_size: int, or_equal: bool = False
) -> Column:
    """Count the elements below ``value`` (inclusive with ``or_equal``) using binary search.

    The array must be sorted in ascending order and have at most ``max_size`` elements.
    """
    steps = ", ".join(str(2**bit) for bit in reversed(range(max_size.bit_length())))
    predicate = (
        f"get({sorted_array}, found + step - 1) {'<=' if or_equal else '<'} {value}"
    )
    return F.expr(
        f"aggregate(array({steps}), 0, (found, step) -> found + IF({predicate}, step, 0))"
    )
