"""Checksums for comparing table contents regardless of row order and file layout.

A fingerprint is an aggregate that each task reduces to one row per year, so it costs one scan. It
detects accidental changes, such as a missing, duplicate or unrelated file, but is not tamper-proof.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.years import Years

_EMPTY_FINGERPRINT = "0"


def fingerprint(df: DataFrame) -> str:
    """Return the row count and a digest of the rows. Sensitive to column order and types."""
    return df.agg(_digest(df)).first()[0]


def yearly_fingerprints(df: DataFrame, years: Years) -> dict[int, str]:
    """Return the ``fingerprint`` of the rows for each year in ``years``."""
    digests = dict(df.groupBy("year").agg(_digest(df)).collect())
    return {year: digests.get(year, _EMPTY_FINGERPRINT) for year in years}


def _digest(df: DataFrame) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    # Two identical rows cancel out in the XOR, but not in the sum.
    return F.concat_ws(
        "-",
        F.count("*"),
        F.hex(F.bit_xor(row_hash)),
        F.hex(F.sum(F.pmod(row_hash, 2**20))),
    )
