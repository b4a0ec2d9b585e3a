"""Study year constants and helpers. Year is always a column, so one query plan covers all years.

Tables with one row per person or spell store their years as a bitmask: a bigint with one bit per
year. These rows are joined and aggregated first, and only exploded by year at the end.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

START_YEAR = 2009
END_YEAR = 2023
STUDY_YEARS = range(START_YEAR, END_YEAR + 1)

# The income registers begin later than the population register.
FIRST_INCOME_YEAR = 2011

# The year represented by bit 0 of a year bitmask, and SQL for the bit of a row's ``year``.
BASE_YEAR = 1990
YEAR_BIT_SQL = f"shiftleft(1L, year - {BASE_YEAR})"

Years = Sequence[int]


def year_range(start_year: int, end_year: int) -> range:
    """Return the years from ``start_year`` to ``end_year``, inclusive."""
    if end_year < start_year:
        raise ValueError(f"the range {start_year}-{end_year} ends before it starts")
    return range(start_year, end_year + 1)


def income_years(years: Years) -> list[int]:
    """Return the subset of ``years`` covered by the income registers."""
    return [year for year in years if year >= FIRST_INCOME_YEAR]


def year_array_sql(years: Iterable[int]) -> str:
    """Return SQL for an array literal of years."""
    return f"CAST(array({', '.join(map(str, years))}) AS array<int>)"


def validate_years(years: Iterable[int]) -> None:
    if out_of_range := [
        year for year in years if not BASE_YEAR <= year < BASE_YEAR + 63
    ]:
        raise ValueError(f"{out_of_range} lie outside {BASE_YEAR}-{BASE_YEAR + 62}")


def year_bitmask_sql(conditions: Mapping[int, str]) -> str:
    """Return SQL for a bitmask of the years whose SQL condition is true."""
    validate_years(conditions)
    bits = (
        f"IF({condition}, {1 << (year - BASE_YEAR)}L, 0L)"
        for year, condition in conditions.items()
    )
    return f"({' | '.join(bits) or '0L'})"


def contains_year_sql(bitmask: str, year: str = "year") -> str:
    """Return a SQL predicate that checks whether ``bitmask`` contains ``year``."""
    return f"(bit_get({bitmask}, {year} - {BASE_YEAR}) = 1)"


def first_year_sql(bitmask: str) -> str:
    """Return SQL for the earliest year in a non-zero year bitmask."""
    return f"({BASE_YEAR} + bit_count(({bitmask} & -{bitmask}) - 1))"


def filter_years(df: DataFrame, years: Years | None) -> DataFrame:
    """Filter to rows whose ``year`` is in ``years``, or return all rows if ``years`` is None."""
    if years is None:
        return df
    return df.filter(f"year IN ({', '.join(map(str, years))})" if years else "false")


def repeat_per_year(df: DataFrame, years: Years) -> DataFrame:
    """Repeat every row once per year, with ``year`` as the first column."""
    return df.selectExpr(f"explode({year_array_sql(years)}) AS year", "*")


def explode_year_bitmask(df: DataFrame, bitmask_col: str, years: Years) -> DataFrame:
    """Explode each row into one row for each of ``years`` that is set in ``bitmask_col``."""
    return (
        repeat_per_year(df, years)
        .filter(contains_year_sql(bitmask_col))
        .drop(bitmask_col)
    )


def fill_missing_years(counts: DataFrame, years: Years) -> DataFrame:
    """Return the per-year ``counts`` for all of ``years``, filling missing years with zeros."""
    years_df = counts.sparkSession.sql(
        f"SELECT explode({year_array_sql(years)}) AS year"
    )
    return years_df.join(counts, "year", "left").fillna(0)
