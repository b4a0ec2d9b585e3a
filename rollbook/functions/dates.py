"""Helpers for register dates, which are yyyyMMdd strings and not always valid calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end dates that mark open-ended spells in the address register.
OPEN_END_DATES = ("88881231", "99999999")


def year_start(year: int) -> str:
    return f"{year}0101"


def previous_year_end(year: int) -> str:
    """Return the last day of the previous year as a yyyyMMdd string."""
    return f"{year - 1}1231"


def year_of_ymd(column: Column | str) -> Column:
    """Extract the year from a date string; null unless it starts with four digits."""
    digits = F.substring(column, 1, 4)
    return F.when(digits.rlike("[0-9]{4}"), digits.cast("smallint"))


def parse_ymd(column: Column | str) -> Column:
    """Strictly parse a yyyyMMdd string; null unless it is a valid date in 1800-2199."""
    parts = [
        F.substring(column, 1, 4),
        F.substring(column, 5, 2),
        F.substring(column, 7, 2),
    ]
    matches_format = F.rlike(column, F.lit(r"\A(?:1[89]|2[01])[0-9]{6}\z"))
    return F.when(matches_format, F.concat_ws("-", *parts).try_cast("date"))
