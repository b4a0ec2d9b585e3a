"""Column expressions for parsing and formatting area, region and education codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An area code has eight digits. Municipality, district and neighbourhood codes each consist of a
# prefix followed by a fixed number of its leading digits.
AREA_CODE_WIDTH = 8
AREA_LEVELS = {
    "gemeente_code": ("GM", 4),
    "wijk_code": ("WK", 6),
    "buurt_code": ("BU", 8),
}
NO_AREA = "NA"

# Prefixes of macro-region, province and statistical region codes in the region sheets.
REGION_PREFIXES = ("LD", "PV", "CR")


def zero_pad(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def null_if_token(code: Column | str, token: str) -> Column:
    """Replace a code with null if it exactly matches the source's missing-value token."""
    return F.nullif(code, F.lit(token))


def leading_digit(code: Column | str) -> Column:
    """Return a code's first character (its top-level category), or null if it is empty."""
    return null_if_token(F.substring(code, 1, 1), "")


def prefix_code(number: Column, prefix: str, width: int) -> Column:
    """Format a number as a prefixed, zero-padded code, such as ``GM0363`` for municipality 363."""
    return F.concat(F.lit(prefix), zero_pad(number.cast("string"), width))


def strip_code_prefix(cell: Column | str) -> Column:
    """Parse the integer in a sheet cell such as ``PV27``, `` 0363`` or ``4.0``; null if invalid."""
    pattern = rf"\A(?:{'|'.join(REGION_PREFIXES)})?([0-9]{{1,9}})(?:\.0)?\z"
    return F.regexp_extract(F.trim(cell), pattern, 1).try_cast("int")


def area_code(raw_code: Column | str, level: str) -> Column:
    """Derive the code for one level of ``AREA_LEVELS`` from a raw address lookup code."""
    return _area_level(_full_area_code(raw_code), level)


def area_hierarchy(raw_code: Column | str) -> list[Column]:
    """Derive ``gemeente_code``, ``wijk_code`` and ``buurt_code`` from a raw lookup code."""
    digits = _full_area_code(raw_code)
    return [_area_level(digits, level).alias(level) for level in AREA_LEVELS]


def _full_area_code(raw_code: Column | str) -> Column:
    return zero_pad(null_if_token(raw_code, NO_AREA), AREA_CODE_WIDTH)


def _area_level(digits: Column, level: str) -> Column:
    prefix, width = AREA_LEVELS[level]
    return F.concat(F.lit(prefix), F.substring(digits, 1, width))
