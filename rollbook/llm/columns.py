"""SQL expressions for word-level text processing, and a helper for passthrough columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def split_words(text: str) -> str:
    """Return SQL for a text's word array (empty for null). A one-character split avoids a regex."""
    normalized = f"coalesce({text}, '')"
    for code_point in range(0x09, 0x0E):
        normalized = f"replace({normalized}, chr({code_point}), ' ')"
    return f"array_remove(split({normalized}, ' '), '')"


def truncate_words(text: str, max_words: str) -> str:
    """Return SQL that truncates a text after ``max_words`` words, preserving its whitespace."""
    segments = f"regexp_extract_all({text}, r'[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]*', 0)"
    return f"array_join(slice({segments}, 1, int({max_words})), '')"


def normalize_whitespace(text: str) -> str:
    """Return SQL that joins a text's words with single spaces. Null becomes an empty string."""
    return f"concat_ws(' ', {split_words(text)})"


def null_safe_join_key(column: str) -> str:
    """Return SQL for a null-safe join key. String keys sort by code point, with nulls last."""
    return f"coalesce(concat('=', string({column})), '~')"


def pack_into_struct(df: DataFrame, *output_columns: str) -> DataFrame:
    """Pack all columns into a ``doc`` struct to avoid name collisions with an operator's columns.

    Columns listed in ``output_columns`` are dropped, since the operator replaces them.
    """
    return df.drop(*output_columns).select(F.struct("*").alias("doc"))
