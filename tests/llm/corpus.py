"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "no break here \u0085 　\n\n\x1c x \n\ny",
    "naïve é ́ΟΔΟΣ İstanbul ﬁn 日本語 😀😀 \x00 end",
    "< > <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <",
    "it's  3.14,   isn't\n\n\n   it?\r\n\r\n# $5 & <b>|50%</b> ",
    "x" * 5_000,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    return "".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        + rng.choice(" " * 20 + "\n")
        for _ in range(num_words)
    ).strip()


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = generate_text(rng, 1)
    return " ".join(tokens)


def documents(spark, rows) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_inline_table(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names prone to collisions or quoting bugs."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "doc", "a.b c")})
