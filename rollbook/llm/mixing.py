"""Mix sources to target weights by sampling each source's documents up to its word budget."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    pack_into_struct,
    truncate_words,
    null_safe_join_key,
    split_words,
)
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import number_rows
from rollbook.sources.scratch import materialize

MIX_COLUMNS = ("size", "source_size", "target", "taken")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in turn, in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"{null_safe_join_key('source')} AS key")
    )
    weights_expr = f"array({', '.join(f'{weight}D' for weight in cycle)})"
    return number_rows(sources, ["key"], "number").selectExpr(
        "source", f"{weights_expr}[int(number % {len(cycle)})] AS weight"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``MIX_COLUMNS``: document and source word counts, source target, and words sampled.

    A ``share`` of the total word count is allocated to sources by ``weights`` (source, weight).
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    A source is repeated for as many full epochs as fit its target. The remainder is sampled in a
    pseudorandom order set by ``seed``, truncating the last document to meet the rounded target.

    Null is treated as a regular source, sources without a positive weight contribute nothing, and
    null text has size 0. Rows with the same id and text are sampled identically; if the cutoff
    falls on them, the shortfall in words is less than the number of such rows. Results are
    deterministic regardless of input partitioning. Long texts count in full and may be the ones
    truncated. Existing ``MIX_COLUMNS`` are overwritten, and empty input returns no rows.
    """
    rows = pack_into_struct(docs, *MIX_COLUMNS).selectExpr(
        "doc",
        f"{null_safe_join_key('doc.source')} AS source",
        f"xxhash64({seed}, doc.doc_id, doc.text) AS draw",
        f"bigint(size({split_words('doc.text')})) AS size",
    )
    grouped = rows.groupBy("source", "draw", "size")
    doc_counts = materialize(grouped.agg(F.expr("count(*) AS n")), "sizes")
    source_weights = weights.groupBy(
        F.expr(f"{null_safe_join_key('source')} AS source")
    ).agg(F.expr("sum(weight) AS weight"))
    sources = materialize(
        doc_counts.groupBy("source")
        .agg(F.expr("sum(size * n) AS source_size"))
        .join(source_weights, "source", "left")
        .selectExpr("source", "source_size", "greatest(double(weight), 0D) AS weight"),
        "sources",
    )
    scale = _words_per_weight(sources, share, max_epochs)
    target_expr = f"least(double('{scale!r}') * weight, {max_epochs}D * source_size)"
    budgets = sources.selectExpr(
        "source",
        "source_size",
        f"IF(weight > 0, {target_expr}, 0) AS target",
        "bigint(round(target)) div greatest(source_size, 1) AS epochs",
        "bigint(round(target)) - epochs * source_size AS rest",
    )
    cutoffs = materialize(
        budgets.join(_find_cutoffs(doc_counts, budgets), "source", "left"), "cuts"
    )
    last_epoch_expr = """
        CASE WHEN (draw, size) < (cut.draw, cut.size) AND cut IS NOT NULL THEN size
             WHEN (draw, size) = (cut.draw, cut.size) THEN cut.words ELSE 0 END"""
    return skew_join(rows, cutoffs, ["source"]).selectExpr(
        "doc.*",
        "size",
        "source_size",
        "target",
        f"epochs * size + {last_epoch_expr} AS taken",
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus, with one row per document and 0-based ``epoch`` that samples it.

    If an epoch samples only part of a document, ``text`` is truncated to that many words.
    """
    epochs_expr = "sequence(0, int((doc.taken - 1) div doc.size))"
    remaining_expr = "doc.taken - epoch * doc.size"
    text = F.expr(
        f"IF({remaining_expr} < doc.size, {truncate_words('doc.text', remaining_expr)}, doc.text)"
    )
    return (
        pack_into_struct(plan, "epoch")
        .selectExpr("doc", f"explode(IF(doc.taken > 0, {epochs_expr}, NULL)) AS epoch")
        .select(F.col("doc").withField("text", text).alias("doc"), "epoch")
        .select("doc.*", "epoch")
    )


def _words_per_weight(sources: DataFrame, share: float, max_epochs: int) -> float:
    """Return the target word count per unit of weight for sources below their epoch cap.

    Uses water-filling: each iteration caps the sources whose limit is exceeded, which raises the
    scale for the rest, until no more sources are capped.
    """
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = f"weight > 0 AND {max_epochs} * source_size > {scale!r}D * weight"
        num_uncapped, uncapped_weight, remaining_words = sources.selectExpr(
            f"count_if({is_uncapped})",
            f"sum(IF({is_uncapped}, weight, 0))",
            f"{share!r}D * sum(source_size)"
            f" - sum(IF({is_uncapped} OR weight = 0, 0, {max_epochs} * source_size))",
        ).first()
        if not num_uncapped:
            return math.inf
        if num_uncapped == prev_num_uncapped:
            return scale
        scale = max(scale, remaining_words / uncapped_weight)
        prev_num_uncapped = num_uncapped


def _find_cutoffs(doc_counts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's ``cut`` (draw, size, words), where its running total reaches ``rest``.

    Documents are range-partitioned to spread a large source over many tasks. The running total is
    the cumulative sum within a partition plus the source's totals in preceding partitions.
    """
    partitioned = materialize(
        doc_counts.filter("size > 0")
        .repartitionByRange("source", "draw", "size")
        .selectExpr("*", "size * n AS words", "spark_partition_id() AS part"),
        "ranges",
    )
    partition_offset_expr = (
        "sum(total) OVER (PARTITION BY source ORDER BY part) - total"
    )
    cutoff_partitions = (
        partitioned.groupBy("source", "part")
        .agg(F.expr("sum(words) AS total"))
        .join(budgets, "source")
        .selectExpr(
            "source", "part", "total", f"rest - ({partition_offset_expr}) AS rest"
        )
        .filter("rest BETWEEN 1 AND total")
    )
    row_offset_expr = (
        "sum(words) OVER (PARTITION BY source, part ORDER BY draw, size) - words"
    )
    return (
        partitioned.join(cutoff_partitions, ["source", "part"])
        .withColumn("rest", F.expr(f"rest - ({row_offset_expr})"))
        .filter("rest BETWEEN 1 AND words")
        .selectExpr("source", "struct(draw, size, rest div n AS words) AS cut")
    )
