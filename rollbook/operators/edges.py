"""Edge list operators. An edge links node ``i`` to node ``j`` for a ``year`` or a year bitmask."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import skew_join
from rollbook.years import YEAR_BIT_SQL, Years, contains_year_sql, explode_year_bitmask

# Conditions for a pair's forward (``i`` to ``j``) and reverse year bitmasks.
DIRECTIONS = {"forth": "NOT turned", "back": "turned"}


def encode_edges(ties: DataFrame, mapping: DataFrame, how: str = "inner") -> DataFrame:
    """Replace ``source_label`` and ``target_label`` with ids ``i`` and ``j`` from a stored mapping.

    Ties with an unknown endpoint are dropped, or kept with a null id if ``how="left"``. Both joins
    read the mapping directly from storage, so Spark can split the partitions of skewed labels.
    """
    for label_col, endpoint in (("source_label", "i"), ("target_label", "j")):
        id_lookup = mapping.selectExpr(f"label AS {label_col}", f"id AS {endpoint}")
        ties = ties.join(id_lookup, label_col, how).drop(label_col)
    return ties


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass."""
    both_directions = "inline(array(struct(i, j), struct(j AS i, i AS j)))"
    return edges.selectExpr("* EXCEPT (i, j)", both_directions)


def lower_end_first(edges: DataFrame) -> DataFrame:
    """Canonicalize edges so that ``i <= j``, making each edge equal to its reverse."""
    return edges.selectExpr(
        "* EXCEPT (i, j)", "least(i, j) AS i", "greatest(i, j) AS j"
    )


def aggregate_edge_years(
    edges: DataFrame, by: Sequence[str], **conditions: str
) -> DataFrame:
    """Aggregate to one row per unordered pair and ``by``, with the input row count in ``rows``.

    Each named SQL predicate in ``conditions`` produces a bitmask of the years in which an edge
    satisfies it, and may reference the ``turned`` flag. Ties persist across years and are reported
    by both endpoints, so downstream joins shuffle far fewer rows. Null endpoints are kept.
    """
    bitmasks = [
        f"bit_or(IF({predicate}, {YEAR_BIT_SQL}, 0L)) AS {name}"
        for name, predicate in conditions.items()
    ]
    return (
        turn_edges(edges.selectExpr("*", "(i > j) IS TRUE AS turned"))
        .groupBy("i", "j", *by)
        .agg(F.expr("count(*) AS rows"), *map(F.expr, bitmasks))
    )


def explode_directions(pairs: DataFrame, years: Years) -> DataFrame:
    """Explode the ``DIRECTIONS`` bitmasks into one row per ``year`` and ``turned`` value."""
    both_directions = "stack(2, false, forth, true, back) AS (turned, years)"
    directed = pairs.selectExpr("* EXCEPT (forth, back)", both_directions).filter(
        "years <> 0"
    )
    return explode_year_bitmask(directed, "years", years)


def turn_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of edges flagged as ``turned``."""
    return edges.withColumns(
        {"i": F.expr("IF(turned, j, i)"), "j": F.expr("IF(turned, i, j)")}
    )


def binary_adjacency(edges: DataFrame) -> DataFrame:
    """Build the symmetric, unweighted adjacency: two rows per connected pair, one per self-loop.

    Edges are deduplicated before mirroring, which halves the shuffle.
    """
    pairs = lower_end_first(edges.select("year", "i", "j")).distinct()
    mirrored = "slice(array(struct(i, j), struct(j AS i, i AS j)), 1, IF(i = j, 1, 2))"
    return pairs.selectExpr("year", f"inline({mirrored})")


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``nodes`` (year, id, ...) to both endpoints, suffixing attributes ``_i`` and ``_j``.

    Edges with an endpoint missing from ``nodes`` are dropped unless ``how`` is "left". For an
    inner join, edges may have a ``years`` bitmask, which is expanded only after the shuffle.
    """
    attributes = [column for column in nodes.columns if column not in ("year", "id")]
    for endpoint in ("i", "j"):
        suffixed = [
            f"{attribute} AS {attribute}_{endpoint}" for attribute in attributes
        ]
        lookup = nodes.selectExpr("year", f"id AS {endpoint}", *suffixed)
        if "year" in edges.columns:
            edges = skew_join(edges, lookup, ["year", endpoint], how)
        else:
            edges = (
                skew_join(edges, lookup, [endpoint])
                .filter(contains_year_sql("years"))
                .drop("years")
            )
    return edges
