"""A Merkle manifest of a corpus: one root for all documents, and a proof of inclusion for each.

Every group of documents has a tree of its own, and the roots of those are the leaves of a tree
above them. Digests are SHA-256 in lower-case hex, and a parent is the digest of its children's
digests in a row. Proofs come from pointer jumping (Wyllie, 1979): a node holds the siblings on its
way to some ancestor, and joining the nodes to themselves doubles that way. All of it is SQL.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import null_safe_join_key
from rollbook.operators.joins import skew_join
from rollbook.operators.ranking import number_rows
from rollbook.sources.scratch import materialize, snapshot

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# The levels of the upper tree are counted from here, above those of any group's tree.
_UPPER_LEVEL = 64


def leaf_digest(fields: Sequence[str] = FIELDS) -> str:
    """SQL for a row's digest. A field is ``-`` if null, and else its bytes' count, ``:`` and it."""
    texts = [f"string(`{field}`)" for field in fields]
    framed = [f"coalesce(octet_length({text}) || ':' || {text}, '-')" for text in texts]
    return f"sha2(concat({', '.join(framed)}), 256)"


def fold_proof(leaf: str, proof: str) -> str:
    """SQL for the root that a leaf and its proof lead to."""
    return f"aggregate({proof}, {leaf}, (own, step) -> sha2(step.before || own || step.after, 256))"


def build_manifest(
    docs: DataFrame,
    group: str = "lang",
    fields: Sequence[str] = FIELDS,
    fanout: int = 2,
    lane_leaves: int = 1024,
) -> DataFrame:
    """Per row: ``doc_id``, its ``position`` from 0, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A group's leaves ascend by id, and the groups' subroots by ``group`` as UTF-8 text; null comes
    first in both. While a tree has several nodes, each run of ``fanout`` becomes one, and so does a
    shorter last run. A proof has a step per level: the siblings ``before`` and ``after``, in a row.

    Every row is a leaf, repeats included, and rows that share an id are ordered by digest. Fields
    are hashed whole, null differs from empty, and other columns are ignored. No rows give no rows.
    No task gathers over ``lane_leaves`` nodes under one key, however large a group is.
    """
    if not 2 <= fanout <= lane_leaves:
        raise ValueError("fanout must be at least 2, and at most lane_leaves")
    key = f"coalesce('=' || string(`{group}`), '') AS tree"
    hashed = materialize(
        docs.selectExpr("doc_id", key, f"{leaf_digest(fields)} AS leaf"), "leaves"
    )
    leaves = number_rows(hashed, ["tree", "doc_id", "leaf"], "position")
    lower, subroots = _build_trees(_leaves_to_nodes(leaves), 0, fanout, lane_leaves)
    trees = subroots.count()
    in_order = number_rows(subroots, ["tree"], "place")
    crown = in_order.selectExpr("'' AS tree", f"{trees}L AS width", "place", "node")
    upper, top = _build_trees(crown, _UPPER_LEVEL, fanout, lane_leaves)
    root = next((row.digest for row in top.select("node.digest").collect()), None)
    root_level = 2 * _UPPER_LEVEL if trees > 1 else _UPPER_LEVEL
    proofs = _build_proofs(lower.union(upper), root_level, lane_leaves)
    return (
        skew_join(
            leaves, subroots.selectExpr("tree", "node.digest AS subroot"), ["tree"]
        )
        .join(proofs, "position", "left")
        .withColumn("root", F.lit(root).cast("string"))
        .selectExpr(
            "doc_id",
            "position",
            "leaf",
            "subroot",
            "root",
            "coalesce(proof, array()) AS proof",
        )
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    root: str | None = None,
) -> DataFrame:
    """Per row of ``docs``: its entry in a stored manifest, ``folded_root`` and ``verified``.

    ``folded_root`` is where the row as it is now leads with its entry's proof. It is verified if
    that is ``root``, by default the manifest's own. Of the entries with its id, null included, a
    row takes the first with its digest or else the first. Without any it has nulls and isn't
    verified. Repeated rows are each checked, and no rows give no rows.
    """
    key = f"{null_safe_join_key('doc_id')} AS key"
    rows = docs.selectExpr("doc_id", key, f"{leaf_digest(fields)} AS digest")
    entries = manifest.selectExpr(key, "leaf AS digest", "position")
    for keys, name in ((["key", "digest"], "same"), (["key"], "first")):
        firsts = entries.groupBy(*keys).agg(F.min("position").alias(name))
        rows = skew_join(rows, firsts, keys, "left")
    placed = rows.selectExpr("doc_id", "digest", "coalesce(same, first) AS position")
    trusted = F.col("root") if root is None else F.lit(root)
    return (
        skew_join(placed, manifest.drop("doc_id"), ["position"], "left")
        .selectExpr(
            *manifest.columns, f"{fold_proof('digest', 'proof')} AS folded_root"
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == trusted, F.lit(False))
        )
    )


def compare_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ``doc_id`` whose rows differ: ``rows_removed``, ``rows_added`` and the ``change``.

    That is 'added' or 'removed' if the id only gained or only lost rows, and else 'changed'. No
    text is needed, and a group that has kept its subroot is set aside whole. Both manifests must
    hash the same fields. Repeats count, null is an id like any other, and either may be empty.
    """
    entries = old.selectExpr("doc_id", "leaf", "subroot", "-1 AS side").union(
        new.selectExpr("doc_id", "leaf", "subroot", "1 AS side")
    )

    def unbalanced(signed: DataFrame, *keys: str) -> DataFrame:
        return (
            signed.groupBy(*keys).agg(F.expr("sum(side) AS gain")).filter("gain <> 0")
        )

    trees = materialize(unbalanced(entries, "subroot"), "trees")
    change = "IF(rows_removed = 0, 'added', IF(rows_added = 0, 'removed', 'changed')) AS change"
    return (
        unbalanced(
            skew_join(entries, trees, ["subroot"], "left_semi"), "doc_id", "leaf"
        )
        .groupBy("doc_id")
        .agg(
            F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
            F.expr("sum(greatest(gain, 0)) AS rows_added"),
        )
        .selectExpr("*", change)
    )


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    extents = leaves.groupBy("tree").agg(
        F.expr("min(position) AS start"), F.expr("count(*) AS width")
    )
    return skew_join(leaves, materialize(extents, "trees"), ["tree"]).selectExpr(
        "tree",
        "width",
        "position - start AS place",
        "struct(position AS first, position AS last, leaf AS digest) AS node",
    )


def _build_trees(
    nodes: DataFrame, level: int, fanout: int, most: int
) -> tuple[DataFrame, DataFrame]:
    """Build trees on the ``node`` at each ``place`` of each ``tree`` of ``width`` nodes.

    Returns a pointer to its parent for every node that has one, and each tree's top ``node``. A
    pass gathers blocks of at most ``most`` nodes, and hashes all the levels above a block at once.
    """
    rise = int(math.log(most + 0.5, fanout))
    top_level = level + _UPPER_LEVEL
    pointers = []
    tops = []
    below = "element_at(levels, -1)"
    parents = f"""
        transform(
            transform(sequence(1, size({below}), {fanout}), n -> slice({below}, n, {fanout})),
            run -> struct(run[0].first AS first, element_at(run, -1).last AS last,
                          sha2(concat_ws('', run.digest), 256) AS digest))"""
    while True:
        # Levels stop at a tree's top: a lone node there is not hashed again.
        steps = f"filter(sequence(0, {rise - 1}), up -> pow({fanout}, up) < width)"
        grown = f"aggregate({steps}, array(nodes), (levels, up) -> array_append(levels, {parents}))"
        blocks = snapshot(
            nodes.groupBy("tree", "width", F.expr(f"place div {fanout**rise} AS place"))
            .agg(F.expr("sort_array(collect_list(node)) AS nodes"))
            .withColumn("levels", F.expr(grown))
            .selectExpr(
                "tree",
                f"(width - 1) div {fanout**rise} + 1 AS width",
                "place",
                "levels",
            ),
            "levels",
            unfinished="count_if(width > 1)",
        )
        pointers.append(_parent_pointers(blocks.table, level, top_level, fanout))
        nodes = blocks.table.selectExpr("tree", "width", "place", f"{below}[0] AS node")
        tops.append(nodes.filter("width = 1").select("tree", "node"))
        if not blocks.measures["unfinished"]:
            return reduce(DataFrame.union, pointers), reduce(DataFrame.union, tops)
        nodes = nodes.filter("width > 1")
        level = level + rise


def _parent_pointers(
    blocks: DataFrame, level: int, top_level: int, fanout: int
) -> DataFrame:
    """A node is known by its ``level`` and the ``first`` leaf below it, and covers up to ``last``.

    A tree's top is put at ``top_level``, whatever its height, to be a leaf of the tree above.
    """
    run = f"n div {fanout} * {fanout}"
    own = f"n % {fanout}"
    is_top = "width = 1 AND up = height - 1"
    before = f"concat_ws('', slice(nodes, int({run}) + 1, {own}).digest)"
    after = f"concat_ws('', slice(nodes, n + 2, {fanout - 1} - {own}).digest)"
    pointer = f"""
        struct({level} + up AS level, node.first AS first, node.last AS last,
               IF({is_top}, {top_level}, {level + 1} + up) AS to_level,
               nodes[{run}].first AS to_first,
               array(struct({before} AS before, {after} AS after)) AS way)"""
    return blocks.selectExpr(
        "width",
        "size(levels) - 1 AS height",
        "posexplode(slice(levels, 1, size(levels) - 1)) AS (up, nodes)",
    ).selectExpr(f"inline(transform(nodes, (node, n) -> {pointer}))")


def _build_proofs(pointers: DataFrame, root_level: int, lane_leaves: int) -> DataFrame:
    """The ``position`` and ``proof`` of every leaf that isn't the root itself.

    Half of all leaves may point at one ancestor. So an ancestor is offered once in each lane of
    leaves that it covers, and a node looks for it in its own lane. Only the levels on which leaves
    will still land jump along, which is every second one, then every fourth, and so on.
    """
    target = ["to_level", "to_first", "lane"]
    distance = 1
    stored = None
    while not stored or stored.measures["climbing"]:
        is_upper = f"level >= {_UPPER_LEVEL}"
        ancestors = pointers.filter(
            f"level % {2 * distance} = {distance} OR {is_upper}"
        ).selectExpr(
            "level AS to_level",
            "first AS to_first",
            f"explode(sequence(first div {lane_leaves}, last div {lane_leaves})) AS lane",
            "struct(to_level, to_first, way) AS onward",
        )
        jumping = pointers.filter(f"level % {2 * distance} = 0 OR {is_upper}")
        jumped = (
            jumping.selectExpr("*", f"first div {lane_leaves} AS lane")
            .join(ancestors, target, "left")
            .selectExpr(
                "level",
                "first",
                "last",
                "coalesce(onward.to_level, to_level) AS to_level",
                "coalesce(onward.to_first, to_first) AS to_first",
                "coalesce(way || onward.way, way) AS way",
            )
        )
        before = stored
        stored = snapshot(
            jumped, "pointers", climbing=f"count_if(to_level <> {root_level})"
        )
        if before:
            before.discard()
        pointers, distance = stored.table, 2 * distance
    # A group's only leaf is its subroot, and so begins in the upper tree.
    is_leaf = f"level = 0 OR level = {_UPPER_LEVEL} AND first = last"
    return pointers.filter(is_leaf).selectExpr("first AS position", "way AS proof")
