"""Exact Jaccard similarity self-join of documents on word shingles, using PartEnum signatures.

Each document is represented by its set of distinct ``width``-word shingles, with A-Z lower-cased.
A shorter text becomes a single shingle; a null or wordless text has an empty set and matches
nothing. Shingles are compared by 64-bit hash. Rows with a null ``doc_id`` are skipped, duplicate
ids use ``max(text)``, and other columns are ignored. A very long text stays one large set.

1. A single aggregation finds the signatures unique to one document. Most documents have too many
   of these to match anything and are pruned.
2. Identical sets are deduplicated, regardless of the number of copies.
3. Prefix filtering: similar sets share at least k signatures, so each set drops its k - 1 most
   frequent ones. This removes boilerplate signatures.
4. Sets are assigned to blocks of bounded size that co-locate likely matches. Blocks that share a
   signature are compared exactly, so candidate document pairs are never materialized.
5. Before the many blocks of a hot signature are paired, sets with too many unique shingles to match
   any other are pruned from it. This removes pages generated from the same template.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.part_enum import PartEnum
from rollbook.llm.shingles import (
    LINK_SCHEMA,
    SHINGLE_SET_SCHEMA,
    SIGNATURE_SCHEMA,
    compare_blocks,
    describe_sets,
    sign_texts,
)
from rollbook.operators.components import connected_components
from rollbook.operators.joins import skew_join, join_group_aggregates
from rollbook.sources.scratch import ScratchFolder, materialize, scratch_scope, snapshot

# Approximate block size. Each set costs its shingle count plus 1,000, which caps the sets per block.
BLOCK_SHINGLES = 250_000
_SET_OVERHEAD = 1_000


def near_duplicate_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each document.

    ``component_id`` is the smallest id reachable through links with similarity of at least
    ``threshold``, and ``set_id`` is the smallest id with an identical set. Components are exact,
    but already connected sets aren't compared, so even a very large cluster of near-duplicates has
    near-linear cost. Empty input returns no rows.
    """
    output = ScratchFolder(docs.sparkSession, "classes")
    with scratch_scope():
        join = _SimilarityJoin(docs, width, threshold, block_shingles)
        links = materialize(join.links_within_homes(), "links")
        components = connected_components(links, by=())
        cross_links = snapshot(join.links_between(components), "links")
        if cross_links.rows:
            components = connected_components(links.union(cross_links.table), by=())
        set_components = components.withColumnRenamed("id", "set_id")
        classes = skew_join(join.members, set_components, ["set_id"], "left")
        return output.store(
            classes.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, set_id) AS component_id",
                "set_id",
            )
        )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return all similar pairs of sets: ``i`` < ``j``, ``intersection_size``, ``union_size``.

    Each distinct set is identified by its smallest document id. Unlike ``near_duplicate_classes``,
    the output is quadratic in the size of a near-duplicate cluster.
    """
    output = ScratchFolder(docs.sparkSession, "pairs")
    with scratch_scope():
        return output.store(
            _SimilarityJoin(docs, width, threshold, block_shingles).all_links()
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per near-duplicate class, with its smallest id. All null-id rows are kept."""
    representatives = near_duplicate_classes(docs, **options).where(
        "doc_id = component_id"
    )
    rows = pack_into_struct(docs).selectExpr("doc", "doc.doc_id")
    deduplicated = (
        rows.join(representatives, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.expr("max_by(doc, struct(doc.text)) AS doc"))
    )
    return deduplicated.unionByName(rows.where("doc_id IS NULL")).select("doc.*")


class _SimilarityJoin:
    """Materialized intermediate tables for a similarity join.

    ``members`` (doc_id, n_shingles, set_id) contains every document. ``sets`` (id, n_shingles,
    shingles) and ``postings`` (id, signature, leader) contain the distinct sets that may match.
    """

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_shingles: int
    ):
        self.scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self.width = width
        self.block_shingles = block_shingles
        texts = docs.selectExpr("bigint(doc_id)", "text").where("doc_id IS NOT NULL")
        shingle_sets = materialize(self._describe(texts), "sets")
        digests = shingle_sets.select("doc_id", "n_shingles", "digest")
        with_min_id = join_group_aggregates(
            digests, ["digest"], F.expr("min(doc_id) AS id")
        )
        self.members = materialize(
            with_min_id.selectExpr(
                "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, id) AS set_id"
            ),
            "members",
        )
        self.sets = shingle_sets.where("shingles IS NOT NULL").withColumnRenamed(
            "doc_id", "id"
        )
        duplicates = self.members.where("doc_id <> set_id")
        doc_bands = shingle_sets.select("doc_id", "bands").join(
            duplicates, "doc_id", "left_anti"
        )
        self.postings = materialize(self._rarer_signatures(doc_bands), "postings")

    def links_within_homes(self) -> DataFrame:
        """Compare each block with itself and its ``home``'s first block. This finds most links."""
        layout = self._lay_out(
            self.postings.selectExpr("*", "id AS component", "true AS seeking")
        )
        other_expr = "explode(array_distinct(array(block, first_block))) AS other"
        return self._compare(
            layout, layout.selectExpr("block", other_expr).distinct(), spanning=True
        )

    def links_between(self, components: DataFrame) -> DataFrame:
        """Compare all blocks in which sets from different ``components`` still share a signature.

        At least one set of each such pair is outside the signature's largest component, so only
        those sets go on the probe side of the join (``seeking``).
        """
        postings = self.postings.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        largest_component_expr = "max_by(component, struct(count, component)) AS major"
        cross_component_signatures = (
            postings.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                F.expr(largest_component_expr),
                F.expr("sum(count) - max(count) AS seekers"),
            )
            .where("seekers > 0")
        )
        postings = skew_join(
            postings, cross_component_signatures, ["signature"]
        ).selectExpr(*postings.columns, "component <> major AS seeking", "seekers")
        return self._compare_by_signature(self._thin_crowds(postings), spanning=True)

    def all_links(self) -> DataFrame:
        postings = self.postings.selectExpr("*", "id AS component", "true AS seeking")
        postings = join_group_aggregates(
            postings, ["signature"], F.expr("count(*) AS seekers")
        )
        return self._compare_by_signature(
            self._thin_crowds(postings), spanning=False
        ).distinct()

    def _thin_crowds(self, postings: DataFrame) -> DataFrame:
        """Prune postings that can't produce a link, for sets that have a hot signature.

        A signature is hot if it has more ``seekers`` than fit in a block. Among these sets, a
        pair's overlap is bounded by the number of either set's shingles that also occur in another
        component. This limits the size of set that each can match (``room``), and a pair must
        satisfy both limits.
        """
        is_hot = f"seekers > {self.block_shingles // _SET_OVERHEAD}"
        checkpoint = snapshot(postings, "postings", crowded=f"count_if({is_hot})")
        if not checkpoint.measures["crowded"]:
            return checkpoint.table
        hot_sets = checkpoint.table.where(is_hot).select("id", "component").distinct()
        with_bounds = join_group_aggregates(
            checkpoint.table.join(
                materialize(self._rooms(hot_sets), "rooms"), "id", "left"
            ),
            ["signature"],
            F.expr("bool_or(room IS NULL) AS has_outsider"),
            F.expr("min(n_shingles) AS smallest"),
            F.expr("max(room) AS most_room"),
        )
        candidates = with_bounds.where(
            "has_outsider OR smallest <= room AND n_shingles <= most_room"
        )
        return materialize(candidates.select(*postings.columns), "postings")

    def _rooms(self, hot_sets: DataFrame) -> DataFrame:
        """Compute each set's maximum match size. Rehashing collisions can only loosen the bound."""
        offsets_expr = "sequence(1, length(shingles), 8)"
        shingle_expr = f"explode(transform({offsets_expr}, at -> xxhash64(substring(shingles, at, 8))))"
        shingles = self.sets.join(hot_sets, "id").selectExpr(
            "id", "component", "n_shingles", f"{shingle_expr} AS shingle"
        )
        is_shared = F.expr("min(component) < max(component) AS is_shared")
        shared_shingles = shingles.groupBy("shingle").agg(is_shared).where("is_shared")
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        return (
            skew_join(
                shingles, materialize(shared_shingles, "shingles"), ["shingle"], "left"
            )
            .groupBy("id", "n_shingles")
            .agg(
                F.expr(
                    f"count(is_shared) * {numerator + denominator} div {numerator} - n_shingles AS room"
                )
            )
        )

    def _describe(self, texts: DataFrame) -> DataFrame:
        sign_fn, describe_fn = (
            partial(func, width=self.width, scheme=self.scheme)
            for func in (sign_texts, describe_sets)
        )
        unique_signature_counts = (
            texts.mapInArrow(sign_fn, from_arrow_schema(SIGNATURE_SCHEMA))
            .selectExpr("doc_id", "band", "explode(signatures) AS signature")
            .groupBy("signature")
            .agg(
                *map(
                    F.expr,
                    ["count(*) AS n", "min(doc_id) AS doc_id", "min(band) AS band"],
                )
            )
            .where("n = 1")
            .groupBy("doc_id", "band")
            .count()
            .groupBy("doc_id")
            .agg(
                F.expr("map_from_entries(collect_list(struct(band, count))) AS private")
            )
        )
        # Rows with the same id have their unique signature counts merged, so those can't be used to prune.
        return (
            texts.groupBy("doc_id")
            .agg(F.expr("max(text) AS text"), F.expr("count(*) AS n"))
            .join(materialize(unique_signature_counts, "private"), "doc_id", "left")
            .selectExpr("doc_id", "text", "IF(n = 1, private, NULL) AS private")
            .mapInArrow(describe_fn, from_arrow_schema(SHINGLE_SET_SCHEMA))
        )

    @staticmethod
    def _rarer_signatures(doc_bands: DataFrame) -> DataFrame:
        """Prefix-filter in one global order, so a similar pair keeps its rarest shared signature."""
        postings = doc_bands.selectExpr("doc_id AS id", "inline(bands)").selectExpr(
            "id", "band", "least_shared", "explode(signatures) AS signature"
        )
        shared_signatures = (
            postings.groupBy("signature")
            .agg(F.expr("count(*) AS n"), F.expr("min(id) AS leader"))
            .where("n > 1")
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY id, band ORDER BY n DESC, signature)"
        )
        return (
            skew_join(postings, shared_signatures, ["signature"])
            .selectExpr(
                "id", "signature", "leader", f"{rank_expr} >= least_shared AS kept"
            )
            .where("kept")
            .drop("kept")
        )

    def _lay_out(self, postings: DataFrame) -> DataFrame:
        """Assign each set a ``block`` by ``home``, the smallest id it shares a signature with."""
        set_groups = postings.groupBy("id", "component").agg(
            F.expr("min(leader) AS home"), F.expr("bool_or(seeking) AS seeking")
        )
        with_sizes = set_groups.join(
            self.members.selectExpr("doc_id AS id", "n_shingles"), "id"
        )
        num_blocks_expr = (
            f"ceil(sum(n_shingles + {_SET_OVERHEAD}) / {self.block_shingles}) AS blocks"
        )
        block_expr = "xxhash64(home, seeking, pmod(xxhash64({}), blocks)) AS {}".format
        layout = join_group_aggregates(
            with_sizes,
            ["home", "seeking"],
            F.expr(num_blocks_expr),
            F.expr("min(id) AS first"),
        ).selectExpr(
            "id",
            "component",
            block_expr("id", "block"),
            block_expr("first", "first_block"),
        )
        return materialize(layout, "layout")

    def _compare_by_signature(self, postings: DataFrame, spanning: bool) -> DataFrame:
        layout = self._lay_out(postings)
        signature_blocks = (
            postings.join(layout.select("id", "block"), "id")
            .groupBy("signature", "block")
            .agg(F.expr("bool_or(seeking) AS seeking"))
        )
        other_blocks = signature_blocks.selectExpr("signature", "block AS other")
        pairs = skew_join(
            signature_blocks.where("seeking"), other_blocks, ["signature"]
        ).selectExpr("least(block, other) AS block", "greatest(block, other) AS other")
        return self._compare(layout, pairs.distinct(), spanning)

    def _compare(
        self, layout: DataFrame, pairs: DataFrame, spanning: bool
    ) -> DataFrame:
        blocks = (
            layout.join(self.sets, "id")
            .groupBy("block")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(id, component, shingles))) AS sets"
                )
            )
        )
        compare_fn = partial(
            compare_blocks, threshold=self.scheme.threshold, spanning=spanning
        )
        joined = skew_join(pairs, blocks, ["block"])
        joined = skew_join(joined, blocks.toDF("other", "others"), ["other"])
        return joined.select("sets", "others").mapInArrow(
            compare_fn, from_arrow_schema(LINK_SCHEMA)
        )
