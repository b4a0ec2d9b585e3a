"""Multilayer edge lists and adjacency tables for network analysis, keyed by dense person ids."""

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.network.storage import StoredNetwork, write_network
from rollbook.operators.edges import (
    DIRECTIONS,
    encode_edges,
    aggregate_edge_years,
    lower_end_first,
    explode_directions,
    turn_edges,
)
from rollbook.operators.joins import repartition_for_fan_out, skew_join
from rollbook.operators.keys import get_latest_per_key
from rollbook.plans.ledger import RunLedger
from rollbook.plans.panel import open_panel
from rollbook.plans.study import Study
from rollbook.plans.workspace import Workspace, resolve_work_dir
from rollbook.session import small_tasks
from rollbook.sources.scratch import materialize
from rollbook.years import STUDY_YEARS, Years, explode_year_bitmask

_LABEL_TO_ID_COLUMN = {"source_label": "i", "target_label": "j"}
_ID_TO_LABEL_COLUMN = {
    id_col: label_col for label_col, id_col in _LABEL_TO_ID_COLUMN.items()
}


def layer_catalog(code_lists: DataFrame) -> DataFrame:
    """Return ``layer``, ``layer_name``, ``layer_group`` and ``layer_bit`` for each valid layer."""
    layer_codes = code_lists.filter(
        "list_name = 'layer' AND string(try_cast(code AS int)) = code"
    )
    return (
        get_latest_per_key(layer_codes, ["code"], ["row_no"])
        .filter("maps_to IS NOT NULL AND bit_no BETWEEN 0 AND 62")
        .selectExpr(
            "try_cast(code AS int) AS layer",
            "caption AS layer_name",
            "maps_to AS layer_group",
            "shiftleft(1L, bit_no) AS layer_bit",
        )
    )


class Network(Study):
    """A study with its tie network.

    ``network_dir`` points to a stored network, which avoids re-encoding the ties. ``panel_dir``
    points to a run's working directory, which avoids rebuilding the panel. Either may cover more
    than ``years``; its id-to-label mapping is reused, never regenerated. If both are given and the
    panel was built with a different mapping, ``MappingMismatch`` is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        years: Years = STUDY_YEARS,
        network_dir: str | None = None,
        panel_dir: str | None = None,
    ):
        self._stored = StoredNetwork(spark, network_dir) if network_dir else None
        self._span = (min(years), max(years))
        mapping = None
        if panel_dir:
            self._span = RunLedger(spark, panel_dir).year_range()
            mapping = Workspace(spark, panel_dir, *self._span).mapping.read()
            self.panel = open_panel(spark, panel_dir, years)
        if stored := self._stored:
            stored.require_years(years)
            self._span = stored.manifest.start_year, stored.manifest.end_year
            mapping = stored.mapping
            self.catalog = stored.layers
            if panel_dir:
                stored.require_same_people(self.panel, years)
            elif stored.manifest.node_schema:
                self.panel = stored.nodes(years)
        super().__init__(spark, data_dir, years, mapping)

    @cached_property
    def catalog(self) -> DataFrame:
        """The layer catalog, materialized so Spark can estimate its size and broadcast it."""
        return materialize(layer_catalog(self.register("code_lists")), "layers")

    @cached_property
    def _tie_rows(self) -> int:
        ties = (
            self._stored.edges(self.years)
            if self._stored
            else self.yearly("network_ties")
        )
        return ties.count()

    def small_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that scales the task count to the number of ties."""
        return small_tasks(self.spark, self._tie_rows)

    @cached_property
    def ties(self) -> DataFrame:
        """Directed ties with a catalogued layer and mapped endpoints, including duplicates."""
        if self._stored:
            return self._stored.edges(self.years)
        catalogued_ties = skew_join(
            self.yearly("network_ties"), self.catalog, ["layer"]
        )
        return encode_edges(catalogued_ties, self.mapping)

    def pairs(self, *by: str, **conditions: str) -> DataFrame:
        """Apply ``aggregate_edge_years`` to the ``ties`` and materialize the result.

        Either endpoint may have the lower id. Labels are encoded as ids after aggregation, so the
        lookup runs only once per output row.
        """
        with self.small_tasks():
            if self._stored:
                pairs = aggregate_edge_years(self.ties, by, **conditions)
            else:
                ties = skew_join(self.yearly("network_ties"), self.catalog, ["layer"])
                pairs = aggregate_edge_years(
                    ties.withColumnsRenamed(_LABEL_TO_ID_COLUMN), by, **conditions
                )
                pairs = encode_edges(
                    pairs.withColumnsRenamed(_ID_TO_LABEL_COLUMN), self.mapping
                )
            return materialize(pairs.drop("rows"), "pairs")

    def lasting_edges(self, *by: str) -> DataFrame:
        """Return distinct (``by``, i, j) edges with i < j, each with a ``years`` bitmask."""
        return lower_end_first(self.pairs(*by, years="true").filter("i <> j"))

    def ties_by_pair(self) -> DataFrame:
        """Return deduplicated ties, with ``turned`` marking those directed from ``j`` to ``i``.

        All ties of a pair are co-located in one small partition, so grouping them needs no shuffle.
        """
        with self.small_tasks():
            layer_pairs = self.pairs("layer", **DIRECTIONS).join(self.catalog, "layer")
            return explode_directions(
                repartition_for_fan_out(layer_pairs, "i", "j"), self.years
            )

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct (year, layer_group, i, j) edges with i < j."""
        return explode_year_bitmask(
            self.lasting_edges("layer_group"), "years", self.years
        )

    @cached_property
    def contacts(self) -> DataFrame:
        """Distinct (year, i, j) edges with i < j, merged across all layers."""
        return explode_year_bitmask(self.lasting_edges(), "years", self.years)

    def store(self, folder: str, nodes: DataFrame | None = None) -> StoredNetwork:
        """Write the deduplicated ties, layer catalog, id mapping and optional ``nodes``.

        Reports how many tie rows were dropped for an unknown endpoint or an unknown layer. Rows
        with both problems count only as an unknown endpoint.
        """
        ties = self.yearly("network_ties").withColumnsRenamed(_LABEL_TO_ID_COLUMN)
        pairs = aggregate_edge_years(ties, ["layer"], **DIRECTIONS).withColumnsRenamed(
            _ID_TO_LABEL_COLUMN
        )
        encoded_pairs = encode_edges(pairs, self.mapping, "left")
        has_ids = "i IS NOT NULL AND j IS NOT NULL"
        observation = Observation()
        valid_pairs = (
            skew_join(encoded_pairs, self.catalog, ["layer"], "left")
            .observe(
                observation,
                F.expr("sum(rows) AS tie_rows"),
                F.expr(f"sum(IF({has_ids}, 0, rows)) AS unknown_end"),
                F.expr(
                    f"sum(IF({has_ids} AND layer_bit IS NULL, rows, 0)) AS unknown_layer"
                ),
            )
            .filter(f"{has_ids} AND layer_bit IS NOT NULL")
        )
        edges = turn_edges(explode_directions(valid_pairs, self.years))
        edges = edges.select("year", "i", "j", *self.catalog.columns)
        tables = self.mapping, self.catalog, edges, nodes
        with self.small_tasks():
            stored = write_network(folder, self._span, self.years, *tables)
        row_counts = {name: count or 0 for name, count in observation.get.items()}
        Workspace(self.spark, folder).report("dropped_ties", [row_counts])
        return stored


def layered_network(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the deduplicated directed ties with ids and layer metadata, partitioned by year.

    The output is a stored network whose nodes have ids and labels, but no other attributes.
    """
    return (
        Network(spark, data_dir, years)
        .store(resolve_work_dir(spark, output_dir))
        .edges(years)
    )


class LayerBitsets:
    """Encodes the layers in a group of ties as 64-bit words, with one bit per catalogued layer.

    Bitwise aggregation is twice as fast as ``collect_set``. The catalog's ``layer_bit`` can't be
    used because two layers may share a bit. Collecting the catalog is safe: it has one row per
    layer, regardless of the number of ties.
    """

    def __init__(self, catalog: DataFrame):
        layers = catalog.select("layer", "layer_group").collect()
        self._words = {
            f"_word_{n}": layers[n : n + 64] for n in range(0, len(layers), 64)
        }
        self._groups = sorted({group for _, group in layers})

    def words(self) -> list[Column]:
        """Return the bitset aggregate expressions that ``size`` and ``groups`` depend on."""
        aggregates = []
        for word, layers in self._words.items():
            pos = f"array_position(array({', '.join(str(layer) for layer, _ in layers)}), layer)"
            bit = f"IF({pos} > 0, shiftleft(1L, {pos} - 1), 0L)"
            aggregates.append(F.expr(f"bit_or({bit}) AS {word}"))
        return aggregates

    def size(self) -> Column:
        return sum(map(F.bit_count, self._words), F.lit(0))

    def groups(self) -> Column:
        """Return the distinct layer groups in the bitset, in ascending order."""
        group_exprs = [F.when(self._has(group), F.lit(group)) for group in self._groups]
        return F.array_compact(F.array(*group_exprs)).cast("array<string>")

    def _has(self, layer_group: str) -> Column:
        predicates = []
        for word, layers in self._words.items():
            bits = [
                f"shiftleft(1L, {n})"
                for n, (_, group) in enumerate(layers)
                if group == layer_group
            ]
            predicates.append(f"{word} & ({' | '.join(bits) or 0}) <> 0")
        return F.expr(" OR ".join(predicates))


def multilayer_adjacency(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Build a directed adjacency table with a bitmask of the layers connecting each pair."""
    network = Network(spark, data_dir, years, network_dir)
    bitsets = LayerBitsets(network.catalog)
    return (
        network.ties_by_pair()
        .groupBy("year", "i", "j", "turned")
        .agg(F.expr("bit_or(layer_bit) AS layer_mask"), *bitsets.words())
        .transform(turn_edges)
        .withColumns({"layers": bitsets.size(), "layer_groups": bitsets.groups()})
        .select("year", "i", "j", "layer_mask", "layers", "layer_groups")
    )


def grouped_undirected_edges(
    spark: SparkSession,
    data_dir: str,
    years: Years = STUDY_YEARS,
    network_dir: str | None = None,
) -> DataFrame:
    """Build an undirected edge list per layer group, with layer counts and a reciprocity flag."""
    network = Network(spark, data_dir, years, network_dir)
    bitsets = LayerBitsets(network.catalog)
    return (
        network.ties_by_pair()
        .filter("i <> j")
        .groupBy("year", "layer_group", "i", "j")
        .agg(
            F.expr("bool_or(turned) AND bool_or(NOT turned) AS mutual"),
            *bitsets.words(),
        )
        .transform(lower_end_first)
        .select(
            "year", "layer_group", "i", "j", bitsets.size().alias("layers"), "mutual"
        )
    )
