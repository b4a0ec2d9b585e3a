"""Self-contained storage for a network's edges, nodes, layer catalog and id mapping.

Ids depend on the year range they were assigned over. Storing the mapping with the edges allows any
subset of years to be read with consistent ids, without access to the registers. The manifest holds
a fingerprint of each table or year partition, which is used to verify the integrity of a copy.
"""

import json
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.fingerprints import fingerprint, yearly_fingerprints
from rollbook.session import run_concurrently
from rollbook.sources.exports import (
    MissingOutputError,
    read_yearly_table,
    write_yearly_table,
)
from rollbook.sources.files import exists, publish_text, read_text, require_absent
from rollbook.stages.mapping import (
    MAPPING_SCHEMA,
    mapping_fingerprint,
    validate_mapping,
)
from rollbook.years import Years, repeat_per_year

LAYER_SCHEMA = "layer int, layer_name string, layer_group string, layer_bit bigint"
EDGE_SCHEMA = f"i bigint, j bigint, {LAYER_SCHEMA}"

_MANIFEST = "network.json"
_PARTS = (_MANIFEST, "edges", "layers", "mapping", "nodes")


class CorruptNetworkError(ValueError):
    """Raised when a stored network's data does not match its published fingerprints."""


@dataclass(frozen=True)
class Manifest:
    """Network metadata: the id mapping's year range, stored ``years`` and optional node schema.

    ``contents`` maps the relative path of each table or year partition to its fingerprint.
    """

    start_year: int
    end_year: int
    years: list[int]
    mapping_fingerprint: str
    node_schema: str | None
    contents: dict[str, str] = field(default_factory=dict)


class StoredNetwork:
    """Reads the network in ``folder``. Requesting a missing year raises ``MissingOutputError``.

    ``draft`` is an in-memory manifest used to read a network that has not been published yet.
    """

    def __init__(self, spark: SparkSession, folder: str, draft: Manifest | None = None):
        if not draft and not exists(spark, f"{folder}/{_MANIFEST}"):
            raise MissingOutputError(f"no complete network is stored in {folder}")
        self.spark, self.folder = spark, folder
        self.manifest = draft or Manifest(
            **json.loads(read_text(spark, f"{folder}/{_MANIFEST}"))
        )
        self.mapping = spark.read.schema(MAPPING_SCHEMA).parquet(f"{folder}/mapping")
        self.layers = spark.read.schema(LAYER_SCHEMA).parquet(f"{folder}/layers")

    def edges(self, years: Years) -> DataFrame:
        self.require_years(years)
        return read_yearly_table(self.spark, f"{self.folder}/edges", years, EDGE_SCHEMA)

    def nodes(self, years: Years) -> DataFrame:
        """Return each node's ``id`` and ``label`` per year, with any stored attributes."""
        self.require_years(years)
        if not (schema := self.manifest.node_schema):
            return repeat_per_year(self.mapping, years)
        return read_yearly_table(self.spark, f"{self.folder}/nodes", years, schema)

    def require_years(self, years: Years) -> None:
        if missing := [str(year) for year in years if year not in self.manifest.years]:
            raise MissingOutputError(
                f"{self.folder} has no network for {', '.join(missing)}"
            )

    def require_same_people(self, nodes: DataFrame, years: Years) -> None:
        """Raise ``MappingMismatch`` unless ``nodes`` has this network's ids in all ``years``."""
        validate_mapping(nodes, self.manifest.mapping_fingerprint, years)

    def require_intact(self, years: Years) -> None:
        """Verify fingerprints for ``years``; raise ``CorruptNetworkError`` listing mismatches."""
        expected = self.manifest.contents
        actual = self.read_contents(years)
        if changed := sorted(
            path for path in actual if actual[path] != expected.get(path)
        ):
            raise CorruptNetworkError(
                f"{self.folder} is not as published in {', '.join(changed)}"
            )

    def read_contents(self, years: Years) -> dict[str, str]:
        """Compute current fingerprints of the mapping, the layers and the given year partitions."""

        def hash_table(path: str, df: DataFrame) -> dict[str, str]:
            return {path: fingerprint(df)}

        def hash_partitions(path: str, df: DataFrame) -> dict[str, str]:
            return {
                f"{path}/year={y}": digest
                for y, digest in yearly_fingerprints(df, years).items()
            }

        scans = [
            partial(hash_table, "mapping", self.mapping),
            partial(hash_table, "layers", self.layers),
            partial(hash_partitions, "edges", self.edges(years)),
        ]
        if self.manifest.node_schema:
            scans.append(partial(hash_partitions, "nodes", self.nodes(years)))
        return {
            path: digest
            for result in run_concurrently(self.spark, scans)
            for path, digest in result.items()
        }


def write_network(
    folder: str,
    year_range: tuple[int, int],
    years: Years,
    mapping: DataFrame,
    layers: DataFrame,
    edges: DataFrame,
    nodes: DataFrame | None = None,
) -> StoredNetwork:
    """Write the given ``years`` of a network whose ``mapping`` was built over ``year_range``.

    The network becomes readable only after all tables are written and the nodes are validated
    against the mapping. It is never overwritten or appended to, since that could mix ids from
    different mappings.
    """
    spark = mapping.sparkSession
    require_absent(spark, folder, _PARTS)
    actions = [
        lambda: mapping_fingerprint(mapping),
        lambda: mapping.write.parquet(f"{folder}/mapping"),
        lambda: layers.write.parquet(f"{folder}/layers"),
        lambda: write_yearly_table(edges, f"{folder}/edges", years),
    ]
    if nodes is not None:
        actions.append(lambda: write_yearly_table(nodes, f"{folder}/nodes", years))
    mapping_digest = run_concurrently(spark, actions)[0]
    schema = None if nodes is None else nodes.drop("year").schema.toDDL()
    network = StoredNetwork(
        spark, folder, Manifest(*year_range, sorted(years), mapping_digest, schema)
    )
    if schema:
        network.require_same_people(network.nodes(years), years)
    manifest = replace(network.manifest, contents=network.read_contents(years))
    publish_text(spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest), indent=1))
    return StoredNetwork(spark, folder)
