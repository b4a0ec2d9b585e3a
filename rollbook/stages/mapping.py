"""Dense person ids that are stable across years, so that yearly networks align."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ranking import number_rows
from rollbook.years import Years

MAPPING_SCHEMA = "id bigint, label bigint"

_FINGERPRINT_SQL = """
    concat_ws('-', count(*), hex(bit_xor(xxhash64(id, label))), hex(bit_xor(xxhash64(label, id))))
"""
_EMPTY_FINGERPRINT = "0"


class MappingMismatch(ValueError):
    """Two tables assign the same ids to different people, or contain different sets of people."""


def build_key_universe(persons: DataFrame) -> DataFrame:
    """Return each distinct label in the person files with the ``first_year`` it appears."""
    return persons.groupBy("label").agg(F.expr("min(year) AS first_year"))


def assign_dense_ids(universe: DataFrame, start: int = 0) -> DataFrame:
    """Add a consecutive ``id`` in order of first appearance, so later years change no ids."""
    return number_rows(universe, ["first_year", "label"], "id", start)


def build_mapping(persons: DataFrame) -> DataFrame:
    """Return the ``id`` and ``label`` of everyone in the person files."""
    return assign_dense_ids(build_key_universe(persons)).select("id", "label")


def mapping_fingerprint(mapping: DataFrame) -> str:
    """Return a checksum of the (id, label) pairs that is independent of row order."""
    return mapping.selectExpr(_FINGERPRINT_SQL).first()[0]


def validate_mapping(nodes: DataFrame, fingerprint: str, years: Years) -> None:
    """Raise ``MappingMismatch`` unless the mapping in each of ``years`` matches ``fingerprint``."""
    fingerprints = dict(nodes.groupBy("year").agg(F.expr(_FINGERPRINT_SQL)).collect())
    if mismatched := [
        str(year)
        for year in years
        if fingerprints.get(year, _EMPTY_FINGERPRINT) != fingerprint
    ]:
        raise MappingMismatch(
            f"the nodes of {', '.join(mismatched)} were made over another mapping"
        )
