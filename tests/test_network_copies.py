"""Tests for integrity checks on copies of a stored network, using synthetic data."""

import shutil

import pytest

from rollbook import cli
from rollbook.network.publishing import verify_network
from rollbook.network.storage import (
    EDGE_SCHEMA,
    LAYER_SCHEMA,
    CorruptNetworkError,
    write_network,
)
from rollbook.operators.fingerprints import fingerprint, yearly_fingerprints
from rollbook.operators.schema import create_inline_table
from rollbook.session import run_concurrently
from rollbook.sources.exports import MissingOutputError
from rollbook.stages.mapping import MAPPING_SCHEMA
from rollbook.years import repeat_per_year

# The last year has no edges.
YEARS = [2021, 2022, 2023]
LAYER = (401, "housemate", "household", 1)
EDGES = [(2021, 0, 1, *LAYER), (2022, 0, 1, *LAYER), (2022, 1, 2, *LAYER)]


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    mapping_df = create_inline_table(spark, [(0, 70), (1, 80), (2, 90)], MAPPING_SCHEMA)
    return write_network(
        str(tmp_path_factory.mktemp("network")),
        (2021, 2023),
        YEARS,
        mapping_df,
        create_inline_table(spark, [LAYER], LAYER_SCHEMA),
        create_inline_table(spark, EDGES, f"year int, {EDGE_SCHEMA}"),
        repeat_per_year(mapping_df, YEARS).selectExpr("*", "id > 0 AS active"),
    )


def copy_network_excluding(network, folder, *excluded_paths: str) -> str:
    def get_ignored_names(parent: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{parent}/{name}".endswith(excluded_paths)]

    return str(
        shutil.copytree(network.folder, folder / "copy", ignore=get_ignored_names)
    )


def test_fingerprint_detects_duplicates_and_null_positions_but_ignores_row_order(spark):
    a = (2021, 1, None)
    b = (2021, None, 1)
    c = (2021, 2, 2)
    datasets = [[a, c], [c, a], [b, c], [a, a], [c, c], [a], []]
    dfs = [
        create_inline_table(spark, records, "year int, x int, y int")
        for records in datasets
    ]
    fingerprints = run_concurrently(
        spark, [lambda df=df: fingerprint(df) for df in dfs]
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(fingerprints) - 1
    )
    assert yearly_fingerprints(dfs[0], [2021, 2022]) == {
        2021: fingerprints[0],
        2022: fingerprints[-1],
    }


def test_verification_accepts_repartitioned_copy_with_subset_of_years(
    network, tmp_path
):
    copy_dir = copy_network_excluding(network, tmp_path, "year=2021", "edges/year=2022")
    network.edges([2022]).drop("year").repartition(2).write.parquet(
        f"{copy_dir}/edges/year=2022"
    )
    cli.main(f"verify-network --network-dir {copy_dir} --years 2022-2023".split())
    with pytest.raises(MissingOutputError, match="2021"):
        cli.main(f"verify-network --network-dir {copy_dir}".split())


def test_verification_reports_all_corrupt_paths(spark, network, tmp_path):
    corrupt_dfs = {
        "edges/year=2021": network.edges([2022]).drop("year"),
        "edges/year=2022": network.edges([2022]).drop("year").filter("i = 0"),
        "layers": network.layers.replace("household", "work"),
        "mapping": network.mapping.selectExpr("2 - id AS id", "label"),
        "nodes/year=2023": network.nodes([2023]).selectExpr(
            "id", "label", "true AS active"
        ),
    }
    copy_dir = copy_network_excluding(network, tmp_path, *corrupt_dfs)
    for relative_path, df in corrupt_dfs.items():
        df.write.parquet(f"{copy_dir}/{relative_path}")
    with pytest.raises(
        CorruptNetworkError, match=f"published in {', '.join(corrupt_dfs)}$"
    ):
        verify_network(spark, copy_dir)
