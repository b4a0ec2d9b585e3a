"""Tests for published outputs: single-file node exports and networks stored with their nodes."""

import csv
import gzip
import json
import shutil
import zlib
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.network.layers import layered_network
from rollbook.network.publishing import stored_network
from rollbook.network.storage import StoredNetwork
from rollbook.operators.schema import create_inline_table
from rollbook.plans.end_to_end import publish_node_files
from rollbook.plans.ledger import RunLedger
from rollbook.plans.panel import open_panel, run_panel
from rollbook.sources import single_files
from rollbook.sources.files import locate
from rollbook.sources.single_files import read_csv_file, write_yearly_files
from rollbook.stages.combine import NODE_COLUMNS, node_columns
from rollbook.stages.mapping import MAPPING_SCHEMA, mapping_fingerprint
from tests.support import get_file_mtimes, query, read_parts, rows

YEARS = range(2009, 2024)


def get_node_file_path(work_dir: Path, year: int) -> Path:
    return work_dir / f"yearly_node_files/nodes_start_2009_end_2023_year_{year}.csv.gz"


def count_gzip_members(content: bytes) -> int:
    decompressor = zlib.decompressobj(wbits=31)
    decompressor.decompress(content)
    return 1 + count_gzip_members(decompressor.unused_data) if content else 0


@pytest.fixture(scope="module")
def run(spark, small_data, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("run")
    year_args = "--start-year 2009 --end-year 2023"
    cli.main(
        f"run --data-dir {small_data} {year_args} --work-dir {work_dir} --single-files".split()
    )
    return work_dir


@pytest.fixture(scope="module")
def network(small_data, run, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("network")
    dir_args = f"--data-dir {small_data} --panel-dir {run} --output-dir {output_dir}"
    cli.main(f"network {dir_args} --years 2009-2023".split())
    return str(output_dir)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_merges_partitions_into_single_sorted_file(spark, tmp_path, scheme):
    output_dir = f"{tmp_path}/a b"
    if scheme == "viewfs":
        # Mount the same directory on a file system that only Hadoop clients can access.
        mount_key = "fs.viewfs.mounttable.remote.link./data"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        output_dir = "viewfs://remote/data/a b"
    texts = ["plain", 'with "quotes", commas', " é\n\\ ", "", None]
    records = [(2015, n, texts[n % 5]) for n in range(200)]
    df = create_inline_table(
        spark, [*records[::-1], (2017, 0, "x")], "year int, n int, `a,b` string"
    )
    filenames = {2015: "full.csv.gz", 2016: "empty.csv.gz"}
    for input_df in (df.limit(3), df):
        write_yearly_files(
            input_df.repartitionByRange(12, "year", "n"), output_dir, filenames, ["n"]
        )

    output_files = {path.name: path for path in (tmp_path / "a b").glob("[!.]*")}
    assert output_files.keys() == set(filenames.values())
    assert count_gzip_members(output_files["full.csv.gz"].read_bytes()) > 10
    assert gzip.decompress(output_files["empty.csv.gz"].read_bytes()) == b'n,"a,b"\n'
    csv_rows = list(
        csv.reader(
            gzip.open(output_files["full.csv.gz"], "rt", newline="", encoding="utf-8")
        )
    )
    assert csv_rows == [["n", "a,b"], *[[str(n), text or ""] for _, n, text in records]]
    loaded_df = read_csv_file(spark, f"{output_dir}/full.csv.gz", "n int, `a,b` string")
    assert rows(loaded_df) == [(n + 1, n, text) for _, n, text in records]


def test_uses_native_concat_when_file_system_supports_it(spark, tmp_path, monkeypatch):
    # Like HDFS, the raw local file system (without the checksum wrapper) supports concat.
    raw_fs = locate(spark, str(tmp_path))[0].getRaw()
    assert raw_fs.hasPathCapability(
        locate(spark, str(tmp_path))[1], "fs.capability.paths.concat"
    )
    monkeypatch.setattr(
        single_files, "locate", lambda spark, path: (raw_fs, locate(spark, path)[1])
    )
    for part_number in (100_000, 99_999):
        (tmp_path / f"part-{part_number}-x.csv.gz").write_bytes(
            gzip.compress(b"%d\n" % part_number)
        )
    staged_file = single_files._plan_staged_file(
        spark, str(tmp_path), gzip.compress(b"n\n")
    )
    single_files._concatenate(spark, staged_file)
    assert gzip.decompress(Path(staged_file.path).read_bytes()) == b"n\n99999\n100000\n"


def test_each_yearly_file_matches_its_panel_partition(run):
    assert sorted((run / "yearly_node_files").iterdir()) == [
        get_node_file_path(run, y) for y in YEARS
    ]
    for year in YEARS:
        columns = list(node_columns(with_income=year >= 2011))
        partition_rows = read_parts(run / f"panel_2009_2023/year={year}")
        csv_rows = list(
            csv.reader(gzip.open(get_node_file_path(run, year), "rt", newline=""))
        )
        assert csv_rows == [
            columns,
            *[[row[column] for column in columns] for row in partition_rows],
        ]
        assert [row[1] for row in csv_rows[1:]] == [
            str(n) for n in range(len(partition_rows))
        ]


def test_publishes_node_files_from_stored_panel(spark, run, no_data, tmp_path):
    records_df = publish_node_files(
        spark, no_data, str(tmp_path), str(run), years=[2010, 2020]
    )
    assert rows(
        records_df.selectExpr("year", "field_count", "record_no - id").distinct()
    ) == [
        (2010, 24, 1),
        (2020, 29, 1),
    ]
    for year in (2010, 2020):
        actual, expected = (
            get_node_file_path(work_dir, year).read_bytes()
            for work_dir in (tmp_path, run)
        )
        assert gzip.decompress(actual) == gzip.decompress(expected)


def test_published_year_is_unchanged_until_rerun_succeeds(
    spark, small_data, run, tmp_path
):
    work_dir = shutil.copytree(run, tmp_path / "work")
    original_rows = rows(open_panel(spark, str(run), [2010]))
    original_mtimes = get_file_mtimes(work_dir / "yearly_node_files")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_panel(
            spark,
            f"{tmp_path}/gone",
            2009,
            2023,
            str(work_dir),
            redo=[2010],
            allow_absent=True,
        )
    assert rows(open_panel(spark, str(work_dir), [2010])) == original_rows

    run_panel(spark, small_data, 2009, 2023, str(work_dir), redo=[2010])
    changed_mtimes = (
        get_file_mtimes(work_dir / "yearly_node_files").items()
        ^ original_mtimes.items()
    )
    assert {path for path, _ in changed_mtimes} == {get_node_file_path(work_dir, 2010)}
    assert RunLedger(spark, str(work_dir)).published_years() == dict.fromkeys(
        YEARS, 1
    ) | {2010: 3}
    assert rows(open_panel(spark, str(work_dir), [2010])) == original_rows


def test_stored_network_includes_nodes_and_mapping(spark, small_data, run, network):
    stored = StoredNetwork(spark, network)
    assert rows(stored.nodes([2010, 2023])) == rows(
        open_panel(spark, str(run), [2010, 2023])
    )
    assert rows(stored.mapping) == sorted(query(small_data, "FROM node_mapping"))
    manifest = json.loads(Path(network, "network.json").read_text())
    assert (manifest["start_year"], manifest["end_year"]) == (2009, 2023)


def test_mapping_fingerprint_depends_on_content_not_row_order(spark):
    mappings = [[(0, 7), (1, 9)], [(1, 9), (0, 7)], [(0, 9), (1, 7)], [(0, 7)], []]
    fingerprints = [
        mapping_fingerprint(create_inline_table(spark, mapping, MAPPING_SCHEMA))
        for mapping in mappings
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_builds_municipal_networks_from_stored_panel_and_network(
    spark, no_data, run, network, tmp_path
):
    dir_args = f"--panel-dir {run} --network-dir {network} --output-dir {tmp_path}"
    cli.main(f"municipal-networks --data-dir {no_data} --years 2022 {dir_args}".split())
    stored = StoredNetwork(spark, network)
    nodes_df, edges_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("nodes", "local_edges")
    )
    residents_df = stored.nodes([2022]).filter("active AND gemeente_code IS NOT NULL")
    assert rows(nodes_df, "year", *NODE_COLUMNS) == rows(residents_df)

    node_lookup = {
        row[0]: row[1:] for row in rows(nodes_df, "id", "gemeente_code", "local_id")
    }
    masks = {}
    for i, j, bit in rows(stored.edges([2022]), "i", "j", "layer_bit"):
        if (
            i != j
            and i in node_lookup
            and j in node_lookup
            and node_lookup[i][0] == node_lookup[j][0]
        ):
            edge = (*node_lookup[i], node_lookup[j][1])
            masks[edge] = masks.get(edge, 0) | bit
    assert masks and rows(edges_df.drop("year")) == sorted(
        (*edge, mask) for edge, mask in masks.items()
    )
    layers = sorted((int(row["layer"]),) for row in read_parts(tmp_path / "layers"))
    assert layers == rows(stored.layers, "layer")
