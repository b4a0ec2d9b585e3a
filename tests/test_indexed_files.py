"""Tests for parallel reads of indexed gzip files, using synthetic data and corruption."""

import gzip
import subprocess

import duckdb
import pandas as pd
import pytest

from rollbook.operators.schema import create_inline_table
from rollbook.sources.formats.indexed_gzip import MAX_SPLITS, open_indexed, with_index
from rollbook.sources.single_files import read_csv_file, write_yearly_files
from tests.support import rows

SCHEMA = "n int, `a.b` string, amount double, active boolean"
TEXTS = [
    "plain",
    '"',
    'a,"b"',
    " é\n\\ ",
    "a\rb",
    "\r\n",
    "",
    None,
    "NA",
    "null",
    "#",
    "x" * 9_000,
]
RECORDS = [
    (
        n,
        TEXTS[n % len(TEXTS)],
        [n / 7, None, -1e300][n % 3],
        [True, False, None][n // 3 % 3],
    )
    for n in range(240)
]
NUMBERED_RECORDS = [(record[0] + 1, *record) for record in RECORDS]


@pytest.fixture(scope="module")
def file(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("indexed")
    df = create_inline_table(
        spark, [(2015, *record) for record in RECORDS], f"year int, {SCHEMA}"
    )
    file_names = {2015: "full.csv.gz", 2016: "empty.csv.gz"}
    write_yearly_files(df.repartitionByRange(6, "n"), str(folder), file_names, ["n"])
    return folder / "full.csv.gz"


def test_reads_one_partition_per_gzip_member(spark, file):
    records_df = read_csv_file(spark, str(file), SCHEMA)
    assert "Exchange" not in records_df._jdf.queryExecution().executedPlan().toString()
    actual = rows(records_df.selectExpr("*", "spark_partition_id()"))
    assert [row[:-1] for row in actual] == NUMBERED_RECORDS
    assert {row[-1] for row in actual} == set(range(6))
    assert rows(read_csv_file(spark, str(file.with_name("empty.csv.gz")), SCHEMA)) == []


def test_record_numbers_are_consecutive_across_blocks_of_large_members(spark, tmp_path):
    text_expr = "repeat(id || chr(10), 100)"
    df = spark.range(40_000, numPartitions=2).selectExpr(
        "2015 AS year", "id", f"{text_expr} AS text"
    )
    write_yearly_files(df, str(tmp_path), {2015: "long.csv.gz"}, ["id"])
    records_df = read_csv_file(
        spark, f"{tmp_path}/long.csv.gz", "id bigint, text string"
    )
    match_count_expr = f"count_if(record_no = id + 1 AND text = {text_expr})"
    assert rows(records_df.selectExpr("count(*)", match_count_expr)) == [
        (40_000, 40_000)
    ]


def test_recompressed_file_without_index_returns_same_records(spark, file, tmp_path):
    (unindexed_path := tmp_path / "plain.csv.gz").write_bytes(
        gzip.compress(gzip.open(file).read())
    )
    assert open_indexed(str(unindexed_path)) is None
    unindexed_df = read_csv_file(spark, str(unindexed_path), SCHEMA)
    assert unindexed_df.dtypes == read_csv_file(spark, str(file), SCHEMA).dtypes
    assert rows(unindexed_df) == NUMBERED_RECORDS


def test_third_party_readers_ignore_index(file):
    assert subprocess.check_output(["gzip", "-dc", file]) == gzip.open(file).read()
    expected = [record[0] for record in RECORDS]
    assert pd.read_csv(file).n.tolist() == expected
    options = "header = true, delim = ',', quote = '\"', strict_mode = false"
    assert duckdb.sql(f"FROM read_csv('{file}', {options})").df().n.tolist() == expected


def test_rejects_truncated_file_and_schema_mismatch(spark, file, tmp_path):
    truncated_path = tmp_path / "shortened.csv.gz"
    truncated_path.write_bytes(file.read_bytes()[: open_indexed(str(file)).ends[-2]])
    assert gzip.open(truncated_path).read()
    with pytest.raises(ValueError, match="was written with"):
        read_csv_file(spark, str(truncated_path), SCHEMA)
    with pytest.raises(ValueError, match="has the columns"):
        read_csv_file(spark, str(file), SCHEMA.replace("amount", "income"))


def test_index_supports_more_members_than_max_splits(tmp_path):
    members = [gzip.compress(b"%d\n" % n) for n in range(5 * MAX_SPLITS + 1)]
    header = with_index(gzip.compress(b"n\n"), [*map(len, members)])
    (path := tmp_path / "many.csv.gz").write_bytes(b"".join([header, *members]))
    indexed_file = open_indexed(str(path))
    assert MAX_SPLITS / 2 < indexed_file.stretches <= MAX_SPLITS
    blocks = [
        block
        for split in range(indexed_file.stretches)
        for block in indexed_file.read(split)
    ]
    assert [int(n) for block in blocks for n in block["n"].to_pylist()] == [
        *range(len(members))
    ]
