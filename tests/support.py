"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import csv
import gzip
import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rollbook.plain_sql import prepend_ctes
from rollbook.sources.registers import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each register in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB. It may reference the registers and the library's plain SQL statements."""
    return connect_duckdb(data_dir).execute(prepend_ctes(sql)).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def read_parts(folder: Path) -> list[dict]:
    """Read gzipped CSV part files in filename order, as an external consumer would."""
    parts = sorted(folder.glob("*.csv.gz"))
    return [
        row
        for part in parts
        for row in csv.DictReader(gzip.open(part, "rt", newline=""))
    ]


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"{folder} has no files"
    return mtimes


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the DuckDB result, ignoring row order and float rounding."""
    result = connect_duckdb(data_dir).execute(sql)
    columns = [
        (name, _to_spark_type(str(dtype))) for name, dtype, *_ in result.description
    ]
    assert df.dtypes == columns, f"{df.dtypes} is not {columns}"
    actual = rows(df)
    expected = sorted(result.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


class ComparisonRunner(ThreadPoolExecutor):
    """Run a module's selected (data, name) comparisons concurrently, ahead of their tests.

    On tables this small, Spark query planning dominates the runtime, so queries parallelize well.
    """

    def __init__(self, spark, request, queries, get_sql):
        super().__init__(max_workers=6)

        def compare(data_dir: str, name: str) -> None:
            assert_matches_sql(queries[name](spark, data_dir), data_dir, get_sql(name))

        self._outcomes = {}
        for item in request.session.items:
            if item.module is request.module and "comparisons" in item.fixturenames:
                data, name = item.callspec.params["data"], item.callspec.params["name"]
                data_dir = request.getfixturevalue(data)
                self._outcomes[data, name] = self.submit(compare, data_dir, name)

    def check(self, data: str, name: str) -> None:
        self._outcomes[data, name].result()

    def __exit__(self, *error) -> None:
        self.shutdown(cancel_futures=True)


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPES.get(duckdb_type, duckdb_type.lower())


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
    ]
    float_key = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return exact_key, float_key


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
