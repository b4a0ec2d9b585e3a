"""Append-only tables with atomic commits and snapshot reads.

A change to one or more tables is written as new Parquet directories and becomes visible once its
commit file exists. A merge writes only the changed rows, and an interrupted write leaves the
previous state intact. A store supports only one writer at a time.

Rows are bucketed by key hash and sorted by that hash within each file, in small pages with Parquet
min/max statistics. A merge reads only the buckets that its delivery touches. Within those it reads
about one page per key, provided the delivery has few enough keys to push down as a filter.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.joins import skew_join
from rollbook.operators.keys import get_latest_per_key
from rollbook.operators.schema import create_inline_table
from rollbook.session import run_concurrently, task_count
from rollbook.sources.files import list_names, publish_text, read_text

PAGE_ROWS = 256
# Maximum number of keys whose hashes are collected for predicate pushdown.
MAX_PUSHDOWN_KEYS = 4_096
# Spark pushes IN lists up to this size to Parquet as individual values, which page skipping needs.
_MAX_IN_LIST_SIZE = 10


@dataclass(frozen=True)
class Table:
    """A table definition. Writes are upserts if ``keys`` is set, and appends otherwise.

    ``found_by`` lists the lookup columns, which default to the keys and must not be null.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def lookup(self) -> list[str]:
        return list(self.found_by or self.keys)


@dataclass(frozen=True)
class Commit:
    """The snapshot after commit ``number``, listing the commit directories of each table.

    ``rows`` holds the row counts of those directories, including superseded rows.
    """

    buckets: int
    number: int = 0
    folders: dict[str, list[int]] = field(default_factory=dict)
    tag: str | None = None
    rows: dict[str, int] = field(default_factory=dict)


class Store:
    """A directory of tables, each compacted once it exceeds ``compact_after`` commit directories.

    The number of ``buckets`` is fixed when the store is created and defaults to one per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        compact_after: int = 32,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._compact_after = compact_after
        self._buckets = buckets or task_count(spark)

    def last_commit(self) -> Commit:
        names = list_names(self.spark, f"{self.folder}/commits")
        if not names:
            return Commit(self._buckets)
        return Commit(
            **json.loads(read_text(self.spark, f"{self.folder}/commits/{names[-1]}"))
        )

    def read(self, table: Table, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last commit, optionally filtered to the keys in ``keys_df``.

        The result is a snapshot and is unaffected by later commits.
        """
        snapshot = self.last_commit()
        paths = [
            self._path(table, commit_no)
            for commit_no in snapshot.folders.get(table.name, [])
        ]
        if not paths:
            return create_inline_table(self.spark, [], table.schema)
        metadata_schema = "key_hash bigint, commit_no int, bucket int"
        reader = self.spark.read.schema(f"{table.schema}, {metadata_schema}")
        df = reader.option("basePath", f"{self.folder}/{table.name}").parquet(*paths)
        if keys_df is not None:
            lookup_keys = keys_df.to(df.select(*table.lookup).schema)
            pruned = _push_down_key_filters(
                df, _bucketed(lookup_keys, table, snapshot), table, snapshot
            )
            df = skew_join(pruned, lookup_keys.distinct(), table.lookup, "left_semi")
        if table.keys and len(paths) > 1:
            df = get_latest_per_key(df, table.keys, ["commit_no"])
        return df.select(*StructType.fromDDL(table.schema).names)

    def commit(
        self, changes: Mapping[Table, DataFrame], tag: str | None = None
    ) -> None:
        """Atomically write rows to the given tables. ``tag`` carries over until it is replaced."""
        previous = self.last_commit()
        snapshot = self._write(changes, replace(previous, tag=tag or previous.tag))
        if to_compact := [
            t for t in changes if len(snapshot.folders[t.name]) > self._compact_after
        ]:
            self.compact(to_compact)

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite tables in full. Reads then skip their older directories, which can be expired."""
        snapshot = self.last_commit()
        contents = {table: self.read(table) for table in tables}
        reset_folders = snapshot.folders | {table.name: [] for table in contents}
        reset_counts = snapshot.rows | {table.name: 0 for table in contents}
        self._write(
            contents, replace(snapshot, folders=reset_folders, rows=reset_counts)
        )

    def _write(self, changes: Mapping[Table, DataFrame], previous: Commit) -> Commit:
        # Skip the numbers of interrupted writes; no commit ever references their directories.
        commit_no = 1 + max([previous.number, *map(self._last_begun, changes)])

        def write_table(table: Table, df: DataFrame) -> int:
            partition_cols = [*table.partition_by, "bucket"]
            observation = Observation()
            bucketed = _bucketed(
                df.to(StructType.fromDDL(table.schema)), table, previous
            )
            bucketed = bucketed.hint("rebalance", *partition_cols).observe(
                observation, F.expr("count(*) AS n")
            )
            writer = bucketed.sortWithinPartitions(*partition_cols, "key_hash").write
            writer.option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(
                *partition_cols
            )
            writer.parquet(self._path(table, commit_no))
            return previous.rows.get(table.name, 0) + observation.get["n"]

        totals = run_concurrently(
            self.spark, [partial(write_table, *change) for change in changes.items()]
        )
        row_counts = previous.rows | {
            table.name: total for table, total in zip(changes, totals)
        }
        updated_folders = {
            table.name: [*previous.folders.get(table.name, []), commit_no]
            for table in changes
        }
        snapshot = replace(
            previous,
            number=commit_no,
            folders=previous.folders | updated_folders,
            rows=row_counts,
        )
        publish_text(
            self.spark,
            f"{self.folder}/commits/{commit_no:010d}",
            json.dumps(asdict(snapshot)),
        )
        return snapshot

    def _last_begun(self, table: Table) -> int:
        names = list_names(self.spark, f"{self.folder}/{table.name}")
        return max((int(name.removeprefix("commit_no=")) for name in names), default=0)

    def _path(self, table: Table, commit_no: int) -> str:
        return f"{self.folder}/{table.name}/commit_no={commit_no}"


def _bucketed(df: DataFrame, table: Table, snapshot: Commit) -> DataFrame:
    """Add ``bucket`` and a bucket-prefixed ``key_hash``, so buckets have disjoint page ranges."""
    hash_sql = f"xxhash64({', '.join(table.lookup or df.columns)})"
    bucket_sql = f"int(pmod({hash_sql}, {snapshot.buckets})) AS bucket"
    return df.selectExpr(
        "*", bucket_sql, f"bucket * {2**24}L + ({hash_sql} >>> 40) AS key_hash"
    )


def _push_down_key_filters(
    df: DataFrame, keys_df: DataFrame, table: Table, snapshot: Commit
) -> DataFrame:
    """Prune partitions and pages, keeping all rows that match ``keys_df`` and possibly others."""
    partition_cols = [*table.partition_by, "bucket"]
    key_count, *partition_values = keys_df.select(
        F.approx_count_distinct("key_hash"), *map(F.collect_set, partition_cols)
    ).first()
    for column, values in zip(partition_cols, partition_values):
        df = df.filter(F.col(column).isin(values))
    # Page skipping gains little when there are more keys than the table has pages.
    max_keys = min(MAX_PUSHDOWN_KEYS, snapshot.rows.get(table.name, 0) // PAGE_ROWS)
    if 0 < key_count <= max_keys:
        hashes = [
            row.key_hash
            for row in keys_df.select("key_hash").distinct().take(2 * max_keys)
        ]
        if len(hashes) < 2 * max_keys:
            return df.filter(_page_filter(sorted(hashes)))
    return df


def _page_filter(hashes: list[int]) -> str:
    """Build the page-skipping predicate. Legacy files without ``key_hash`` are read in full.

    The second condition is pushed down to Parquet. The first short-circuits most rows with one
    lookup, and its lambda stops Spark's codegen from compiling the second into an oversized method.
    """
    precheck = f"exists(array(key_hash), own -> own IS NULL OR own IN ({', '.join(map(str, hashes))}))"
    return f"{precheck} AND (key_hash IS NULL OR {_build_in_predicate(hashes)})"


def _build_in_predicate(hashes: list[int]) -> str:
    if len(hashes) <= _MAX_IN_LIST_SIZE:
        return f"key_hash IN ({', '.join(map(str, hashes))})"
    mid = (len(hashes) // _MAX_IN_LIST_SIZE + 1) // 2 * _MAX_IN_LIST_SIZE
    return (
        f"({_build_in_predicate(hashes[:mid])} OR {_build_in_predicate(hashes[mid:])})"
    )
