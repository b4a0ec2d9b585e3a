"""Exact top-k maximum inner product search using the threshold algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates
are split into shards of bounded size. Each task builds its shard's sorted lists once, then searches
them for each block of queries. Shards are searched in waves of increasing size, using each query's
k-th score from earlier waves as a lower bound. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.schema import create_inline_table
from rollbook.sources.scratch import materialize, snapshot

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_NO_MATCH_SCORE = np.iinfo(np.int64).min
# Limits on vector components per shard and on vectors scored at once per query block.
_SHARD_CELLS, _SCORED_AT_ONCE = 2**22, 4_096
_WAVE_GROWTH = 16


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. All other
    rows are kept, and a component that overflows 64 bits fails the job. Other columns are
    ignored.
    """
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    overflow_error = (
        "raise_error('a component of vector ' || vec_id || ' overflows 64 bits')"
    )
    quantized = (
        f"IF(abs({scale}D * x) < pow(2, 63), floor({scale}D * x), {overflow_error})"
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "bigint(vec_id)", f"transform(embedding, x -> {quantized}) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    shard_rows: int = 65_536,
    block_rows: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs use the output schema of ``quantize``. Candidates with the query's own id are
    excluded. Ties go to the smaller id, and if there are fewer than ``k`` candidates, all are
    returned. Ids are deduplicated by keeping the greatest vector, and shorter vectors are
    zero-padded. Scores are exact; the job fails if a score in the result overflows 64 bits. The
    result is empty if either input is empty.
    """
    spark = queries.sparkSession
    queries, candidates = (
        snapshot(
            df.groupBy("vec_id").agg(F.max("vector").alias("vector")),
            "vectors",
            width="greatest(max(size(vector)), 1)",
        )
        for df in (queries, candidates)
    )
    width = max(queries.measures["width"], candidates.measures["width"])
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = math.ceil(queries.rows / block_rows)
    min_shards = math.ceil(candidates.rows / min(shard_rows, _SHARD_CELLS / width))
    num_shards = max(min_shards, min(num_cores, candidates.rows // block_rows), 1)
    sharded = candidates.table.selectExpr(
        "*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard"
    )
    search = partial(_search_shard, k=k, width=width, block_rows=block_rows)
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )

    top_k = create_inline_table(spark, [], f"{_MATCH_SCHEMA}, rank int")
    wave_start = 0
    while wave_start < num_shards:
        wave = range(wave_start, min(num_shards, _WAVE_GROWTH * wave_start + 1))
        # If a wave has fewer shards than cores, replicate them and split the queries across replicas.
        replicas = max(1, min(num_cores // len(wave), num_blocks))
        min_scores = top_k.filter(f"rank = {k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        tasks = _partition_by_shard(
            queries.table.join(min_scores, "vec_id", "left"), sharded, wave, replicas
        )
        matches = tasks.mapInArrow(search, _MATCH_SCHEMA).union(top_k.drop("rank"))
        top_k = materialize(
            matches.selectExpr("*", rank).filter(f"rank <= {k}"), "matches"
        )
        wave_start = wave.stop
    in_range = f"abs(score) < {-_NO_MATCH_SCORE - 1}L"
    overflow_error = (
        "raise_error('a score of vector ' || query_id || ' overflows 64 bits')"
    )
    return top_k.selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"IF({in_range}, score, {overflow_error}) AS score",
    )


class SortedLists:
    """An index of vectors that stores, for each dimension, row indices in ascending value order."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._lists = np.argsort(vectors, axis=0)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = _NO_MATCH_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices, their scores and the number of vectors scored.

        All queries scan the lists in lockstep, from the top for a positive weight and from the
        bottom for a negative one. Every vector encountered is scored in full. The values at the
        scan positions give an upper bound on the score of any unseen vector, so a query stops once
        that bound is below its k-th score or its entry in ``min_scores``. The comparison is strict
        because an unseen vector could still win a tie. Results below ``min_scores`` may be missing.
        """
        (size, width), num_queries = self._vectors.shape, len(queries)
        rows = np.zeros((num_queries, k), np.int64)
        scores = np.full((num_queries, k), _NO_MATCH_SCORE)
        num_scored = np.zeros(num_queries, np.int64)
        seen = np.zeros(size, bool)
        active, depth = np.arange(num_queries), 0
        while len(active) and not seen.all():
            weights = queries[active]
            next_depth = min(size, depth + max(1, depth // 2))
            top_rows = self._lists[
                size - next_depth : size - depth, (weights >= 0).any(axis=0)
            ]
            bottom_rows = self._lists[depth:next_depth, (weights < 0).any(axis=0)]
            scanned = np.union1d(top_rows, bottom_rows)
            new_rows = scanned[~seen[scanned]]
            depth = next_depth
            seen[new_rows] = True
            num_scored[active] += len(new_rows)
            for chunk in np.array_split(new_rows, len(new_rows) // _SCORED_AT_ONCE + 1):
                rows[active], scores[active] = _select_top_k(
                    np.hstack(
                        [
                            rows[active],
                            np.broadcast_to(chunk, (len(active), len(chunk))),
                        ]
                    ),
                    np.hstack(
                        [scores[active], _inner_products(weights, self._vectors[chunk])]
                    ),
                    k,
                )
            frontier = self._vectors[
                self._lists[[size - depth, depth - 1]], np.arange(width)
            ]
            weights_by_sign = np.hstack(
                [np.maximum(weights, 0), np.minimum(weights, 0)]
            )
            upper_bounds = _inner_products(weights_by_sign, frontier.reshape(1, -1))[
                :, 0
            ]
            active = active[
                upper_bounds >= np.maximum(scores[:, -1], min_scores)[active]
            ]
        return rows, scores, num_scored


def _partition_by_shard(
    queries: DataFrame, sharded: DataFrame, wave: range, replicas: int
) -> DataFrame:
    """Build one partition per shard replica: its candidates sorted by id, then its queries."""
    num_tasks = len(wave) * replicas
    first_task = f"int(shard - {wave.start}) * {replicas}"
    candidate_rows = sharded.filter(
        f"shard >= {wave.start} AND shard < {wave.stop}"
    ).selectExpr(
        f"explode(sequence({first_task}, {first_task} + {replicas - 1})) AS task",
        "false AS asks",
        "*",
    )
    task_expr = f"explode(sequence(pmod(hash(vec_id), {replicas}), {num_tasks - 1}, {replicas})) AS task"
    query_rows = queries.selectExpr(task_expr, "true AS asks", "*")
    combined = query_rows.unionByName(
        candidate_rows.drop("shard"), allowMissingColumns=True
    )
    return combined.repartitionById(num_tasks, "task").sortWithinPartitions(
        "asks", "vec_id"
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, width: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    candidate_batches, index = [], None
    for batch in batches:
        queries = batch.filter(batch["asks"])
        if not index:
            candidate_batches.append(batch.filter(pc.invert(batch["asks"])))
        if len(queries) and not index:
            shard = pa.Table.from_batches(candidate_batches)
            ids = shard["vec_id"].to_numpy()
            index = SortedLists(_to_matrix(shard, width))
        for start in range(0, len(queries), block_rows):
            block = queries.slice(start, block_rows)
            min_scores = block["floor"].fill_null(_NO_MATCH_SCORE).to_numpy()
            # Fetch one extra result because the query may match itself.
            rows, scores, _ = index.search(_to_matrix(block, width), k + 1, min_scores)
            query, rank = np.nonzero(
                (scores != _NO_MATCH_SCORE) & (scores >= min_scores[:, None])
            )
            columns = (
                block["vec_id"].to_numpy()[query],
                ids[rows[query, rank]],
                scores[query, rank],
            )
            matches = pa.record_batch(list(columns), ["query_id", "vec_id", "score"])
            yield matches.filter(columns[0] != columns[1])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in the fastest exact dtype, clamping any that overflow 64 bits."""
    upper_bound = np.abs(queries).sum(axis=1, dtype=float).max() * np.abs(vectors).max(
        initial=0
    )
    dtype = (
        np.float64
        if upper_bound < 2**52
        else np.int64 if upper_bound < 2**62 else object
    )
    products = queries.astype(dtype) @ vectors.astype(dtype).T
    if dtype is object:
        products = products.clip(_NO_MATCH_SCORE + 1, -_NO_MATCH_SCORE - 1)
    return products.astype(np.int64)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows and scores, best first; ties go to the lower row index."""
    query, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((rows[query, column], ~scores[query, column], query))
    selected = column[
        order[np.searchsorted(query, np.arange(len(rows)))[:, None] + np.arange(k)]
    ]
    return np.take_along_axis(rows, selected, 1), np.take_along_axis(
        scores, selected, 1
    )


def _to_matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    matrix = np.zeros((len(table), width), np.int64)
    has_value = (
        np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix
