"""A distributed count-min sketch whose width scales with the corpus.

Each block of documents builds a sparse sketch of its own items and partitions it into tiles of
counters. A shuffle by tile merges these partial sketches. The only query is whether an item may
occur more than once, so a merged tile returns only the counters equal to 1, each to the block that
incremented it. An item with such a counter is guaranteed unique; any other may be a duplicate.
In both directions, ``routing`` uses a few bytes per counter regardless of tile and block counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.routing import MAX_FAN_OUT, MESSAGE_SCHEMA, Router
from rollbook.llm.words import mix64


@dataclass(frozen=True)
class CountMin:
    """A sketch of ``depth`` rows, each with ``tiles`` tiles of ``tile_size`` counters capped at 2."""

    blocks: int
    tiles: int
    tile_size: int = 2**22
    depth: int = 2
    max_fan_out: int = MAX_FAN_OUT

    @classmethod
    def for_items(
        cls, blocks: int, n_items: float, counters_per_item: float
    ) -> "CountMin":
        width = max(1, math.ceil(n_items * counters_per_item))
        tiles = math.ceil(width / cls.tile_size)
        return cls(blocks, tiles, math.ceil(width / tiles))

    @property
    def outward(self) -> Router:
        """Block-to-tile router. Values are 2 * a counter's offset in its tile, plus 1 if saturated."""
        return Router(self.depth * self.tiles, 2 * self.tile_size, self.max_fan_out)

    @property
    def homeward(self) -> Router:
        """Tile-to-block router. Values are counter offsets within the tile."""
        return Router(self.blocks, self.tile_size, self.max_fan_out)

    def partial(self, block: int, item_hashes: np.ndarray) -> pa.Table:
        """Build the partial sketch of one block's ``item_hashes`` as ``MESSAGE_SCHEMA`` rows."""
        counters, counts = np.unique(self._counters(item_hashes), return_counts=True)
        tiles, offsets = np.divmod(counters, self.tile_size)
        return self.outward.send(block, tiles, 2 * offsets + (counts > 1))

    def single_counters(self, partials: DataFrame) -> DataFrame:
        """Merge partial sketches and route each counter equal to 1 back to its source ``block``."""

        def merge_tile(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.tile_size, np.int32)
            source_blocks = np.zeros(self.tile_size, np.int32)
            for batch in batches:
                blocks, entries = self.outward.receive(batch)
                offsets = entries >> 1
                np.add.at(totals, offsets, (1 + (entries & 1)).astype(np.int32))
                totals[offsets], source_blocks[offsets] = (
                    np.minimum(totals[offsets], 2),
                    blocks,
                )
            singletons = np.flatnonzero(totals == 1)
            messages = self.homeward.send(
                key[0].as_py(), source_blocks[singletons].astype(np.int64), singletons
            )
            yield from messages.to_batches()

        tiles = (
            self.outward.deliver(partials)
            .withColumnRenamed("target", "tile")
            .groupBy("tile")
        )
        singletons = self.homeward.deliver(
            tiles.applyInArrow(merge_tile, MESSAGE_SCHEMA)
        )
        return singletons.selectExpr("int(target) AS block", "sender", "load")

    def may_repeat(self, item_hashes: np.ndarray, singletons: pa.Table) -> np.ndarray:
        """Flag items with an estimated count of 2 or more, given their block's ``single_counters``."""
        tiles, offsets = self.homeward.receive(singletons)
        singleton_counters = np.sort(tiles * self.tile_size + offsets)
        counters = self._counters(item_hashes)
        candidates = np.append(singleton_counters, -1)[
            np.searchsorted(singleton_counters, counters)
        ]
        return (candidates != counters).all(axis=0)

    def _counters(self, item_hashes: np.ndarray) -> np.ndarray:
        """Return each item's global counter index for every row of the sketch."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = self.tiles * self.tile_size
        return (rows * width + mix64(item_hashes + mix64(rows)) % width).astype(
            np.int64
        )
