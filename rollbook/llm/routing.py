"""Route small integers from many senders to many targets in batched messages.

With enough targets, emitting one row per target degenerates into one row per value. Instead, each
sender emits a bounded number of messages, each covering a range of targets. A relay merges one
range's messages from the same number of senders and splits them into narrower ranges. Payload space
no longer needed for the target is reused to encode the sender, so values never grow between hops.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import stretches, to_byte_buffer

MESSAGE_SCHEMA = "sender bigint, target bigint, load binary"
MAX_FAN_OUT = 1_024


@dataclass(frozen=True)
class Router:
    """Routes integers in ``[0, values)`` to target ids in ``[0, targets)``."""

    targets: int
    values: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.max_fan_out**hops >= self.targets)

    def send(self, sender: int, targets: np.ndarray, values: np.ndarray) -> pa.Table:
        """Encode one sender's values as ``MESSAGE_SCHEMA`` rows."""
        target_ranges, payloads = np.divmod(targets * self.values + values, self._loads)
        return self._pack(sender, target_ranges, payloads)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Relay messages until each is addressed to a single ``target``."""
        for hop in range(1, self.hops):
            messages = self._relay_all(hop, messages)
        return messages

    def relay(self, hop: int, messages: pa.Table) -> pa.Table:
        """Repack the messages from adjacent senders to one target range after ``hop`` hops."""
        senders, payloads = self._unpack(messages)
        fan_out = self._fan_out
        span = self._loads // self._fan_out ** (hop - 1)
        origins, addresses = np.divmod(senders % fan_out * self._loads + payloads, span)
        subranges, addresses = np.divmod(addresses, span // fan_out)
        sender, target = (messages[name][0].as_py() for name in ("sender", "target"))
        payloads = origins * (span // fan_out) + addresses
        return self._pack(sender // fan_out, target * fan_out + subranges, payloads)

    def receive(
        self, messages: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode delivered messages into their original senders and values."""
        senders, payloads = self._unpack(messages)
        return np.divmod(senders * self._loads + payloads, self.values)

    def _relay_all(self, hop: int, messages: DataFrame) -> DataFrame:
        relay_id = F.expr(f"sender div {self._fan_out}")
        groups = messages.withColumn("relay", relay_id).groupBy("target", "relay")
        return groups.applyInArrow(lambda group: self.relay(hop, group), MESSAGE_SCHEMA)

    @property
    def _fan_out(self) -> int:
        lower_bound = math.floor(self.targets ** (1 / self.hops))
        return next(
            fan_out
            for fan_out in count(lower_bound)
            if fan_out**self.hops >= self.targets
        )

    @property
    def _loads(self) -> int:
        return self._fan_out ** (self.hops - 1) * self.values

    @property
    def _load_bytes(self) -> int:
        return (self._loads.bit_length() + 7) // 8

    def _pack(
        self, sender: int, target_ranges: np.ndarray, payloads: np.ndarray
    ) -> pa.Table:
        order = target_ranges.argsort(kind="stable")
        unique_ranges, start_indices = np.unique(
            target_ranges[order], return_index=True
        )
        data = (
            payloads[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : self._load_bytes]
        )
        packed = stretches(
            data.flatten(), np.append(start_indices, len(order)) * self._load_bytes
        )
        senders = np.full(len(unique_ranges), sender, np.int64)
        return pa.table(
            {
                "sender": senders,
                "target": unique_ranges,
                "load": packed.cast(pa.binary()),
            }
        )

    def _unpack(
        self, messages: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(pa.table(messages)["load"].combine_chunks())
        payloads = np.zeros((len(data) // self._load_bytes, 8), np.uint8)
        payloads[:, : self._load_bytes] = data.reshape(-1, self._load_bytes)
        senders = (
            messages["sender"].to_numpy().repeat(np.diff(offsets) // self._load_bytes)
        )
        return senders, payloads.view("<i8").ravel()
