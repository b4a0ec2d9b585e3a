"""Text encoding by distinct pre-token, with a cache in each Python worker.

Texts are split into pre-tokens where whitespace begins and between a letter and common punctuation.
Tokenizers that split on words never merge across these boundaries, so a text's token IDs are the
concatenated IDs of its pre-tokens, and each distinct pre-token only needs to be encoded once.
"""

import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rollbook.llm.words import stretches, to_byte_buffer

# Token IDs are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_ENTRIES = 300_000
MAX_CACHED_BYTES = 48

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_PREFIXES = (0x80, 0x81, 0x9A, 0xC2)
_BLANKS, _PUNCTUATION = b" \n", b"!#$%&*,.:;?"
_IS_START_BYTE = bytes(byte in _BLANKS + _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
# Contains a split boundary, so it can never appear inside a pre-token.
_SEPARATOR = "< >"
_PROBE_TEXT = "It's  3.14,\n\n  naïve\tΟΔΟΣ  x́ ́ of the\r\n -- 日本 語　\n\n end \n"


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened pre-tokens and per-text offsets. Null texts are treated as empty."""
    data, bounds = to_byte_buffer(texts)
    indices = (
        np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_IS_START_BYTE), bool)[1:]
        )
        + 1
    )
    prev_bytes = data[indices - 1]
    after_utf8_space = (prev_bytes >= 0x80) & np.isin(
        data[indices - 2], _MULTIBYTE_SPACE_PREFIXES
    )
    ends_word = (data[indices] <= 0x20) & (prev_bytes > 0x20) & ~after_utf8_space
    is_split = np.zeros(len(data) + 1, bool)
    is_split[indices[ends_word | _IS_LETTER[prev_bytes]]] = is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    return stretches(data, splits).dictionary_encode(), np.searchsorted(splits, bounds)


def sum_per_text(
    values: np.ndarray, tokens: pa.DictionaryArray, text_offsets: np.ndarray
) -> np.ndarray:
    """Sum ``values`` (one per distinct pre-token) over the pre-tokens of each text."""
    prefix_sums = np.append(0, values[tokens.indices.to_numpy()].cumsum(dtype=np.int64))
    return np.diff(prefix_sums[text_offsets])


class CachedEncoder:
    """A tokenizer with a bounded, two-generation cache that approximates LRU eviction."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, "a".join(_PUNCTUATION.decode()), *added_tokens])
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._separator = self._tokenizer.token_to_id(_SEPARATOR)
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        pre_token_ids = self.encode(pre_tokenize(pa.array([probe]))[0].to_pylist())
        if b"".join(pre_token_ids) != self._ids(probe).tobytes():
            raise ValueError(
                "this tokenizer doesn't encode the words of a text independently"
            )

    def __del__(self):
        """Release memory that the reused worker would otherwise hold through all later jobs."""
        vars(self).clear()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def encode(self, tokens: Sequence[bytes]) -> list[bytes]:
        """Return the serialized token IDs for each pre-token."""
        results = list(map(self._recent.get, tokens))
        miss_indices = [i for i, ids in enumerate(results) if ids is None]
        uncached = [tokens[i] for i in miss_indices if tokens[i] not in self._older]
        encoded = dict(zip(uncached, self._encode_apart(uncached)))
        for i in miss_indices:
            token = tokens[i]
            results[i] = encoded[token] if token in encoded else self._older[token]
            if len(token) <= MAX_CACHED_BYTES:
                self._recent[token] = results[i]
        if len(self._recent) > CACHE_ENTRIES:
            self._recent, self._older = {}, self._recent
        return results

    def _encode_apart(self, tokens: list[bytes], batch_size: int = 256) -> list[bytes]:
        """Encode pre-tokens independently, in batches that halve the cost of individual calls."""
        encoded = []
        for offset in range(0, len(tokens), batch_size):
            joined = _SEPARATOR.encode().join(
                [*tokens[offset : offset + batch_size], b""]
            )
            ids = self._ids(joined.decode(errors="replace"))
            ends = (
                np.flatnonzero(ids == self._separator) * TOKEN_ID_DTYPE.itemsize
            ).tolist()
            starts, data = [
                0,
                *(end + TOKEN_ID_DTYPE.itemsize for end in ends),
            ], ids.tobytes()
            encoded += [data[start:end] for start, end in zip(starts, ends)]
        return encoded

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so executors do not need a local copy."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def get_worker_encoder(broadcast: Broadcast) -> CachedEncoder:
    """Return this worker's encoder, cached in its copy of the broadcast for reuse across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = CachedEncoder(broadcast.value["definition"])
    return broadcast.value["encoder"]
