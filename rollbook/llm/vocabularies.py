"""Vocabularies that map tokens to exact bytes, so that two tokenizations can be aligned."""

import json
import os
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.tokenizer import TOKEN_ID_DTYPE, CachedEncoder, pre_tokenize

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_PIECE_SPACE = "\u2581"
# Serialized protobuf for ``normalizer_spec { add_dummy_prefix: false }``. Appended to a model to
# override that setting, because pre-tokens already include their leading space.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(ABC):
    """A mapping from token ids to bytes, with an encoder that treats special tokens as plain text."""

    def __init__(self, token_bytes: list[bytes]):
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.id_type = np.dtype("<u2") if len(token_bytes) <= 2**16 else TOKEN_ID_DTYPE

    def __len__(self) -> int:
        return len(self.spellings)

    @cached_property
    def numerals(self) -> np.ndarray:
        """Each token id as ASCII decimal digits, packed into the low bytes of a 64-bit word."""
        return np.arange(len(self)).astype("S8").view("<u8")

    @abstractmethod
    def encode(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each pre-token."""


def read_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model)."""
    class_by_suffix = {".json": ByteLevelVocabulary, ".model": SentencePieceVocabulary}
    if (suffix := os.path.splitext(path)[1]) not in class_by_suffix:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    with open(path, "rb") as file:
        return class_by_suffix[suffix](file.read())


class ByteLevelVocabulary(Vocabulary):
    def __init__(self, content: bytes):
        definition = json.loads(content)
        if (definition["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("this tokenizer's tokens don't stand for exact bytes")
        definition["pre_tokenizer"]["add_prefix_space"] = False
        self._definition = json.dumps(definition | {"added_tokens": []})
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        id_to_token = {
            token_id: token for token, token_id in definition["model"]["vocab"].items()
        }
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        super().__init__(
            [token.translate(byte_decoder).encode("latin-1") for token in tokens]
        )

    def encode(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        encoded = self._encoder.encode(pre_tokens.to_numpy(False))
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE).astype(self.id_type)
        return pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), ids)

    @cached_property
    def _encoder(self) -> CachedEncoder:
        return CachedEncoder(self._definition)


class SentencePieceVocabulary(Vocabulary):
    def __init__(self, content: bytes):
        self._content = content
        model = self._load()
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        super().__init__(
            [
                (
                    bytes.fromhex(piece[3:5])
                    if model.is_byte(token_id)
                    else piece.replace(_PIECE_SPACE, " ").encode()
                )
                for token_id, piece in enumerate(pieces)
            ]
        )
        if len(pre_tokenize(self.spellings)[0]) > len(self):
            raise ValueError(
                "this model has pieces that reach from one word into the next"
            )

    def encode(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        ids = self._model.encode(pre_tokens.to_numpy(False).tolist(), num_threads=1)
        return pa.array(ids, pa.large_list(pa.from_numpy_dtype(self.id_type)))

    @cached_property
    def _model(self):
        return self._load()

    def _load(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self._content + _NO_DUMMY_PREFIX)
