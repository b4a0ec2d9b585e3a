"""Token alignment between two tokenizers, A and B, applied to the same texts.

Token boundaries shared by both tokenizations split a text into groups. A link is a pair of an A
token and a B token whose byte ranges overlap. Groups map labels or logits from one tokenization to
the other, and corpus-wide link counts show which tokens correspond across the two vocabularies.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.diagonals import find_shared_ends
from rollbook.llm.sharing import CachedBroadcast
from rollbook.llm.tokenizer import pre_tokenize, sum_per_text
from rollbook.llm.vocabularies import Vocabulary, read_vocabulary
from rollbook.llm.words import stretches, to_byte_buffer, slice_by_bytes
from rollbook.sources.scratch import materialize, snapshot

ALIGNMENT_COLUMNS = ("n_a", "n_b", "n_groups", "alignment")
LINK_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")

# For each side: the token ids (little-endian, two bytes each, or four if needed) and a bitmap that
# marks the last token of each group.
_PACKED_FIELDS = ("ids_a", "closes_a", "ids_b", "closes_b")
_SLICE_BYTES = 2**20
_PAIR_KEY_SQL = "shiftleft(bigint(id_a), 32) | id_b AS pair"


class Aligner:
    """Aligns two tokenizations of each text. ``read_vocabulary`` must support both tokenizer files."""

    def __init__(self, spark: SparkSession, tokenizer_a: str, tokenizer_b: str):
        self._shared = CachedBroadcast(
            spark, (read_vocabulary(tokenizer_a), read_vocabulary(tokenizer_b))
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Add ``ALIGNMENT_COLUMNS`` for each ``text``, replacing existing columns with those names.

        Both tokenizers encode the full text with a leading space, without truncation or special
        tokens; special token strings are treated as plain text. A text that is null, empty, or does
        not round-trip exactly through both tokenizers gets no tokens and counts of 0. Rows are
        aligned independently, including duplicates, and empty input gives empty output.
        ``alignment`` is a packed format for the other methods: persist it before calling more than
        one of them.
        """
        vocab_broadcast = self._shared
        packed_schema = ", ".join(f"{name} binary" for name in _PACKED_FIELDS)

        @F.arrow_udf(
            f"n_a bigint, n_b bigint, n_groups bigint, alignment struct<{packed_schema}>"
        )
        def align(texts: pa.Array) -> pa.Array:
            slices = slice_by_bytes(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [_align(texts[chunk], vocab_broadcast.value) for chunk in slices]
            )

        prefixed_text = F.expr("' ' || nullif(doc.text, '')")
        aligned = pack_into_struct(docs, *ALIGNMENT_COLUMNS).withColumn(
            "aligned", align(prefixed_text)
        )
        return aligned.select("doc.*", "aligned.*")

    def groups(self, aligned: DataFrame) -> DataFrame:
        """Return one row per group: (doc_id, group_no, start, end, ids_a, ids_b).

        ``start`` and ``end`` are byte offsets into the text, including its leading space.
        """
        group_type = (
            "struct<start bigint, end bigint, ids_a array<int>, ids_b array<int>>"
        )
        group_array = self._per_text(_groups, f"array<{group_type}>", "alignment")
        groups = aligned.select(
            "doc_id", F.posexplode(group_array).alias("group_no", "group")
        )
        return groups.select("doc_id", "group_no", "group.*")

    def groups_sha256(self, alignment: str = "alignment") -> Column:
        """Hash the groups serialized as ``a1,a2|b1;a3|b2,b3``. Empty if there are no tokens."""
        return self._per_text(_group_digests, "string", alignment)

    def carry(
        self,
        values: str,
        how: str = "share",
        onto: str = "b",
        alignment: str = "alignment",
    ) -> Column:
        """Project an array of per-token values from the other tokenization to side ``onto``.

        'share' distributes each group's sum over its tokens in proportion to byte length, which
        preserves total loss or log-probability. 'mean' assigns each token the group's byte-weighted
        mean (for weights), and 'max' assigns the group's maximum (for masks).

        A null or NaN value nulls only its own group. The result is null if the array is null or its
        length differs from the token count. An empty array for a text without tokens stays empty.
        """
        if how not in ("share", "mean", "max") or onto not in ("a", "b"):
            raise ValueError(f"values can't be carried by {how!r} onto {onto!r}")
        vocab_broadcast = self._shared

        @F.arrow_udf("array<double>")
        def project_values(alignments: pa.Array, value_lists: pa.Array) -> pa.Array:
            projected = []
            for a, b in _unpack_alignments(alignments, vocab_broadcast.value):
                n_texts = len(a.first) - 1
                sides = (a, b) if onto == "b" else (b, a)
                projected.append(_carried(*sides, value_lists[:n_texts], how))
                value_lists = value_lists[n_texts:]
            return pa.concat_arrays(projected)

        return project_values(alignment, F.col(values).cast("array<double>"))

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """Count ``links`` across all rows for each linked (``id_a``, ``id_b``) pair.
        ``is_best`` flags the highest count for each B id, including ties."""
        vocab_broadcast = self._shared

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b in _unpack_alignments(
                    batch["alignment"], vocab_broadcast.value
                ):
                    pair_counts = pc.value_counts(_find_links(a, b)[0]).flatten()
                    yield pa.record_batch(pair_counts, ["pair", "links"])

        # Each window partition has at most one row per A id.
        return (
            aligned.select("alignment")
            .mapInArrow(count_pairs, "pair bigint, links bigint")
            .groupBy("pair")
            .agg(F.expr("sum(links) AS links"))
            .selectExpr(
                "int(pair >> 32) AS id_a", f"int(pair & {2**32 - 1}) AS id_b", "links"
            )
            .selectExpr("*", "links = max(links) OVER (PARTITION BY id_b) AS is_best")
        )

    def score_links(
        self, aligned: DataFrame, counts: DataFrame, table_entries: int = 2**21
    ) -> DataFrame:
        """Replace ``alignment`` with ``LINK_SCORE_COLUMNS``, overwriting columns with those names.

        ``n_best`` is the number of a row's links flagged as best in ``counts``, and ``count_sum``
        is the sum of all its links' counts; pairs missing from ``counts`` contribute 0. Pairs with
        more than 1 / ``table_entries`` of all links go in a broadcast lookup table, which therefore
        has fewer than ``table_entries`` rows. The rest are joined, and none can be a hot key.
        """
        stored = snapshot(
            counts.selectExpr(_PAIR_KEY_SQL, "links", "is_best"),
            "links",
            total="sum(links)",
        )
        is_common = F.col("links") > (stored.measures["total"] or 0) // table_entries
        common = stored.table.where(is_common).toArrow().sort_by("pair")
        lookup = CachedBroadcast(
            aligned.sparkSession, [column.to_numpy() for column in common.columns]
        )
        score_schema = ", ".join(f"{name} bigint" for name in LINK_SCORE_COLUMNS)
        scores = self._per_text(
            lambda a, b: _score_links(a, b, *lookup.value),
            f"{score_schema}, rare array<bigint>",
            "alignment",
        )
        passthrough = F.expr("struct(* EXCEPT (alignment)) AS doc")
        scored = aligned.drop(*LINK_SCORE_COLUMNS).select(
            passthrough, scores.alias("own")
        )
        scored = materialize(
            scored.selectExpr("monotonically_increasing_id() AS row", "doc", "own.*"),
            "scores",
        )
        rare_scores = (
            scored.selectExpr("row", "explode(rare) AS pair")
            .join(stored.table.where(~is_common), "pair")
            .groupBy("row")
            .agg(
                F.expr("count_if(is_best) AS rare_best"),
                F.expr("sum(links) AS rare_sum"),
            )
        )
        return scored.join(rare_scores, "row", "left").selectExpr(
            "doc.*",
            "n_links",
            "n_best + coalesce(rare_best, 0) AS n_best",
            "count_sum + coalesce(rare_sum, 0) AS count_sum",
        )

    def _per_text(self, func: Callable, result_type: str, alignment: str) -> Column:
        vocab_broadcast = self._shared

        @F.arrow_udf(result_type)
        def map_alignments(alignments: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    func(*sides)
                    for sides in _unpack_alignments(alignments, vocab_broadcast.value)
                ]
            )

        return map_alignments(alignment)


@dataclass
class _Side:
    """One tokenizer's flattened tokens for a batch. Text ``n`` has ``ids[first[n]:first[n + 1]]``."""

    vocabulary: Vocabulary
    ids: np.ndarray
    first: np.ndarray
    closes: np.ndarray | None = None

    @cached_property
    def ends(self) -> np.ndarray:
        return self.vocabulary.lengths.take(self.ids).cumsum()

    @cached_property
    def group_first(self) -> np.ndarray:
        """Group offsets into ``ids``, analogous to the text offsets in ``first``."""
        return np.append(0, np.flatnonzero(self.closes) + 1)

    @cached_property
    def first_group(self) -> np.ndarray:
        """The index of each text's first group, followed by the total group count."""
        return np.searchsorted(self.group_first, self.first)

    def pack(self) -> list[pa.Array]:
        ids = stretches(self.ids.view(np.uint8), self.first * self.ids.itemsize)
        bitmaps = [
            np.packbits(self.closes[slice(*bounds)]).tobytes()
            for bounds in pairwise(self.first)
        ]
        return [ids.cast(pa.binary()), pa.array(bitmaps, pa.binary())]

    @classmethod
    def unpack(cls, vocabulary: Vocabulary, ids: pa.Array, closes: pa.Array) -> "_Side":
        (data, byte_offsets), (bitmaps, bitmap_offsets) = to_byte_buffer(
            ids
        ), to_byte_buffer(closes)
        text_offsets = byte_offsets // vocabulary.id_type.itemsize
        sizes = np.diff(text_offsets)
        used_and_padding = np.column_stack(
            [sizes, 8 * np.diff(bitmap_offsets) - sizes]
        ).ravel()
        is_used = np.tile([True, False], len(sizes)).repeat(used_and_padding)
        flags = np.unpackbits(bitmaps)[is_used].view(bool)
        return cls(vocabulary, data.view(vocabulary.id_type), text_offsets, flags)


def _align(texts: pa.Array, vocabularies: tuple[Vocabulary, Vocabulary]) -> pa.Array:
    a, b = _encode(texts, vocabularies)
    a.closes, b.closes = find_shared_ends(a.ends, b.ends)
    packed = pa.StructArray.from_arrays([*a.pack(), *b.pack()], _PACKED_FIELDS)
    counts = [np.diff(offsets) for offsets in (a.first, b.first, a.first_group)]
    return pa.StructArray.from_arrays([*counts, packed], ALIGNMENT_COLUMNS)


def _encode(
    texts: pa.Array, vocabularies: tuple[Vocabulary, Vocabulary]
) -> Iterator[_Side]:
    """Tokenize with both vocabularies, encoding and round-tripping each distinct pre-token once."""
    words, text_offsets = pre_tokenize(texts)
    encodings = [vocabulary.encode(words.dictionary) for vocabulary in vocabularies]
    is_lossy = np.zeros(len(words.dictionary), bool)
    for vocabulary, ids in zip(vocabularies, encodings):
        data, byte_offsets = to_byte_buffer(vocabulary.spellings.take(ids.values))
        decoded = stretches(data, byte_offsets[ids.offsets.to_numpy()])
        is_lossy |= pc.not_equal(decoded, words.dictionary).to_numpy(False)
    is_exact = sum_per_text(is_lossy, words, text_offsets) == 0
    sizes = np.diff(text_offsets)
    valid_indices = words.indices.filter(is_exact.repeat(sizes))
    text_offsets = np.append(0, sizes * is_exact)
    for vocabulary, ids in zip(vocabularies, encodings):
        ids = ids.take(valid_indices)
        yield _Side(
            vocabulary,
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[text_offsets.cumsum()],
        )


def _unpack_alignments(
    alignments: pa.StructArray, vocabularies: tuple[Vocabulary, Vocabulary]
) -> Iterator[tuple[_Side, _Side]]:
    for chunk in slice_by_bytes(alignments.field("ids_a"), _SLICE_BYTES // 2):
        fields = alignments[chunk].flatten()
        yield _Side.unpack(vocabularies[0], *fields[:2]), _Side.unpack(
            vocabularies[1], *fields[2:]
        )


def _find_links(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's packed id pair and the index of its A token.

    An overlap ends where one of its tokens ends, so each group has one link between its last
    tokens, plus one for every interior token boundary.
    """
    inner_a = np.flatnonzero(~a.closes)
    inner_b = np.flatnonzero(~b.closes)
    idx_a = np.concatenate(
        [a.group_first[1:] - 1, inner_a, a.ends.searchsorted(b.ends[inner_b])]
    )
    idx_b = np.concatenate(
        [b.group_first[1:] - 1, b.ends.searchsorted(a.ends[inner_a]), inner_b]
    )
    return a.ids[idx_a].astype(np.int64) << 32 | b.ids[idx_b], idx_a


def _score_links(
    a: _Side,
    b: _Side,
    common_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    """Compute each text's ``LINK_SCORE_COLUMNS`` from ``common_pairs`` and list its ``rare`` links."""
    pairs, positions = _find_links(a, b)
    order = positions.argsort(kind="stable")
    pairs = pairs[order]
    text_offsets = positions[order].searchsorted(a.first)
    encoded = pa.array(pairs).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    lookup_idx = common_pairs.searchsorted(distinct)
    is_common = common_pairs.searchsorted(distinct, "right") > lookup_idx
    values = np.zeros((2, len(distinct)), np.int64)
    values[:, is_common] = is_best[lookup_idx[is_common]], counts[lookup_idx[is_common]]
    rare_idx = np.flatnonzero(~is_common[encoded.indices.to_numpy()])
    return pa.StructArray.from_arrays(
        [
            np.diff(text_offsets),
            *(sum_per_text(column, encoded, text_offsets) for column in values),
            pa.ListArray.from_arrays(
                rare_idx.searchsorted(text_offsets), pairs[rare_idx]
            ),
        ],
        [*LINK_SCORE_COLUMNS, "rare"],
    )


def _groups(a: _Side, b: _Side) -> pa.Array:
    offsets = np.append(0, a.ends)
    boundaries = offsets[a.group_first]
    text_starts = offsets[a.first[:-1]].repeat(np.diff(a.first_group))
    ids = [
        pa.ListArray.from_arrays(side.group_first, side.ids.astype(np.int32))
        for side in (a, b)
    ]
    groups = pa.StructArray.from_arrays(
        [boundaries[:-1] - text_starts, boundaries[1:] - text_starts, *ids],
        ["start", "end", "ids_a", "ids_b"],
    )
    return pa.ListArray.from_arrays(a.first_group, groups)


def _carried(source: _Side, target: _Side, value_lists: pa.Array, how: str) -> pa.Array:
    sizes = np.diff(source.first)
    values = np.zeros(len(source.ids))
    is_valid = pc.list_value_length(value_lists).fill_null(-1).to_numpy() == sizes
    values[is_valid.repeat(sizes)] = (
        value_lists.filter(is_valid).flatten().to_numpy(False)
    )
    starts = source.group_first[:-1]
    target_group_sizes = np.diff(target.group_first)
    if how == "max":
        projected = np.maximum.reduceat(values, starts).repeat(target_group_sizes)
    else:
        source_bytes, target_bytes = (
            np.diff(side.ends, prepend=0) for side in (source, target)
        )
        totals = np.add.reduceat(
            values * source_bytes if how == "mean" else values, starts
        )
        per_byte = (totals / np.add.reduceat(source_bytes, starts)).repeat(
            target_group_sizes
        )
        projected = per_byte if how == "mean" else per_byte * target_bytes
    projected_lists = pa.ListArray.from_arrays(
        target.first, pa.array(projected, from_pandas=True)
    )
    return projected_lists.take(pa.array(np.arange(len(is_valid)), mask=~is_valid))


def _group_digests(a: _Side, b: _Side) -> pa.Array:
    """Hash each text's groups, writing each id and separator to 8 bytes and stripping the padding."""
    sizes = np.column_stack([np.diff(a.group_first), np.diff(b.group_first)]).ravel()
    from_a = np.tile([True, False], len(sizes) // 2).repeat(sizes)
    slots = np.empty(len(from_a), "<u8")
    for side, mask, terminator in ((a, from_a, b"|"), (b, ~from_a, b";")):
        separators = np.array([*b",", *terminator], np.uint64) << np.uint64(56)
        encoded = side.vocabulary.numerals.take(side.ids) | separators.take(side.closes)
        slots[np.flatnonzero(mask)] = encoded
    serialized = (
        slots[start:stop].tobytes().translate(None, b"\0")[:-1]
        for start, stop in pairwise(a.first + b.first)
    )
    return pa.array(
        [hashlib.sha256(text).hexdigest() if text else "" for text in serialized]
    )
