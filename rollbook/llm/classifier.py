"""Train a quality classifier on ordinal ratings and use it to grade documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_into_struct
from rollbook.llm.ordinal import MIN_RELEVANCE, OrdinalModel, fit_ordinal, isin_sorted
from rollbook.llm.text_features import SLICE_BYTES, Tokens
from rollbook.llm.words import slice_by_bytes
from rollbook.operators.components import ConvergenceError
from rollbook.sources.scratch import snapshot

GRADE_COLUMNS = ("expected_grade", "tail_probability", "kept")

_PARAMETER_DTYPES = {
    "grades": np.float64,
    "thresholds": np.float64,
    "features": np.int64,
    "weights": np.float64,
    "vocabulary": np.int64,
}
_EXAMPLE_FIELDS = ("features", "tokens", "counts")


@dataclass(frozen=True)
class TextModel(OrdinalModel):
    """An ordinal model with the sorted training ``vocabulary`` and ``usual_coverage``, the mean
    fraction of a training text's tokens that also occur in other training texts."""

    vocabulary: np.ndarray
    usual_coverage: float

    def evidence(self, tokens: Tokens, min_coverage: float) -> np.ndarray:
        """Return a confidence weight in [0, 1] for each text, based on its vocabulary coverage."""
        in_vocab = tokens.per_text(
            tokens.counts * isin_sorted(tokens.hashes, self.vocabulary)
        )
        required = min_coverage * self.usual_coverage * tokens.per_text(tokens.counts)
        confidence = (tokens.per_text() > 0).astype(float)
        return np.divide(in_vocab, required, out=confidence, where=in_vocab < required)


def train_classifier(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_entries: int = 3_000_000,
    penalty: float = 0.005,
    max_steps: int = 2_000,
    min_relevance: float = MIN_RELEVANCE,
) -> TextModel:
    """Train on ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade). Higher grades are better.

    Training runs in a single task on a sample selected by id hash: at most ``max_examples`` rated
    documents, or fewer if their total feature count exceeds ``max_entries``, which also bounds the
    model size. Ratings with no grade or no matching document are ignored. A document with multiple
    ratings gets its lowest grade, and documents are deduplicated by id. Raises ``ConvergenceError``
    if training does not converge within ``max_steps``. See ``fit_ordinal`` for ``penalty`` and
    ``min_relevance``; setting the latter to 0 disables feature selection.
    """
    sample = (
        ratings.selectExpr("doc_id", "double(grade)")
        .filter("NOT isnan(grade) AND grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .selectExpr("xxhash64(doc_id) AS draw", "*")
        .orderBy("draw")
        .limit(max_examples)
    )

    @F.arrow_udf(", ".join(f"{name} array<bigint>" for name in _EXAMPLE_FIELDS))
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_as_examples(tokens) for tokens in _tokenize_slices(texts)]
        )

    examples = snapshot(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("draw", "grade")
        .agg(F.max("text").alias("text"))
        .select("draw", "grade", extract_features("text").alias("example"))
        .select("draw", "grade", "example.*"),
        "examples",
    )
    if not examples.rows:
        return TextModel(
            *(np.zeros(0, dtype) for dtype in _PARAMETER_DTYPES.values()), 0.0
        )
    options = {
        "penalty": penalty,
        "max_steps": max_steps,
        "min_relevance": min_relevance,
    }
    fit = partial(_fit, max_entries=max_entries, **options)
    columns = [
        *[f"{name} binary" for name in _PARAMETER_DTYPES],
        "coverage double",
        "converged boolean",
    ]
    sorted_examples = examples.table.repartition(1).sortWithinPartitions("draw")
    *arrays, coverage, converged = sorted_examples.mapInArrow(
        fit, ", ".join(columns)
    ).first()
    examples.discard()
    if not converged:
        raise ConvergenceError(f"the weights have not settled after {max_steps} steps")
    return TextModel(*map(np.frombuffer, arrays, _PARAMETER_DTYPES.values()), coverage)


def grade_documents(
    docs: DataFrame,
    model: TextModel,
    min_grade: float,
    min_probability: float = 0.8,
    min_coverage: float = 1 / 3,
) -> DataFrame:
    """Add ``GRADE_COLUMNS`` for each full ``text``, replacing existing columns with those names.

    ``tail_probability`` is the probability of a grade of at least ``min_grade``, and ``kept`` is
    true if it reaches ``min_probability``. Out-of-distribution texts are discounted: once a text's
    vocabulary coverage drops below ``min_coverage`` times the model's ``usual_coverage``, its
    probability of exceeding the lowest grade shrinks proportionally toward 0. A text that is null
    or has no words gets the lowest grade and is never kept.

    No rows are dropped, and empty input gives empty output. A model trained on no ratings returns
    null predictions and keeps every text with at least one word. Does not shuffle.
    """
    parameters = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("expected_grade double, tail_probability double, has_words boolean")
    def grade_texts(texts: pa.Array) -> pa.Array:
        local_model = TextModel(**parameters.value)
        graded = [
            _grade(local_model, tokens, min_grade, min_coverage)
            for tokens in _tokenize_slices(texts)
        ]
        return pa.concat_arrays(graded)

    keep_condition = f"graded.has_words AND coalesce(graded.tail_probability >= {min_probability}, true)"
    graded = pack_into_struct(docs, *GRADE_COLUMNS).withColumn(
        "graded", grade_texts("doc.text")
    )
    return graded.selectExpr(
        "doc.*", "graded.* EXCEPT (has_words)", f"{keep_condition} AS kept"
    )


def _tokenize_slices(texts: pa.Array) -> Iterator[Tokens]:
    return (Tokens.of(texts[chunk]) for chunk in slice_by_bytes(texts, SLICE_BYTES))


def _grade(
    model: TextModel, tokens: Tokens, min_grade: float, min_coverage: float
) -> pa.Array:
    scores = model.scores(*tokens.features(), tokens.texts)
    confidence = model.evidence(tokens, min_coverage)
    min_score = np.array([-np.finfo(float).max])
    null_mask = np.full(tokens.texts, not len(model.grades))
    predictions = [
        pa.array(
            confidence * predict(scores) + (1 - confidence) * predict(min_score),
            mask=null_mask,
        )
        for predict in (
            model.expected_grade,
            partial(model.tail_probability, min_grade=min_grade),
        )
    ]
    names = [*GRADE_COLUMNS[:2], "has_words"]
    return pa.StructArray.from_arrays([*predictions, tokens.per_text() > 0], names)


def _as_examples(tokens: Tokens) -> pa.Array:
    def group_by_text(rows: np.ndarray, values: np.ndarray) -> pa.Array:
        offsets = np.append(0, np.bincount(rows, minlength=tokens.texts).cumsum())
        return pa.ListArray.from_arrays(offsets, values[rows.argsort(kind="stable")])

    rows, features = tokens.features()
    # Sort the features so that floating-point sums in training don't depend on batching.
    lists = [group_by_text(rows[features.argsort()], np.sort(features))]
    lists += [
        group_by_text(tokens.rows, values) for values in (tokens.hashes, tokens.counts)
    ]
    return pa.StructArray.from_arrays(lists, _EXAMPLE_FIELDS)


def _fit(
    batches: Iterator[pa.RecordBatch], max_entries: int, **options
) -> Iterator[pa.RecordBatch]:
    selected_batches, n_entries = [], 0
    for batch in batches:
        sizes = pc.list_value_length(batch["features"]).to_numpy()
        selected_batches.append(
            batch.filter(n_entries + sizes.cumsum() - sizes < max_entries)
        )
        n_entries += sizes.sum()
    examples = pa.Table.from_batches(selected_batches)
    features, tokens, counts = (
        pc.list_flatten(examples[name]).to_numpy() for name in _EXAMPLE_FIELDS
    )
    feature_rows, token_rows = (
        pc.list_parent_indices(examples[name]).to_numpy()
        for name in _EXAMPLE_FIELDS[:2]
    )
    model, converged = fit_ordinal(
        feature_rows, features, examples["grade"].to_numpy(), **options
    )
    vocabulary, vocab_idx, doc_freq = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    sizes, shared = (
        np.bincount(token_rows, weights)
        for weights in (counts, counts * (doc_freq[vocab_idx] > 1))
    )
    coverage = (shared / np.maximum(sizes, 1)).sum() / max(np.count_nonzero(sizes), 1)
    arrays = vars(model) | {"vocabulary": vocabulary}
    serialized = {name: [arrays[name].tobytes()] for name in _PARAMETER_DTYPES}
    yield pa.record_batch(
        {**serialized, "coverage": [coverage], "converged": [converged]}
    )
