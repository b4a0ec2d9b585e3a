"""Logistic regression on categorical features, with ROC AUC evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.components import ConvergenceError
from rollbook.sources.scratch import snapshot

_REG_PARAM = 1e-3
_TOLERANCE = 1e-3
# Scores are rounded to this many decimals to bound the number of rows in the global sort.
_SCORE_DECIMALS = 5


def predict_probabilities(
    train_df: DataFrame,
    predict_df: DataFrame,
    features: Mapping[str, str],
    target: str,
    classes: int,
    max_steps: int = 500,
) -> DataFrame:
    """Add a ``probabilities`` array for classes 0 to ``classes - 1`` to ``predict_df``.

    ``features`` maps names to low-cardinality SQL expressions, with null treated as a category.
    ``target`` is the SQL expression for a training row's label. The model is fitted on counts of
    distinct combinations, so the cost of an iteration doesn't grow with the population. If the
    training data has fewer than two classes, the class priors are returned. Raises
    ``ConvergenceError`` if the fit reaches ``max_steps`` iterations.
    """
    # Each (feature, value) pair is a model term, identified by its hash.
    terms = {name: f"xxhash64('{name}', {sql})" for name, sql in features.items()}
    examples = train_df.selectExpr(
        *[f"{sql} AS {name}" for name, sql in terms.items()],
        f"int({target}) AS _target",
    )
    counts = snapshot(
        examples.groupBy(*examples.columns).count(),
        "cells",
        **{column: f"sort_array(collect_set({column}))" for column in examples.columns},
    )
    if len(seen_labels := counts.measures["_target"]) < 2:
        probs = [
            float(label in seen_labels) if seen_labels else 1 / classes
            for label in range(classes)
        ]
        return predict_df.withColumn("probabilities", F.lit(probs))

    vocabulary = [term for name in features for term in counts.measures[name]]
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "terms", "features"
    )
    terms_df = counts.table.withColumn(
        "terms", F.array(*features).cast("array<string>")
    )
    model = LogisticRegression(
        family="multinomial",
        labelCol="_target",
        weightCol="count",
        regParam=_REG_PARAM,
        maxIter=max_steps,
        tol=_TOLERANCE,
    ).fit(encoder.transform(terms_df))
    if model.summary.totalIterations >= max_steps:
        raise ConvergenceError(f"the weights have not settled after {max_steps} steps")
    counts.discard()

    # Score rows by looking up and summing term weights. Values unseen in training have zero weight.
    weights = dict(zip(vocabulary, model.coefficientMatrix.toArray().T))
    lookups = [
        f"{_weight_map(weights, counts.measures[name])}[{sql}] AS _{name}"
        for name, sql in terms.items()
    ]
    odds = {f"_odds_{label}": "0D" for label in range(classes)}
    for label in seen_labels:
        score = " + ".join(f"coalesce(_{name}[{label}], 0D)" for name in features)
        odds[f"_odds_{label}"] = f"exp({model.interceptVector[label]}D + {score})"
    probs = ", ".join(f"{name} / ({' + '.join(odds)})" for name in odds)
    return (
        predict_df.selectExpr("*", *lookups)
        .selectExpr("*", *[f"{sql} AS {name}" for name, sql in odds.items()])
        .selectExpr(*predict_df.columns, f"array({probs}) AS probabilities")
    )


def area_under_roc(predictions: DataFrame, score: str, outcome: str) -> DataFrame:
    """Return one row with ``cases``, ``mean_score``, ``share`` (the positive rate) and ``auc``."""
    lower_scores = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return (
        predictions.groupBy(F.round(score, _SCORE_DECIMALS).alias("score"))
        .agg(
            F.expr(f"count_if({outcome}) AS yes"),
            F.expr(f"count_if(NOT {outcome}) AS no"),
        )
        .withColumn("beaten", F.coalesce(F.sum("no").over(lower_scores), F.lit(0)))
        .agg(
            F.expr("coalesce(sum(yes + no), 0) AS cases"),
            F.expr("sum(score * (yes + no)) / sum(yes + no) AS mean_score"),
            F.expr("sum(yes) / sum(yes + no) AS share"),
            F.expr(
                "try_divide(sum(yes * (beaten + no / 2)), double(sum(yes)) * sum(no)) AS auc"
            ),
        )
    )


def _weight_map(weights: Mapping[int, Sequence[float]], terms: Sequence[int]) -> str:
    """Return a SQL map literal from ``terms`` to their per-class weights."""
    entries = (
        f"{t}L, array({', '.join(f'{weight}D' for weight in weights[t])})"
        for t in terms
    )
    return f"map({', '.join(entries)})"
