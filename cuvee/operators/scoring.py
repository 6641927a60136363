"""Batch and streaming model scoring, and evaluation on labelled data."""

import math
from collections.abc import Iterable
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    first,
    lead,
    lit,
    pmod,
    posexplode,
)

from cuvee.functions.columns import lot
from cuvee.models.signature import Signature
from cuvee.models.trees import TreeEnsemble, feature_matrix
from cuvee.operators.auc import roc_auc
from cuvee.session import get_shuffle_partitions, create_small_df

# Maximum number of models a task holds in memory when evaluating several on the same data.
MODELS_PER_PASS = 8

# Expected number of rows in each hash bucket within which feature values are permuted.
ROWS_PER_CYCLE = 2000


class Model(Protocol):
    signature: Signature

    def prediction(self) -> Column: ...


def score(rows: DataFrame, model: Model, into: str = "prediction") -> DataFrame:
    """Add the predicted probability of label 1 as the column `into`, replacing it if it exists.

    Raises SignatureError before any job runs if `rows` does not satisfy the model's signature.
    """
    model.signature.check(rows)
    return rows.withColumn(into, model.prediction())


def _evaluate_prediction_array(
    rows: DataFrame, predictions: Column, n: int
) -> list[Row]:
    """Compute `n_pos`, `n_neg` and `auc` for each of the `n` positions in a prediction array."""
    scored_df = rows.select(
        "label", posexplode(predictions).alias("scorer", "prediction")
    )
    metrics_by_scorer = {
        row.scorer: row for row in roc_auc(scored_df, ["scorer"]).collect()
    }
    return [
        metrics_by_scorer.get(scorer, Row(n_pos=0, n_neg=0, auc=None))
        for scorer in range(n)
    ]


def evaluate_models(rows: DataFrame, models: Iterable[Model]) -> list[Row]:
    """Compute each model's `n_pos`, `n_neg` and exact `auc` on `rows`, which must have a `label`.

    `models` is consumed in batches, so passing an iterator avoids loading all models at once.
    """
    results = []
    for batch in batched(models, MODELS_PER_PASS):
        for model in batch:
            model.signature.check(rows)
        predictions = array(*(model.prediction() for model in batch))
        results += _evaluate_prediction_array(rows, predictions, len(batch))
    return results


def with_permuted_column(rows: DataFrame, key: str, name: str, seed: int) -> DataFrame:
    """Add `donated`, a random permutation of the column `name` that uses each row exactly once.

    Rows are hashed into small buckets, and values are cyclically shifted by one within each bucket.
    Every source row is equally likely, yet this needs only one shuffle and no global sort.
    """
    n_buckets = max(1, math.ceil(rows.count() / ROWS_PER_CYCLE))
    window = Window.partitionBy("_cycle").orderBy(lot(key, seed), key)
    return (
        rows.withColumn("_cycle", pmod(lot(key, seed), lit(n_buckets)))
        .repartition(get_shuffle_partitions(rows.sparkSession), "_cycle")
        .withColumn(
            "donated", coalesce(lead(name).over(window), first(name).over(window))
        )
        .drop("_cycle")
    )


def permutation_importance(
    rows: DataFrame, key: str, model: TreeEnsemble, seed: int
) -> DataFrame:
    """Compute the drop in the model's AUC when each feature is permuted individually."""
    model.signature.check(rows)
    feature_names = model.signature.names
    n_features = len(feature_names)

    @arrow_udf("array<double>")
    def predict_variants(original: pa.Array, permuted: pa.Array) -> pa.Array:
        """Return each row's baseline prediction, followed by one per permuted feature."""
        x_original = feature_matrix(original, n_features)
        x_permuted = feature_matrix(permuted, n_features)
        masks = np.eye(n_features + 1, n_features, k=-1, dtype=bool)
        scores = [
            model.probabilities(np.where(mask, x_permuted, x_original))
            for mask in masks
        ]
        offsets = np.arange(len(original) + 1, dtype=np.int32) * (n_features + 1)
        return pa.ListArray.from_arrays(offsets, np.column_stack(scores).ravel())

    packed_df = rows.select(key, "label", model.signature.pack().alias("own"))
    predictions = predict_variants("own", "donated")
    baseline, *permuted_metrics = _evaluate_prediction_array(
        with_permuted_column(packed_df, key, "own", seed), predictions, n_features + 1
    )
    records = (
        {
            "feature": name,
            "n": baseline.n_pos + baseline.n_neg,
            "base_auc": baseline.auc,
            "shuffled_auc": row.auc,
        }
        for name, row in zip(feature_names, permuted_metrics)
    )
    schema = "feature string, n bigint, base_auc double, shuffled_auc double"
    auc_drop = col("base_auc") - col("shuffled_auc")
    return create_small_df(rows.sparkSession, records, schema).withColumn(
        "auc_drop", auc_drop
    )
