"""Arbitrary Python models, treated as black boxes.

A model is any picklable object whose `predict_proba` takes a pandas DataFrame of named features
and returns two class probabilities per input row. Unpickling can execute arbitrary code, so only
load models from locations where write access is restricted to trusted users.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, pandas_udf, struct

from cuvee.functions.columns import column
from cuvee.models.signature import Signature
from cuvee.models.trees import TreeEnsemble
from cuvee.sources.folders import Folder

PYTHON = "python"

# The model is shipped to every executor, so its size is checked before loading.
MAX_MODEL_BYTES = 512 * 2**20


class Classifier(Protocol):
    def predict_proba(self, features: pd.DataFrame) -> np.ndarray: ...


@dataclass(frozen=True)
class EnsembleClassifier:
    """Adapts a tree ensemble to the `Classifier` interface. Usable without Spark."""

    ensemble: TreeEnsemble

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        matrix = features[list(self.ensemble.signature.names)].to_numpy(np.float64)
        positive_proba = self.ensemble.probabilities(matrix)
        return np.column_stack([1 - positive_proba, positive_proba])


def save_classifier(classifier: Classifier, folder: Folder) -> str:
    """Pickle a model along with the code it uses from this package, and return its path."""
    folder.put("model.pkl", cloudpickle.dumps(classifier))
    return f"{folder.path}/model.pkl"


@dataclass(frozen=True)
class PythonModel:
    """A saved `Classifier`, unpickled lazily in the tasks that use it."""

    signature: Signature
    pickled: bytes

    @classmethod
    def load(
        cls, spark: SparkSession, address: str, signature: Signature
    ) -> "PythonModel":
        model_df = spark.read.format("binaryFile").load(address)
        row = model_df.where(col("length") <= MAX_MODEL_BYTES).select("content").first()
        if row is None:
            raise ValueError(
                f"{address} is empty or larger than {MAX_MODEL_BYTES} bytes"
            )
        return cls(signature, bytes(row.content))

    def prediction(self) -> Column:
        """Return the positive-class probability as a column, using only the signature's inputs."""
        pickled = self.pickled

        @pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            classifier = pickle.loads(pickled)
            for features in batches:
                yield pd.Series(
                    np.asarray(classifier.predict_proba(features), np.float64)[:, 1]
                )

        return predict(
            struct(*(column(name).alias(name) for name in self.signature.names))
        )
