"""Tests that fitting and scoring avoid unnecessary computation and memory use."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when
from cuvee.learners import bins as binning
from cuvee.learners.growth import build_histograms
from cuvee.models import trees
from tests.support import generate_learnable_rows


@pytest.fixture(scope="module")
def rows(spark):
    return generate_learnable_rows(spark, 1000)


def spy_on(target, name: str):
    """Patch a function or method to record its calls while delegating to the original."""
    return mock.patch.object(
        target, name, autospec=True, side_effect=getattr(target, name)
    )


def test_bin_edges_preaggregates_duplicate_values_before_shuffle(spark):
    x = when(col("id") % 11 > 1, col("id") % 7).when(col("id") % 11 == 1, float("nan"))
    features_df = spark.range(0, 5000, 1, 2).select(
        x.alias("x.y"), lit(None).cast("int").alias("gap")
    )
    with spy_on(binning, "distribution") as distribution_spy:
        edges = binning.bin_edges(features_df, features_df.columns)
    assert distribution_spy.call_args.args[0].count() == 2 * 7
    assert (edges == binning.matrix_edges(features_df.toPandas().to_numpy(float))).all()
