"""Models against independent NumPy solutions, gradient checks and learning checks."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from mergewise.operators.prep import Preprocessor


def _frame(spark, x, y, names=None):
    names = names or [f"x{i}" for i in range(x.shape[1])]
    rows = [(i, *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    schema = "number long, " + ", ".join(f"{n} double" for n in names) + ", y double"
    return spark.createDataFrame(rows, schema).withColumn("repo", F.lit("r")), names


def test_a_feature_without_values_cannot_be_imputed(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "a double, b double")
    with pytest.raises(ValueError, match="b"):
        Preprocessor.fit(df, df, ["a", "b"])


def test_saved_forest_scores_like_the_training_run(spark):
    from mergewise.plans import jobs, training
    from tests.conftest import sf_dir

    root = sf_dir("sf0.01")
    first = training.train_forest_ttc(spark, jobs.features_frame(spark, root), with_oob=False).predictions
    a = first.orderBy("repo", "number").toPandas()
    b = jobs.evaluate_saved_model(spark, root).orderBy("repo", "number").toPandas()
    assert list(a["number"]) == list(b["number"]) and np.allclose(a["predicted"], b["prediction"])


def test_callers_choose_the_depth_of_trees(spark):
    from mergewise.plans import jobs, training
    from tests.conftest import sf_dir

    features = jobs.features_frame(spark, sf_dir("sf0.001"))
    for depth in (1, 15):
        trained = training.train_forest_ttc(spark, features, trees=2, with_oob=False, max_depth=depth)
        assert trained.model.getMaxDepth() == depth
        assert max(tree.depth for tree in trained.model.trees) <= depth
