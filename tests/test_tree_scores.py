"""Forest and boosted-tree scores of row blocks against MLlib's own, row by row."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from txnguard.operators import training


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(3000, 5)), 2)
    label = (x[:, 0] * x[:, 1] + rng.normal(size=3000) > 0).astype(float)
    return spark.createDataFrame([(k, Vectors.dense(v), float(y), 1.0 + k % 3) for k, (v, y) in enumerate(zip(x, label))],
                                 ["id", "features", "label", "weight"]).cache()


def test_a_forest_grown_in_parts_scores_like_a_whole_one(rows):
    params = {"numTrees": 30, "maxDepth": 6}
    whole, parts = (training.forest_score(rows, params, 3000, size) for size in (10**6, 3000 * 8))
    one = training.probability(training.classifier({"kind": "rf", **params}).fit(rows), rows).select(
        "id", "label", "fraud_probability", whole.alias("whole"), parts.alias("parts")).toPandas()
    assert np.allclose(one.fraud_probability, one.whole, atol=1e-12)
    assert 0 < np.abs(one.whole - one.parts).max() < 0.3 and one.parts.between(0, 1).all()
    assert ((one.parts > 0.5) == (one.label == 1)).mean() > 0.7


def test_isolation_paths_end_in_the_leaf_of_each_row():
    # Tree: below 1 a leaf of 3 rows, else by the second feature one row below 2 and two rows from there on.
    tree = ([0, -1, 1, -1, -1], [1.0, 0.0, 2.0, 0.0, 0.0], [1, -1, 3, -1, -1], [2, -1, 4, -1, -1], [6, 3, 3, 1, 2])
    x = np.array([[0.9, 5], [1.0, 1.9], [1.0, 2.0]])
    assert np.allclose(training.path_scores([tree, tree]).sums(x), [2 * (1 + training._c(3)), 4, 6])
