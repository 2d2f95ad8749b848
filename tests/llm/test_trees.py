"""Test decision trees compiled to SQL against the predictions of their source MLlib models."""

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql.functions import struct

from pulsecard.llm.trees import to_feature_vectors, tree_sql


@pytest.mark.parametrize("ensemble", [RandomForestClassifier, GBTClassifier])
def test_tree_sql_matches_mllib_predictions(spark, ensemble):
    features = (
        "array(CAST(id % 2 AS DOUBLE), sin(id) * 1e-7, cos(id * 3) * 1e9, id % 7 - 3)"
    )
    label = "(id % 2 = 0) = (sin(id) > cos(id * 3)) OR id % 7 = 0"
    df = spark.range(0, 600, 1, 1).selectExpr(
        f"{features} AS features", f"{label} AS label"
    )
    ensemble_params = (
        {"numTrees": 3} if ensemble is RandomForestClassifier else {"maxIter": 3}
    )
    spans = df.select(struct("features").alias("span"))
    for tree in (
        ensemble(maxDepth=6, seed=0, **ensemble_params)
        .fit(to_feature_vectors(df))
        .trees
    ):
        expected = tree.transform(to_feature_vectors(df)).select("prediction").collect()
        assert (
            tree.numNodes > 9 and spans.selectExpr(tree_sql(tree)).collect() == expected
        )
