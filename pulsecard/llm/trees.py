"""Tree ensembles trained with MLlib and evaluated as plain SQL expressions.

MLlib scores one vector per row, so a text's candidate spans would have to be exploded, scored and
regrouped with a shuffle. Compiled to a SQL expression, the same trees score them in place.
"""

import re

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def to_feature_vectors(candidates: DataFrame) -> DataFrame:
    """Convert ``features`` and ``label`` to the types that MLlib expects."""
    label = col("label").cast("double")
    return candidates.select(array_to_vector("features").alias("features"), label)


def tree_sql(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
) -> str:
    """Compile a tree with continuous features to a SQL expression over ``span.features``."""
    lines = map(str.strip, tree.toDebugString.splitlines()[1:])

    def parse_subtree() -> str:
        line = next(lines)
        if line.startswith("Predict: "):
            return f"{line.removeprefix('Predict: ')}D"
        feature, threshold = _SPLIT_PATTERN.fullmatch(line).groups()
        left = parse_subtree()
        _ = next(lines)
        right = parse_subtree()
        return f"IF(span.features[{feature}] <= {threshold}D, {left}, {right})"

    return parse_subtree()


def score_spans(spans_col: str, score_sql: str) -> Column:
    """Return the candidate spans with each span's features replaced by a ``score``."""
    fields = ", ".join(
        f"span.{name} AS {name}" for name in ("kind", "start", "end", "certain")
    )
    return expr(
        f"transform(`{spans_col}`, span -> struct({fields}, {score_sql} AS score))"
    )
