"""Logistic regression on hashed sets of string features, with support for soft labels."""

from __future__ import annotations

import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from innledger.sources.scratch import Scratch

_NUM_FEATURES = 1 << 17
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class LinearClassifier:
    """Binary logistic regression classifier.

    Unless the training data has both classes, ``model`` is None and every row scores ``prior``.
    """

    model: LogisticRegressionModel | None
    prior: float

    @staticmethod
    def fit(
        examples: DataFrame, penalty: float, max_iter: int = 40
    ) -> LinearClassifier:
        """Train on ``features``, an array of strings, and a ``target`` between 0 and 1.

        Each example contributes to both classes, weighted by probability, which minimizes the
        expected loss. ``penalty`` is the L2 regularization strength: the weight of half the sum of
        squared coefficients relative to the loss of one example.
        """
        with Scratch(examples.sparkSession, "examples") as scratch:
            label_weight_expr = (
                "inline(array(struct(1d, double(target)), struct(0d, 1d - target)))"
            )
            weighted_examples = scratch.save(
                examples.selectExpr(
                    "features", f"{label_weight_expr} AS (label, weight)"
                )
                .groupBy("features", "label")
                .agg(F.sum("weight").alias("weight"))
                .where("weight > 0")
            )
            n_rows, positive_weight, total_weight = weighted_examples.selectExpr(
                "count(*)", "nvl(sum(label * weight), 0)", "nvl(sum(weight), 1)"
            ).first()
            prior = positive_weight / total_weight
            if not 0 < prior < 1:
                return LinearClassifier(None, prior)
            estimator = LogisticRegression(
                featuresCol="hashed",
                weightCol="weight",
                regParam=penalty / total_weight,
                standardization=False,
                maxIter=max_iter,
            )
            # A fixed row order makes the sums, and therefore the model, deterministic.
            n_partitions = math.ceil(n_rows / _EXAMPLES_PER_TASK)
            train_df = weighted_examples.repartition(n_partitions).sortWithinPartitions(
                "features", "label"
            )
            return LinearClassifier(
                estimator.fit(_hash_features(train_df, "features", "hashed")), prior
            )

    def score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add or replace ``output_col`` with the probability of class 1."""
        if self.model is None:
            return df.withColumn(output_col, lit(float(self.prior)))
        features_col, hashed_col, prob_col = (f"_{uuid4().hex}" for _ in range(3))
        model = self.model.copy().setFeaturesCol(hashed_col).setProbabilityCol(prob_col)
        model = model.setPredictionCol("").setRawPredictionCol("")
        scored_df = model.transform(
            _hash_features(
                df.withColumn(features_col, features), features_col, hashed_col
            )
        )
        return scored_df.withColumn(output_col, vector_to_array(col(prob_col))[1]).drop(
            features_col, hashed_col, prob_col
        )


def _hash_features(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol=input_col, outputCol=output_col, numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
