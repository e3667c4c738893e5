"""Learn match weights from clerical review labels."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmweave.functions.similarity import round_score
from firmweave.functions.text import normalized_key
from firmweave.operators.scoring import SIMILARITIES, SUPPORTING_FIELDS
from firmweave.operators.selection import select_one_to_one
from firmweave.schemas import PAIR

INTERCEPT = "intercept"

# Spark's L2 penalty is half this value times the sum of squared coefficients.
RIDGE_PENALTY = 0.001

# Floating-point sums across partitions are nondeterministic; rounding makes training reproducible.
_COEFFICIENT_DECIMALS = 4


@dataclass(frozen=True)
class PairModel:
    """Logistic regression model of whether a pair is a match. Coefficients are None if unfitted."""

    coefficients: Mapping[str, float | None]
    training_pairs: int

    @classmethod
    def fit(
        cls, pairs: DataFrame, feature_columns: Sequence[str] = tuple(SIMILARITIES)
    ) -> PairModel:
        """Fit ``is_match`` on unscaled features. Return an unfitted model if a class is missing."""
        total_count, match_count = pairs.selectExpr(
            "count(*)", "count_if(is_match)"
        ).first()
        terms = [INTERCEPT, *feature_columns]
        if match_count in (0, total_count):
            return cls(dict.fromkeys(terms), total_count)
        training_df = pairs.select(
            F.col("is_match").cast("double").alias("label"),
            array_to_vector(F.array(*feature_columns)).alias("features"),
        )
        model = LogisticRegression(
            regParam=RIDGE_PENALTY, standardization=False, maxIter=500, tol=1e-10
        ).fit(training_df)
        values = np.round([model.intercept, *model.coefficients], _COEFFICIENT_DECIMALS)
        return cls(dict(zip(terms, values.tolist())), total_count)

    @classmethod
    def from_json(cls, text: str) -> PairModel:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def probability(self) -> Column:
        """Return the match probability as a native Spark expression over the feature columns."""
        weights = dict(self.coefficients)
        intercept = weights.pop(INTERCEPT)
        if intercept is None:
            return F.lit(None).cast("double")
        log_odds = sum(
            (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
        )
        return 1.0 / (1.0 + F.exp(-log_odds))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per term."""
        table = pa.table(
            {
                "term": list(self.coefficients),
                "coefficient": pa.array(self.coefficients.values(), pa.float64()),
                "training_pairs": [self.training_pairs] * len(self.coefficients),
            }
        )
        return spark.createDataFrame(table)


def presence_features() -> dict[str, Column]:
    """Build indicator features that distinguish mismatched values from missing ones."""
    features = {}
    for field, column in SUPPORTING_FIELDS.items():
        is_equal = normalized_key(f"{column}_client") == normalized_key(
            f"{column}_registry"
        )
        features[f"both_have_{field}"] = is_equal.isNotNull().cast("double")
        features[f"same_{field}"] = is_equal.eqNullSafe(True).cast("double")
    return features


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the ROC AUC and mean squared error of ``probability`` against ``is_match``."""
    labelled = predictions.selectExpr(
        "probability", "double(is_match) AS label"
    ).dropna()
    mse, has_both_classes = labelled.selectExpr(
        "avg(pow(probability - label, 2))", "min(label) < max(label)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        "auc": evaluator.evaluate(labelled) if has_both_classes else None,
        "mse": mse,
    }


def predict_matches(
    features: DataFrame, model: PairModel, min_probability: float = 0.5
) -> DataFrame:
    """Select one-to-one matches among the candidates scoring at least ``min_probability``."""
    candidates = features.withColumn("probability", model.probability()).filter(
        F.col("probability") >= min_probability
    )
    order_by = [round_score("probability").desc()]
    return select_one_to_one(
        candidates.select(*PAIR, "jaccard_dist", "probability"), order_by, order_by
    )
