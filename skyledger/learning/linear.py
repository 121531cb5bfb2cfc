"""Linear and logistic models, fitted with MLlib, saved as JSON and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from skyledger.functions.sql_text import quoted, string_literal

_STORED_SCHEMA = "intercept DOUBLE, weights MAP<STRING, DOUBLE>"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. Null features are treated as 0."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor as an arithmetic expression, without vectors or a UDF."""
        terms = (
            f"{weight}D * {_coalesce_to_zero(name)}"
            for name, weight in sorted(self.weights.items())
        )
        return expr(" + ".join([f"{self.intercept}D", *terms]))

    def probability(self) -> Column:
        """Convert a logistic model's score to a probability with the sigmoid function."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON line. Fails if `path` already exists."""
        entries = (
            f"{string_literal(name)}, {weight}D"
            for name, weight in self.weights.items()
        )
        weights_sql = (
            f"CAST(map({', '.join(entries)}) AS MAP<STRING, DOUBLE>) AS weights"
        )
        single_row_df = spark.range(1, numPartitions=1)
        single_row_df.selectExpr(
            f"{self.intercept}D AS intercept", weights_sql
        ).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model."""
        return cls(**spark.read.schema(_STORED_SCHEMA).json(path).first().asDict())


def fit(
    train_df: DataFrame,
    feature_columns: Sequence[str],
    label: Column,
    logistic: bool = False,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit by weighted least squares, or by logistic regression on a boolean label.

    Light L2 regularisation, equivalent to about one example, keeps the weights finite on small
    training sets. An empty training set yields a model that always scores 0.
    """
    prepared_df = train_df.select(
        label.cast("double").alias("label"),
        lit(weight).alias("weight"),
        *(
            expr(f"{_coalesce_to_zero(name)} AS {quoted(name)}")
            for name in feature_columns
        ),
    )
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    row_count = train_df.count()
    if row_count == 0:
        return LinearModel()
    if logistic:
        estimator = LogisticRegression(
            regParam=1 / row_count, weightCol="weight", tol=1e-4
        )
    else:
        estimator = GeneralizedLinearRegression(
            regParam=1 / row_count, weightCol="weight"
        )
    model = estimator.fit(assembler.transform(prepared_df))
    # If all examples have the same label, the logistic intercept is infinite.
    intercept = float(np.nan_to_num(model.intercept))
    return LinearModel(
        intercept, dict(zip(feature_columns, model.coefficients.toArray().tolist()))
    )


def _coalesce_to_zero(feature: str) -> str:
    return f"coalesce(double({quoted(feature)}), 0D)"
