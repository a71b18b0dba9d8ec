"""A baseline model of course length, used to check that the prepared features are predictive."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    concat,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
)

from visitprep.operators.fitted import Fitted, Learner, Parts
from visitprep.operators.indicators import FLAGS
from visitprep.plans.conventions import SESSION_LEVELS
from visitprep.plans.features import SCALED, TARGET, FeatureModel
from visitprep.runtime.local import create_small_dataframe

MAX_TARGET_CODE = len(SESSION_LEVELS) - 1


@dataclass(eq=False)
class SessionModel(Fitted):
    """Linear model that adds ``predicted`` to compact features, clipped to the range of the target codes.

    :param numbers: the coefficient of each scaled measure and PCA score, keyed by its SQL expression.
    :param flags: the coefficient of each indicator.
    """

    mean_target: float
    intercept: float
    numbers: Mapping[str, float]
    flags: Mapping[str, float]

    def _transform(self, features: DataFrame) -> DataFrame:
        terms = [f"{self.intercept!r}D"]
        terms += [
            f"{weight!r}D * coalesce({feature_expr}, 0)"
            for feature_expr, weight in self.numbers.items()
        ]
        raw_prediction = expr(" + ".join(terms)) + _sum_indicator_weights(self.flags)
        return features.withColumn(
            "predicted", greatest(lit(0), least(lit(MAX_TARGET_CODE), raw_prediction))
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the RMSE of the model and of a baseline that always predicts the training mean."""
        return predictions.selectExpr(
            f"count({TARGET}) AS n_rows",
            f"sqrt(avg(pow(predicted - {TARGET}, 2))) AS rmse",
            f"sqrt(avg(pow({self.mean_target!r}D - {TARGET}, 2))) AS rmse_of_mean",
        )

    def to_parts(self, spark: SparkSession) -> Parts:
        entries = [("numbers", *entry) for entry in self.numbers.items()]
        entries += [("flags", *entry) for entry in self.flags.items()]
        table = create_small_dataframe(
            spark, entries, "kind string, feature string, weight double"
        )
        return Parts(
            {"mean_target": self.mean_target, "intercept": self.intercept},
            {"weights": table},
        )

    @classmethod
    def from_parts(cls, parts: Parts) -> "SessionModel":
        weights = {"numbers": {}, "flags": {}}
        for kind, feature, weight in parts.tables["weights"].collect():
            weights[kind][feature] = weight
        return cls(**parts.parameters, **weights)


def _sum_indicator_weights(weights: Mapping[str, float]) -> Column:
    """Sum the weights of each row's indicators. The cost per row does not grow with the vocabulary size."""
    vocabulary = pa.array(list(weights), pa.string())
    coefficients = np.array([*weights.values(), 0.0])

    def sum_weights(flags: pa.Array) -> pa.Array:
        weight_indices = (
            pc.index_in(flags.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        row_indices = np.repeat(np.arange(len(flags)), flags.value_lengths().to_numpy())
        return pa.array(
            np.bincount(row_indices, coefficients[weight_indices], len(flags)),
            pa.float64(),
        )

    return arrow_udf(sum_weights, "double")(FLAGS)


@dataclass(eq=False)
class SessionRegression(Learner):
    """Ridge regression on the compact features of rows with a non-null target. Missing ages are mean-imputed."""

    features: FeatureModel
    regularization: float = 0.01

    def _fit(self, df: DataFrame) -> SessionModel:
        score_names = self.features.texts.score_names
        indicators = self.features.indicators.indicators
        numeric_exprs = [
            *SCALED,
            *(
                f"{column}[{index}]"
                for column, names in score_names.items()
                for index in range(len(names))
            ),
        ]
        dense_features = concat(
            array(*(coalesce(name, lit(0.0)) for name in SCALED)), *score_names
        )
        examples = df.filter(isnotnull(TARGET)).select(
            TARGET, FLAGS, array_to_vector(dense_features).alias("numbers")
        )
        examples = VectorSizeHint(
            inputCol="numbers", size=len(numeric_exprs), handleInvalid="optimistic"
        ).transform(examples)
        if indicators:
            examples = CountVectorizerModel.from_vocabulary(
                indicators, FLAGS, "indicators"
            ).transform(examples)
        assembler = VectorAssembler(
            inputCols=examples.columns[2:], outputCol="features"
        )
        examples = assembler.transform(examples).select(TARGET, "features")

        mean_target, target_varies = examples.select(
            avg(TARGET), F.min(TARGET) < F.max(TARGET)
        ).first()
        if not target_varies:
            constant_prediction = (
                MAX_TARGET_CODE / 2 if mean_target is None else mean_target
            )
            return SessionModel(constant_prediction, constant_prediction, {}, {})
        model = LinearRegression(labelCol=TARGET, regParam=self.regularization).fit(
            examples
        )
        weights = model.coefficients.toArray().tolist()
        indicator_weights = dict(zip(indicators, weights[len(numeric_exprs) :]))
        return SessionModel(
            mean_target,
            model.intercept,
            dict(zip(numeric_exprs, weights)),
            indicator_weights,
        )
