"""Validate the prepared features by training a model to predict treatment course length for held-out patients."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from visitprep.jobs.splitting import open_with_sides
from visitprep.operators.encoders import TextEncoder
from visitprep.operators.split import TEST, TRAIN, filter_split
from visitprep.plans.features import TARGET, FeatureLearner
from visitprep.plans.prediction import SessionRegression
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import checkpoint
from visitprep.schema import ROW_ID
from visitprep.sources.versions import publish

log = logging.getLogger(__name__)


def predict_sessions(
    spark: SparkSession, source: str, output: str, encoder: TextEncoder
) -> DataFrame:
    """Fit a ridge regression on the train split, evaluate it on the test split and return the predictions.

    Writes ``model``, its fitted ``features`` state and ``predictions``. The test error and the baseline error from
    always predicting the mean train target are logged and recorded in the version marker.
    """
    prepared = FeatureLearner(encoder).prepare(open_with_sides(spark, source))
    features_df = prepared.features
    model = SessionRegression(prepared.model).fit(filter_split(features_df, TRAIN))
    predictions_df = checkpoint(
        model.transform(filter_split(features_df, TEST)).select(
            ROW_ID, TARGET, "predicted"
        )
    )
    with publish(spark, output) as version:
        metrics, *_ = run_concurrently(
            spark,
            model.errors(predictions_df).first,
            partial(predictions_df.write.parquet, version / "predictions"),
            partial(model.save_with, spark, version / "model"),
            partial(prepared.model.save_with, spark, version / "features"),
        )
        version.notes.update(metrics.asDict())
    log.info(
        "test error over %d rows: %s, against %s for the mean train target", *metrics
    )
    return predictions_df
