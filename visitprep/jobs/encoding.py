"""Single-encoder jobs: fit on the train split, write both splits as wide tables and save the fitted ``state``."""

from functools import partial

from pyspark.sql import DataFrame

from visitprep.operators.embedding import TextEmbedder
from visitprep.operators.indicators import FLAGS, IndicatorEncoder, IndicatorModel
from visitprep.operators.split import SIDE, SIDES, TRAIN, filter_split, write_by_side
from visitprep.runtime.parallel import run_concurrently
from visitprep.schema import ROW_ID
from visitprep.sources.versions import publish
from visitprep.sources.wide_csv import WideCsv

STATE_DIR = "state"
SCORES_DIR = "scores"


def publish_indicators(
    encoder: IndicatorEncoder, records_df: DataFrame, output: str
) -> IndicatorModel:
    """Write ``train`` and ``test`` CSV directories with the same schema: ``row_id`` and one column per indicator."""
    spark = records_df.sparkSession
    model = encoder.fit(filter_split(records_df, TRAIN))
    flags_df = model.sparse(records_df)
    csv_writer = WideCsv({ROW_ID: "bigint"}, model.layout, {}, FLAGS)
    with publish(spark, output) as version:
        write_tasks = (
            partial(csv_writer.write, filter_split(flags_df, split), version / split)
            for split in SIDES
        )
        run_concurrently(
            spark, *write_tasks, partial(model.save_with, spark, version / STATE_DIR)
        )
    return model


def publish_scores(
    embedder: TextEmbedder, records_df: DataFrame, output: str
) -> DataFrame:
    """Write the ``scores`` Parquet table by split, one column per score, and return it with the scores as arrays."""
    spark = records_df.sparkSession
    model = embedder.fit(filter_split(records_df, TRAIN))
    wide_df = model.transform(records_df.select(ROW_ID, SIDE, *embedder.columns))
    with publish(spark, output) as version:
        write_scores = partial(write_by_side, wide_df, version / SCORES_DIR)
        run_concurrently(
            spark, write_scores, partial(model.save_with, spark, version / STATE_DIR)
        )
    return model.narrow(spark.read.schema(wide_df.schema).parquet(version / SCORES_DIR))
