"""Full-dimensional free-text embeddings, for use cases that need more than the reduced scores in the features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, mode

from visitprep.jobs.loading import open_records
from visitprep.operators.encoders import EMBEDDING, TextEncoder, WordVectorEncoder
from visitprep.operators.reshape import unpivot_columns
from visitprep.operators.transformer import MODEL_FILE, TransformerEncoder
from visitprep.plans.conventions import FREE_TEXT_COLUMNS
from visitprep.runtime import files
from visitprep.runtime.scratch import checkpoint
from visitprep.schema import ROW_ID
from visitprep.sources.versions import Version, publish


def load_encoder(
    spark: SparkSession, path: str, dimensions: int | None = None
) -> TextEncoder:
    """Load a pretrained model if ``path`` contains one, otherwise a Parquet table of ``word`` and ``embedding``.

    :param dimensions: defaults to 768 for a model, or the most common embedding length for a table.
    """
    if (
        files.count_children(spark, path, MODEL_FILE)
        or "file_body" in spark.read.parquet(path).columns
    ):
        return TransformerEncoder(path, dimensions or TransformerEncoder.dimensions)
    vectors_df = spark.read.parquet(path)
    modal_length = mode(array_size("embedding"), deterministic=True)
    return WordVectorEncoder.from_table(
        vectors_df, dimensions or vectors_df.select(modal_length).first()[0]
    )


def embed_distinct_texts(records_df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``n_rows`` and ``embedding`` for each distinct ``text`` (including null) in each free-text column."""
    grouped = unpivot_columns(records_df, FREE_TEXT_COLUMNS, "text").groupBy(
        "column_name", "text"
    )
    texts_df = checkpoint(grouped.agg(count("*").alias("n_rows"))).withColumn(
        "embedding", col("text")
    )
    return encoder.embed(
        texts_df, {"embedding": col(EMBEDDING).cast("array<float>")}, "text"
    )


def embed_texts(
    spark: SparkSession, source: str, output: str, encoder: TextEncoder
) -> Version:
    """Embed each record's diagnoses, treatment and sites, and write them as the Parquet table ``vectors``."""
    texts_df = open_records(spark, source).select(ROW_ID, *FREE_TEXT_COLUMNS)
    vectors_df = encoder.embed(
        texts_df, dict.fromkeys(FREE_TEXT_COLUMNS, col(EMBEDDING)), ROW_ID
    )
    with publish(spark, output) as version:
        vectors_df.write.parquet(version / "vectors")
    return version
