"""From raw documents to token ids: drop toxic documents, repeated lines, near copies and benchmark leaks, then encode.

Each stage consumes the full output of the previous one. Every stage except the last preserves its input columns,
regardless of their names. Null and empty texts pass through, and long texts are never truncated. Duplicate rows are
treated as one document and kept or dropped together, deduplication keeps the smallest id, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, octet_length, when

from visitprep.llm.decontamination import Decontaminator
from visitprep.llm.frames import unused_column_name
from visitprep.llm.jaccard import JaccardJoin
from visitprep.llm.line_dedup import dedup_lines
from visitprep.llm.queries import toxicity_model, with_tokens
from visitprep.runtime.scratch import stage
from visitprep.runtime.session import build_session
from visitprep.sources.tables import read_table
from visitprep.sources.versions import publish


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in the first document that contains it.

    Documents reduced to whitespace are dropped, and ``n_chars`` is recomputed for shortened documents.
    """
    original_size_col = unused_column_name(docs)
    is_shortened = coalesce(octet_length("text") < col(original_size_col), lit(False))
    deduped_df = dedup_lines(
        docs.withColumn(original_size_col, octet_length("text")), counts=False
    )
    if "n_chars" in docs.columns:
        new_n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_shortened, new_n_chars).otherwise(col("n_chars"))
        )
    return deduped_df.filter(col("text").rlike(r"\S") | ~is_shortened).drop(
        original_size_col
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.75 on 5-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark in ``sf_dir``."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text of materialized documents with SentencePiece ``ids``, ``n_tokens`` and a ``round_trip`` flag."""
    return with_tokens(docs, repeatable=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder that gets a new version with the table `tokens`"
    )
    args, spark = parser.parse_args(), build_session()
    with publish(spark, args.output) as version:
        run(spark, args.data_dir).write.parquet(version / "tokens")


if __name__ == "__main__":
    main()
