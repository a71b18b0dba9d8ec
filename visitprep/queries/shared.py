"""Input loaders and SQL fragments shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from visitprep.jobs.state import fit_on_train
from visitprep.operators.encoders import WordVectorEncoder
from visitprep.plans.cleaning import assign_splits
from visitprep.plans.features import FeatureLearner
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import create_scratch_dir
from visitprep.schema import ANONYMOUS_COLUMNS, SHEET_SCHEMA
from visitprep.sources.tables import read_records, read_table

# Vector length in the word_vectors and embeddings tables.
EMBEDDING_DIMENSIONS = 64


def read_records_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_splits(read_records(spark, data_dir))


def load_word_encoder(spark: SparkSession, data_dir: str) -> WordVectorEncoder:
    return WordVectorEncoder.from_table(
        read_table(spark, data_dir, "word_vectors"), EMBEDDING_DIMENSIONS
    )


def load_records_and_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, WordVectorEncoder]:
    return tuple(
        run_concurrently(
            spark,
            lambda: read_records_with_splits(spark, data_dir),
            lambda: load_word_encoder(spark, data_dir),
        )
    )


def fit_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the feature model on the train split, save it and return its state directory."""
    records, encoder = load_records_and_encoder(spark, data_dir)
    state_dir = create_scratch_dir(spark, "state")
    fit_on_train(FeatureLearner(encoder), records, state_dir)
    return state_dir


def union_per_column_sql(template: str, columns: Iterable[str]) -> str:
    """Substitute each column for ``{c}`` in the template and combine the queries with UNION ALL."""
    return " UNION ALL ".join(
        f"({template.replace('{c}', column)})" for column in columns
    )


def lower_sql(expr: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's ``lower`` drops the dot of İ and ignores the final sigma rule."""
    return rf"lower(replace(regexp_replace({expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


def strip_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def pieces(expr: str) -> str:
    return (
        f"list_transform(string_split({expr}, ','), lambda piece: {strip_sql('piece')})"
    )


def split_labels_sql(expr: str) -> str:
    return f"coalesce(list_filter({pieces(lower_sql(expr))}, lambda piece: piece <> ''), [])"


def parse_unit_int_sql(expr: str, unit: str) -> str:
    digits = strip_sql(f"replace({expr}, '{unit}', '')")
    return f"CASE WHEN regexp_full_match({digits}, '[+-]?[0-9]{{1,18}}') THEN CAST({digits} AS BIGINT) END"


def mode_fill_sql(table: str, column: str, *keys: str) -> str:
    """Build SQL that fills nulls in ``column`` with the per-group mode from the train split of ``table``."""
    keys_sql = ", ".join(keys)
    return f"""
SELECT r.* REPLACE (coalesce(r.{column}, m.{column}) AS {column})
FROM {table} r LEFT JOIN (
    SELECT {keys_sql}, {column} FROM {table} WHERE side = 'train' AND {column} IS NOT NULL GROUP BY {keys_sql}, {column}
    QUALIFY row_number() OVER (PARTITION BY {keys_sql} ORDER BY count(*) DESC, {column}) = 1
) m USING ({keys_sql})"""


def mode_cascade_sql(table: str) -> str:
    """Build SQL that applies all four mode imputation passes to ``table``."""
    return f"""
WITH first_fill AS ({mode_fill_sql(table, "diagnoses", "treatment")}),
second_fill AS ({mode_fill_sql("first_fill", "department", "treatment")}),
third_fill AS ({mode_fill_sql("second_fill", "sites", "diagnoses", "treatment")})
{mode_fill_sql("third_fill", "sites", "patient_id", "treatment")}"""


SHEET_COLUMNS_SQL = ", ".join(SHEET_SCHEMA)
ANONYMOUS_COLUMNS_SQL = ", ".join(ANONYMOUS_COLUMNS)
MINUTES_SQL = parse_unit_int_sql("duration", "Dakika")

FIRST_RECORDS_SQL = """(
SELECT * FROM treatment_records QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_id) = 1)"""

RECORDS_WITH_SPLITS_SQL = """(
SELECT * FROM treatment_records JOIN (
    SELECT patient_id, if(
        10 * (row_number() OVER (ORDER BY md5('42:' || patient_id), patient_id) - 1) < 3 * count(*) OVER (),
        'test', 'train'
    ) AS side
    FROM (SELECT DISTINCT patient_id FROM treatment_records)
) USING (patient_id))"""
