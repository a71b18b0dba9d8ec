"""Queries for cleaning and normalizing manually entered text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitprep.functions import numbers, text
from visitprep.functions.similarity import canonicalize_words
from visitprep.operators.spelling import repair_with_dictionary
from visitprep.plans.conventions import (
    ALLERGENS,
    DIAGNOSIS_REPLACEMENTS,
    FREE_TEXT_COLUMNS,
    LOOSE_SIMILARITY,
    SESSIONS_UNIT,
    STRICT_SIMILARITY,
    parse_duration_minutes,
)
from visitprep.plans.labels import normalized_diagnoses, spelling_variants
from visitprep.queries.shared import MINUTES_SQL, lower_sql, parse_unit_int_sql
from visitprep.schema import ROW_ID
from visitprep.sources.tables import read_records, read_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize accents, Unicode compatibility characters and case in allergies, diagnoses and treatments."""
    normalized_columns = [
        text.normalize_text(column).alias(column)
        for column in ("allergies", "diagnoses", "treatment")
    ]
    return read_records(spark, data_dir).select(ROW_ID, *normalized_columns)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare free-text columns for encoding: lowercase, remove punctuation and collapse whitespace."""
    cleaned_columns = [
        text.clean_text(column).alias(column) for column in FREE_TEXT_COLUMNS
    ]
    return read_records(spark, data_dir).select(ROW_ID, *cleaned_columns)


_CLEANED = (
    r"coalesce(array_to_string(regexp_extract_all({}, '[\pL\pN_]+'), ' '), '') AS {}"
)
CLEAN_TEXT_SQL = f"""
SELECT row_id, {", ".join(_CLEANED.format(lower_sql(c), c) for c in FREE_TEXT_COLUMNS)} FROM treatment_records"""


def fuzzy_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize allergy words by fuzzy matching to known allergens, at both the strict and loose thresholds."""
    canonicalized_columns = [
        canonicalize_words("allergies", ALLERGENS, threshold).alias(
            f"allergies_{threshold}"
        )
        for threshold in (STRICT_SIMILARITY, LOOSE_SIMILARITY)
    ]
    return read_records(spark, data_dir).select(ROW_ID, *canonicalized_columns)


def fuzzy_dictionary_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct diagnosis spelling against the diagnosis terms table and count the corrected words."""
    records = read_records(spark, data_dir).select(ROW_ID, "diagnoses")
    terms = read_table(spark, data_dir, "diagnosis_terms")
    return repair_with_dictionary(
        records, "diagnoses", terms, ROW_ID, STRICT_SIMILARITY
    )


def spelling_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of labels and assign each its canonical spelling."""
    return spelling_variants(read_records(spark, data_dir))


def parse_unit_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse minutes and session counts as integers, each with a status that distinguishes invalid from missing."""
    parsed = read_records(spark, data_dir).withColumns(
        {
            "minutes": parse_duration_minutes(),
            "session_count": numbers.parse_unit_int("sessions", SESSIONS_UNIT),
        }
    )
    return parsed.select(
        ROW_ID,
        "minutes",
        numbers.parse_status("duration", "minutes").alias("minutes_status"),
        "session_count",
        numbers.parse_status("sessions", "session_count").alias("session_status"),
    )


PARSE_UNIT_INT_SQL = f"""
SELECT row_id, {MINUTES_SQL} AS minutes,
    CASE WHEN duration IS NULL THEN 'missing' WHEN minutes IS NULL THEN 'invalid' ELSE 'ok' END AS minutes_status,
    {parse_unit_int_sql("sessions", "Seans")} AS session_count,
    CASE WHEN sessions IS NULL THEN 'missing' WHEN session_count IS NULL THEN 'invalid' ELSE 'ok' END AS session_status
FROM treatment_records"""


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize diagnoses for reporting, apply the fixed replacement mapping and flag the replaced values."""
    return (
        read_records(spark, data_dir)
        .select(ROW_ID, normalized_diagnoses().alias("cell"))
        .select(
            ROW_ID,
            text.replace_cells("cell", DIAGNOSIS_REPLACEMENTS).alias("diagnoses"),
            col("cell").isin(*DIAGNOSIS_REPLACEMENTS).alias("replaced"),
        )
    )
