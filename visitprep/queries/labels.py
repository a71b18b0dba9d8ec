"""Queries for parsing comma-separated labels and measuring their prevalence among patients."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.functions.labels import split_labels as labels_of
from visitprep.operators.sketches import estimate_prevalence
from visitprep.operators.split import TRAIN, filter_split
from visitprep.plans import labels
from visitprep.plans.conventions import (
    BASELINE_CATEGORIES,
    LIST_COLUMNS,
    MULTI_HOT_COLUMNS,
)
from visitprep.plans.feed import find_unseen_values
from visitprep.queries import shared
from visitprep.queries.shared import (
    RECORDS_WITH_SPLITS_SQL,
    union_per_column_sql,
    pieces,
    read_records_with_splits,
)
from visitprep.schema import PATIENT_ID, ROW_ID
from visitprep.sources.tables import read_feed, read_records


def split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's comma-separated columns into arrays of lowercase labels."""
    return read_records(spark, data_dir).select(
        ROW_ID, *(labels_of(column).alias(column) for column in LIST_COLUMNS)
    )


SPLIT_LABELS_SQL = f"""
SELECT row_id, {", ".join(f"{shared.split_labels_sql(c)} AS {c}" for c in LIST_COLUMNS)} FROM treatment_records"""


def explode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the comma-separated columns into long format, with one row per record and label."""
    exploded = labels.extract_raw_labels(
        read_records(spark, data_dir), [ROW_ID, PATIENT_ID]
    )
    return exploded.select(ROW_ID, "column_name", "label_no", PATIENT_ID, "label")


EXPLODE_LABELS_SQL = union_per_column_sql(
    f"""
SELECT row_id, '{{c}}' AS column_name, CAST(generate_subscripts(found, 1) AS INT) AS label_no, patient_id,
    unnest(found) AS label
FROM (SELECT *, {shared.split_labels_sql("{c}")} AS found FROM treatment_records)""",
    LIST_COLUMNS,
)


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients per allergy, condition and diagnosis."""
    return labels.prevalence(labels.patient_labels(read_records(spark, data_dir)))


def approx_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's exact mention count and approximate patient count, without shuffling patient IDs."""
    estimates = estimate_prevalence(
        read_records(spark, data_dir), LIST_COLUMNS, PATIENT_ID
    )
    return estimates.withColumnRenamed("n_entities", "patients")


def label_prevalence_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per allergy and condition, grouped by sex."""
    return labels.prevalence_by_sex(
        labels.patient_labels(read_records(spark, data_dir), MULTI_HOT_COLUMNS)
    )


def label_counts_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases (distinct patient and diagnosis pairs) per session count and per body site."""
    return labels.cases_by_context(read_records(spark, data_dir))


LABEL_COUNTS_BY_CONTEXT_SQL = f"""
WITH cases AS (SELECT * FROM treatment_records WHERE sex IS NOT NULL AND diagnoses IS NOT NULL)
SELECT column_name, label, count(*) AS n_cases FROM (
    SELECT 'sessions' AS column_name, unnest({pieces("sessions")}) AS label, patient_id, diagnoses FROM cases
    UNION SELECT 'sites', unnest({pieces("coalesce(sites, 'Bilinmiyor')")}), patient_id, diagnoses FROM cases
) GROUP BY ALL"""


def top_k_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 diagnoses by patient count."""
    return labels.top_diagnoses(
        labels.patient_labels(read_records(spark, data_dir), ["diagnoses"])
    )


def filter_top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort of patients with any of the 30 most common diagnoses."""
    return labels.top_diagnosis_cohort(
        labels.patient_labels(read_records(spark, data_dir), ["diagnoses"])
    )


def unseen_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed categories and labels absent from the train split, to show when the encoders need refitting."""
    return find_unseen_values(
        filter_split(read_records_with_splits(spark, data_dir), TRAIN),
        read_feed(spark, data_dir),
    )


def _category_values_sql(table: str) -> str:
    categories_sql = union_per_column_sql(
        f"SELECT *, '{{c}}' AS column_name, {{c}} AS category FROM {table}",
        (*BASELINE_CATEGORIES, "sessions"),
    )
    labels_sql = union_per_column_sql(
        f"SELECT *, '{{c}}', unnest({shared.split_labels_sql('{c}')}) FROM {table}",
        MULTI_HOT_COLUMNS,
    )
    return f"({categories_sql} UNION ALL {labels_sql})"


UNSEEN_VALUES_REPORT_SQL = f"""
WITH train AS (SELECT * FROM {RECORDS_WITH_SPLITS_SQL} WHERE side = 'train')
SELECT column_name, category, count(DISTINCT message_id) AS messages, count(DISTINCT patient_id) AS patients,
    min(edited_at) AS first_edited_at
FROM {_category_values_sql("record_feed")} arrived ANTI JOIN {_category_values_sql("train")} known USING (column_name, category)
WHERE category IS NOT NULL GROUP BY ALL"""
