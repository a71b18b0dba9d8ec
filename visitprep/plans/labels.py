"""Extract and count allergy, condition, diagnosis and site labels for the reports.

Partitions are sized from the number of records, which is counted unless it is passed as ``n_records``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from visitprep.functions.labels import split_labels, split_on_commas
from visitprep.functions.text import (
    lower_case,
    normalize_text,
    fill_null,
    replace_cells,
)
from visitprep.operators.entities import repartition_for_dedup
from visitprep.operators.prevalence import (
    count_entities_per_label,
    keep_top_labels,
    distinct_entity_labels,
    top_labels,
)
from visitprep.operators.reshape import explode_labels
from visitprep.operators.spelling import cluster_spellings
from visitprep.plans.cleaning import correct_allergy_spelling
from visitprep.plans.conventions import (
    DIAGNOSIS_REPLACEMENTS,
    LIST_COLUMNS,
    LOOSE_SIMILARITY,
    NONE_LABEL,
    STRICT_SIMILARITY,
    UNKNOWN,
)
from visitprep.schema import PATIENT_ID

REPORTED_COLUMNS = ("allergies", "conditions", "diagnoses")
TOP_DIAGNOSES = 30


def extract_raw_labels(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode every list column into labels, lowercased but otherwise unchanged."""
    return explode_labels(
        records, {column: split_labels(column) for column in LIST_COLUMNS}, keep_columns
    )


def normalized_diagnoses() -> Column:
    return fill_null(normalize_text("diagnoses"), UNKNOWN.lower())


def extract_report_labels(
    records: DataFrame, columns: Sequence[str] = REPORTED_COLUMNS
) -> DataFrame:
    """Return ``patient_id``, ``sex`` and each cleaned label for records with a known sex. Supports streaming input.

    Nulls become a placeholder label. Empty list items are also kept as labels, except in diagnoses.
    """
    expr_builders = {
        "allergies": lambda: split_on_commas(
            fill_null(correct_allergy_spelling(LOOSE_SIMILARITY), NONE_LABEL.lower()),
            keep_empty=True,
        ),
        "conditions": lambda: split_on_commas(
            lower_case(fill_null("conditions", NONE_LABEL)), keep_empty=True
        ),
        "diagnoses": lambda: split_on_commas(
            replace_cells(normalized_diagnoses(), DIAGNOSIS_REPLACEMENTS)
        ),
    }
    label_exprs = {column: expr_builders[column]() for column in columns}
    return explode_labels(
        records.filter("sex IS NOT NULL"), label_exprs, [PATIENT_ID, "sex"]
    )


def patient_labels(
    records: DataFrame,
    columns: Sequence[str] = REPORTED_COLUMNS,
    n_records: int | None = None,
) -> DataFrame:
    """Return one row per patient and reported label, taking the minimum ``sex`` if the matching records disagree."""
    n_records = records.count() if n_records is None else n_records
    deduplicated = _deduplicate_patient_values(
        records.filter("sex IS NOT NULL"), ["sex", *columns], n_records
    )
    return distinct_entity_labels(
        extract_report_labels(deduplicated, columns), [PATIENT_ID], "sex", n_records
    )


def _deduplicate_patient_values(
    records: DataFrame, columns: Sequence[str], n_records: int
) -> DataFrame:
    """Deduplicate on patient and ``columns``. A patient's values mostly repeat, so this avoids most text processing."""
    patient_values = records.select(PATIENT_ID, *columns)
    return repartition_for_dedup(
        patient_values, patient_values.columns, n_records
    ).distinct()


def prevalence(labels: DataFrame) -> DataFrame:
    """Count patients per label, given the result of :func:`patient_labels`."""
    return count_entities_per_label(labels, "patients")


def prevalence_by_sex(labels: DataFrame) -> DataFrame:
    """Count patients by sex for each allergy and condition, given the result of :func:`patient_labels`."""
    return count_entities_per_label(
        labels.filter("column_name <> 'diagnoses'"), "patients", ["sex"]
    )


def top_diagnoses(labels: DataFrame, k: int = TOP_DIAGNOSES) -> DataFrame:
    """Return the top ``k`` diagnoses by patient count, given the result of :func:`patient_labels`."""
    return top_labels(labels.filter("column_name = 'diagnoses'"), "patients", k).drop(
        "column_name"
    )


def top_diagnosis_cohort(labels: DataFrame, k: int = TOP_DIAGNOSES) -> DataFrame:
    """Return the patients with each of the top ``k`` diagnoses, given the result of :func:`patient_labels`."""
    return keep_top_labels(labels.filter("column_name = 'diagnoses'"), k).select(
        PATIENT_ID, "label", "sex"
    )


def cases_by_context(records: DataFrame, n_records: int | None = None) -> DataFrame:
    """Count cases per course length and per body site. A case is a distinct patient and unsplit ``diagnoses`` value."""
    n_records = records.count() if n_records is None else n_records
    label_exprs = {
        "sessions": split_on_commas("sessions", keep_empty=True),
        "sites": split_on_commas(fill_null("sites", UNKNOWN), keep_empty=True),
    }
    case_keys = [PATIENT_ID, "diagnoses"]
    labels = explode_labels(
        records.filter("sex IS NOT NULL AND diagnoses IS NOT NULL"),
        label_exprs,
        case_keys,
    )
    return count_entities_per_label(
        distinct_entity_labels(labels, case_keys, n_rows=n_records), "n_cases"
    )


def spelling_variants(records: DataFrame) -> DataFrame:
    """Return each normalized label with its patient count and the most frequent spelling among its variants."""
    n_records = records.count()
    deduplicated = _deduplicate_patient_values(records, REPORTED_COLUMNS, n_records)
    label_exprs = {
        column: split_on_commas(normalize_text(column)) for column in REPORTED_COLUMNS
    }
    labels = distinct_entity_labels(
        explode_labels(deduplicated, label_exprs, [PATIENT_ID]),
        [PATIENT_ID],
        n_rows=n_records,
    )
    return cluster_spellings(prevalence(labels), "patients", STRICT_SIMILARITY)
