"""Queries for patient-level train/test splits, deduplication and consolidation of records."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.operators import entities
from visitprep.operators.categories import compare_splits
from visitprep.operators.split import SIDE, SIDES
from visitprep.plans.conventions import (
    BASELINE_CATEGORIES,
    PATIENT_LIST_COLUMNS,
    PERSONAL_COLUMNS,
    UNKNOWN,
)
from visitprep.plans.exploration import first_records
from visitprep.plans.feed import assign_stable_splits
from visitprep.queries.shared import (
    ANONYMOUS_COLUMNS_SQL,
    FIRST_RECORDS_SQL,
    RECORDS_WITH_SPLITS_SQL,
    union_per_column_sql,
    read_records_with_splits,
)
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID, ROW_ID
from visitprep.sources.tables import read_feed, read_records


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a split, with exactly 30% of the patients in test."""
    return read_records_with_splits(spark, data_dir).select(ROW_ID, PATIENT_ID, SIDE)


GROUP_SPLIT_SQL = f"SELECT row_id, patient_id, side FROM {RECORDS_WITH_SPLITS_SQL}"


def approx_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to a split, with about 30% in test. Assignments stay stable as new patients arrive."""
    return assign_stable_splits(
        read_records(spark, data_dir), read_feed(spark, data_dir)
    )


APPROX_GROUP_SPLIT_SQL = """
SELECT patient_id, patient_id NOT IN (SELECT patient_id FROM treatment_records) AS is_new,
    if(left(md5('42:' || patient_id), 15) <= '4cccccccccccccc', 'test', 'train') AS side
FROM (SELECT patient_id FROM treatment_records UNION SELECT patient_id FROM record_feed)"""


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category and target distributions of train and test to check that the split is balanced."""
    report = compare_splits(
        read_records_with_splits(spark, data_dir).fillna(UNKNOWN),
        PATIENT_ID,
        [*BASELINE_CATEGORIES, "sessions"],
    )
    return report.withColumnsRenamed(
        {f"{split}_entities": f"{split}_patients" for split in SIDES}
    )


SPLIT_BALANCE_REPORT_SQL = f"WITH sided AS {RECORDS_WITH_SPLITS_SQL}" + union_per_column_sql(
    """
SELECT '{c}' AS column_name, coalesce({c}, 'Bilinmiyor') AS category,
    count(*) FILTER (side = 'train') AS train_rows, count(*) FILTER (side = 'test') AS test_rows,
    count(DISTINCT patient_id) FILTER (side = 'train') AS train_patients,
    count(DISTINCT patient_id) FILTER (side = 'test') AS test_patients,
    100 * train_rows / (SELECT nullif(count(*), 0) FROM sided WHERE side = 'train') AS train_pct,
    100 * test_rows / (SELECT nullif(count(*), 0) FROM sided WHERE side = 'test') AS test_pct
FROM sided GROUP BY category""",
    (*BASELINE_CATEGORIES, "sessions"),
)


def consolidate_entity_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with all conditions and allergies recorded for its patient."""
    records = read_records(spark, data_dir).select(
        ROW_ID, PATIENT_ID, *PATIENT_LIST_COLUMNS
    )
    return entities.consolidate_values(
        records, [PATIENT_ID], ROW_ID, PATIENT_LIST_COLUMNS
    )


_NOTED = """(
    SELECT patient_id, string_agg({0}, ',' ORDER BY seen) AS {0}
    FROM (SELECT patient_id, {0}, min(row_id) AS seen FROM treatment_records GROUP BY ALL) GROUP BY patient_id
)"""
CONSOLIDATE_ENTITY_VALUES_SQL = f"""
SELECT * FROM (SELECT row_id, patient_id FROM treatment_records)
JOIN {_NOTED.format("conditions")} USING (patient_id) JOIN {_NOTED.format("allergies")} USING (patient_id)"""


def entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each patient's first non-null sex, blood type, conditions and allergies."""
    return entities.first_non_null_values(
        read_records(spark, data_dir), [PATIENT_ID], ROW_ID, PERSONAL_COLUMNS
    )


ENTITY_PROFILE_SQL = f"""
SELECT patient_id, {", ".join(f"first({c} ORDER BY row_id) FILTER ({c} IS NOT NULL) AS {c}" for c in PERSONAL_COLUMNS)}
FROM treatment_records GROUP BY patient_id"""


def fill_from_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null personal fields from the patient's other records and count the values filled per record."""
    null_count_sql = (
        "(" + " + ".join(f"int({column} IS NULL)" for column in PERSONAL_COLUMNS) + ")"
    )
    records = read_records(spark, data_dir).selectExpr(
        ROW_ID, PATIENT_ID, *PERSONAL_COLUMNS, f"{null_count_sql} AS n_before"
    )
    filled = entities.fill_from_entity(records, [PATIENT_ID], ROW_ID, PERSONAL_COLUMNS)
    return filled.selectExpr(
        ROW_ID,
        PATIENT_ID,
        *PERSONAL_COLUMNS,
        f"n_before - {null_count_sql} AS n_filled",
    )


FILL_FROM_REFERENCE_SQL = f"""
SELECT row_id, patient_id, {", ".join(f"coalesce(r.{c}, p.{c}) AS {c}" for c in PERSONAL_COLUMNS)},
    {" + ".join(f"CAST(r.{c} IS NULL AND p.{c} IS NOT NULL AS INT)" for c in PERSONAL_COLUMNS)} AS n_filled
FROM treatment_records r JOIN ({ENTITY_PROFILE_SQL}) p USING (patient_id)"""


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records without the patient ID column."""
    return read_records(spark, data_dir).select(ROW_ID, *ANONYMOUS_COLUMNS)


PROJECT_COLUMNS_SQL = "SELECT * EXCLUDE (patient_id) FROM treatment_records"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the patient ID and deduplicate, keeping each distinct record's first row ID and occurrence count."""
    return entities.merge_equal_rows(project_columns(spark, data_dir), ROW_ID)


DEDUP_ROWS_SQL = f"SELECT min(row_id) AS row_id, {ANONYMOUS_COLUMNS_SQL}, count(*) AS n_rows FROM treatment_records GROUP BY ALL"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first record with all its columns, for patient-level statistics."""
    return first_records(read_records(spark, data_dir))


DEDUP_BY_KEY_SQL = f"SELECT * FROM {FIRST_RECORDS_SQL}"


def group_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the treatment sites for each patient and diagnosis in row order, keeping duplicates."""
    cases = (
        read_records(spark, data_dir)
        .dropna(subset=["sex", "diagnoses"])
        .fillna({"sites": UNKNOWN})
    )
    return entities.concat_in_order(
        cases, [PATIENT_ID, "sex", "diagnoses"], ROW_ID, "sites"
    )


GROUP_CONCAT_SQL = """
SELECT patient_id, sex, diagnoses, string_agg(coalesce(sites, 'Bilinmiyor'), ',' ORDER BY row_id) AS sites,
    count(*) AS n_rows
FROM treatment_records WHERE sex IS NOT NULL AND diagnoses IS NOT NULL GROUP BY ALL"""
