"""Queries for measuring missingness and testing whether it is random."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.operators import missingness
from visitprep.plans import exploration
from visitprep.queries.shared import FIRST_RECORDS_SQL, union_per_column_sql
from visitprep.schema import ANONYMOUS_COLUMNS, PATIENT_ID, ROW_ID, SHEET_SCHEMA
from visitprep.sources.tables import read_records

_FLAGS = union_per_column_sql(
    "SELECT row_id, '{c}' AS column_name, CAST({c} IS NULL AS INT) AS flag FROM treatment_records",
    SHEET_SCHEMA,
)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns that have missing values by null count."""
    return missingness.rank_missing(read_records(spark, data_dir))


MISSING_SUMMARY_SQL = f"""
SELECT column_name, CAST(sum(flag) AS BIGINT) AS n_missing, round_even(10000 * sum(flag) / count(*), 0) / 100 AS pct,
    CAST(row_number() OVER (ORDER BY sum(flag) DESC, column_name) AS INT) AS place
FROM ({_FLAGS}) GROUP BY column_name HAVING sum(flag) > 0"""


def entity_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing rates over patients rather than records, so that frequent visitors do not dominate."""
    records = missingness.to_presence_flags(
        read_records(spark, data_dir), keep=[ROW_ID, PATIENT_ID]
    )
    return exploration.patient_missing_rates(exploration.first_records(records))


ENTITY_MISSING_RATE_SQL = f"WITH firsts AS {FIRST_RECORDS_SQL}" + union_per_column_sql(
    """
SELECT '{c}' AS column_name, count(*) AS patients, count(*) - count({c}) AS n_missing,
    n_missing / nullif(patients, 0) AS share
FROM firsts""",
    ANONYMOUS_COLUMNS,
)


def distribution_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sex distribution of patients with and without a recorded age, nationality or blood type."""
    return exploration.sex_by_missingness(
        exploration.first_records(read_records(spark, data_dir))
    )


DISTRIBUTION_BY_MISSINGNESS_SQL = f"WITH firsts AS {FIRST_RECORDS_SQL}" + union_per_column_sql(
    """
SELECT '{c}' AS column_name, {c} IS NULL AS is_missing, sex, count(*) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY is_missing) AS share
FROM firsts WHERE sex IS NOT NULL GROUP BY is_missing, sex""",
    ("age", "nationality", "blood_type"),
)


def nullity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's per-column null flags and its count of non-null values."""
    return missingness.flag_missing(read_records(spark, data_dir), ROW_ID)


NULLITY_MATRIX_SQL = f"""
SELECT row_id, [{", ".join(f"CAST({c} IS NULL AS INT)" for c in SHEET_SCHEMA)}] AS missing,
    CAST(13 - list_sum(missing) AS INT) AS n_present
FROM treatment_records"""


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of null flags to show which columns tend to be missing together."""
    return missingness.correlate_missing(read_records(spark, data_dir))


NULLITY_CORRELATION_SQL = f"""
WITH flags AS ({_FLAGS})
SELECT a.column_name AS column_a, b.column_name AS column_b, CAST(sum(a.flag * b.flag) AS BIGINT) AS n_both,
    corr(a.flag, b.flag) AS correlation
FROM flags a JOIN flags b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY 1, 2 HAVING min(a.flag) < max(a.flag) AND min(b.flag) < max(b.flag)"""


def missingness_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between a column's missingness and each text column."""
    return missingness.chi_square_tests(read_records(spark, data_dir).drop(ROW_ID))


def missingness_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-tests comparing numeric column means between records where a column is null and non-null."""
    return missingness.welch_tests(read_records(spark, data_dir).drop(ROW_ID))


def mcar_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each column against all others to assess whether it is missing completely at random (MCAR)."""
    return missingness.screen_missingness(read_records(spark, data_dir).drop(ROW_ID))
