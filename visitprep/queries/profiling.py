"""Queries for column profiles and the distribution of records and patients across categories."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.operators import profile
from visitprep.operators.categories import count_categories, rank_by_frequency
from visitprep.operators.sketches import estimate_profile
from visitprep.plans import exploration
from visitprep.plans.conventions import BASELINE_CATEGORIES
from visitprep.queries.shared import FIRST_RECORDS_SQL, union_per_column_sql
from visitprep.schema import PATIENT_ID, ROW_ID, SHEET_SCHEMA
from visitprep.sources.tables import read_records


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five records."""
    return profile.preview(read_records(spark, data_dir), ROW_ID)


HEAD_SQL = "SELECT * FROM treatment_records ORDER BY row_id LIMIT 5"


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count."""
    return profile.profile_columns(read_records(spark, data_dir).drop(ROW_ID)).drop(
        "family"
    )


PROFILE_TABLE_SQL = union_per_column_sql(
    f"""
SELECT '{{c}}' AS column_name, list_position({list(SHEET_SCHEMA)}, '{{c}}') AS column_no,
    if(typeof(min({{c}})) = 'VARCHAR', 'string', 'bigint') AS data_type,
    count(*) AS n_rows, count(*) - count({{c}}) AS n_missing, count(DISTINCT {{c}}) AS n_distinct
FROM treatment_records""",
    SHEET_SCHEMA,
)


def approx_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's row count, null count and approximate distinct count, without shuffling values."""
    return estimate_profile(read_records(spark, data_dir))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as categorical, numeric, high-cardinality or key."""
    column_profiles = profile.profile_columns(
        read_records(spark, data_dir).drop(ROW_ID)
    )
    return profile.classify_columns(column_profiles, [PATIENT_ID]).select(
        "column_name", "n_distinct", "kind"
    )


CLASSIFY_COLUMNS_SQL = f"""
SELECT column_name, n_distinct, CASE
    WHEN data_type = 'string' THEN if(n_distinct > 40, 'high_cardinality', 'categorical')
    WHEN n_distinct < 10 THEN 'categorical' WHEN column_name = 'patient_id' THEN 'key' ELSE 'numeric' END AS kind
FROM ({PROFILE_TABLE_SQL})"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's distinct values in order of first appearance."""
    values = profile.distinct_in_order(read_records(spark, data_dir), ROW_ID)
    return values.selectExpr(
        "column_name", "place", "cell", "first_seen AS first_row_id"
    )


DISTINCT_VALUES_SQL = union_per_column_sql(
    """
SELECT '{c}' AS column_name, row_number() OVER (ORDER BY min(row_id)) AS place, CAST({c} AS VARCHAR) AS cell,
    min(row_id) AS first_row_id
FROM treatment_records GROUP BY {c}""",
    SHEET_SCHEMA,
)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each value of every categorical column."""
    return profile.summarize_categories(read_records(spark, data_dir).drop(ROW_ID))


_CATEGORY_ROWS = """
SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category, count(*) AS n_rows
FROM treatment_records WHERE {c} IS NOT NULL GROUP BY {c}"""
CATEGORY_SUMMARY_SQL = f"""
SELECT *, 100 * n_rows / (SELECT count(*) FROM treatment_records) AS pct FROM ({union_per_column_sql(_CATEGORY_ROWS, SHEET_SCHEMA)})
WHERE column_name IN (SELECT column_name FROM ({CLASSIFY_COLUMNS_SQL}) WHERE kind = 'categorical')"""


def order_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sex, blood type, nationality and department values by descending record count, for chart ordering."""
    ranked = rank_by_frequency(
        count_categories(read_records(spark, data_dir), list(BASELINE_CATEGORIES))
    )
    return ranked.withColumnRenamed("n", "n_rows")


ORDER_BY_FREQUENCY_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) AS INT) AS place
FROM ({union_per_column_sql(_CATEGORY_ROWS, BASELINE_CATEGORIES)})"""


def entity_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients per sex, blood type, nationality and department, ranked by descending count."""
    records = read_records(spark, data_dir)
    return exploration.patients_per_category(
        records, exploration.first_records(records)
    )


_PATIENTS = """
SELECT '{c}' AS column_name, coalesce({c}, 'Bilinmiyor') AS category, count(*) AS patients FROM %s GROUP BY 2"""
ENTITY_CATEGORY_COUNTS_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY patients DESC, category) AS INT) AS place FROM (
    {union_per_column_sql(_PATIENTS % FIRST_RECORDS_SQL, ("sex", "blood_type", "nationality"))} UNION ALL
    {union_per_column_sql(_PATIENTS % "(SELECT DISTINCT patient_id, department FROM treatment_records)", ("department",))}
)"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of records per sex and per blood type, treating unknown as a separate category."""
    return exploration.record_shares(read_records(spark, data_dir))


CATEGORY_SHARES_SQL = union_per_column_sql(
    """
SELECT '{c}' AS column_name, coalesce({c}, 'Bilinmiyor') AS category, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER () AS pct
FROM treatment_records GROUP BY category""",
    ("sex", "blood_type"),
)


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate blood type, nationality and department by sex, and nationality by blood type."""
    records = read_records(spark, data_dir)
    return exploration.demographic_crosstabs(
        records, exploration.first_records(records)
    )


CROSSTAB_COUNTS_SQL = f"""
WITH patients AS (
    SELECT sex, coalesce(blood_type, 'Bilinmiyor') AS blood_type, coalesce(nationality, 'Bilinmiyor') AS nationality
    FROM {FIRST_RECORDS_SQL}
)
SELECT *, count(*) AS n FROM (
    SELECT 'blood_type' AS column_a, 'sex' AS column_b, blood_type AS value_a, sex AS value_b FROM patients
    UNION ALL SELECT 'nationality', 'sex', nationality, coalesce(sex, 'Bilinmiyor') FROM patients
    UNION ALL SELECT 'nationality', 'blood_type', nationality, blood_type FROM patients
    UNION ALL SELECT 'department', 'sex', department, sex FROM treatment_records
) WHERE value_a IS NOT NULL AND value_b IS NOT NULL GROUP BY ALL"""
