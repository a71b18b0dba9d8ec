"""Queries for imputing missing values and auditing the results."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.jobs.state import fit_on_train
from visitprep.operators.impute import ModeImputer, group_modes
from visitprep.operators.split import SIDE, TRAIN, filter_split
from visitprep.plans import cleaning, review
from visitprep.plans.conventions import (
    DEFAULT_FILL_VALUES,
    MODE_FILLS,
    PERSONAL_COLUMNS,
)
from visitprep.queries.shared import (
    MINUTES_SQL,
    RECORDS_WITH_SPLITS_SQL,
    union_per_column_sql,
    mode_cascade_sql,
    read_records_with_splits,
)
from visitprep.runtime.scratch import create_scratch_dir
from visitprep.schema import ROW_ID, SHEET_SCHEMA
from visitprep.sources.tables import read_records

_MARKED_COLUMNS = [
    ROW_ID,
    *(column for column in SHEET_SCHEMA if column in DEFAULT_FILL_VALUES),
]


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common body site for each diagnosis and treatment."""
    modes = group_modes(
        read_records(spark, data_dir), ["diagnoses", "treatment"], "sites"
    )
    return modes.withColumnRenamed("mode", "sites_mode")


GROUP_MODE_SQL = """
SELECT diagnoses, treatment, first(sites ORDER BY n DESC, sites) FILTER (sites IS NOT NULL) AS sites_mode,
    coalesce(max(n) FILTER (sites IS NOT NULL), 0) AS mode_rows, CAST(sum(n) AS BIGINT) AS n_rows
FROM (SELECT diagnoses, treatment, sites, count(*) AS n FROM treatment_records GROUP BY ALL)
WHERE diagnoses IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL"""


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing diagnoses and departments with the per-treatment mode of the train split."""
    records = read_records_with_splits(spark, data_dir)
    treatment_fills = [fill for fill in MODE_FILLS if fill.keys == ("treatment",)]
    model = ModeImputer(treatment_fills, ROW_ID).fit(filter_split(records, TRAIN))
    return model.transform(records).select(ROW_ID, SIDE, "diagnoses", "department")


IMPUTE_GROUP_MODE_SQL = f"""
WITH sided AS {RECORDS_WITH_SPLITS_SQL} SELECT row_id, side, diagnoses, department FROM ({mode_cascade_sql("sided")})"""


def impute_mode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing diagnoses, departments and sites in four passes, each using the previous pass's output."""
    records = read_records_with_splits(spark, data_dir)
    model = fit_on_train(
        ModeImputer(MODE_FILLS, ROW_ID), records, create_scratch_dir(spark, "modes")
    )
    return model.transform(records).select(
        ROW_ID, SIDE, "diagnoses", "department", "sites"
    )


IMPUTE_MODE_CASCADE_SQL = f"""
WITH sided AS {RECORDS_WITH_SPLITS_SQL} SELECT row_id, side, diagnoses, department, sites FROM ({mode_cascade_sql("sided")})"""


def drop_all_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records where both diagnoses and sites are null."""
    return cleaning.drop_uninformative(read_records(spark, data_dir))


DROP_ALL_MISSING_SQL = (
    "SELECT * FROM treatment_records WHERE coalesce(diagnoses, sites) IS NOT NULL"
)


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have a default fill value, with nulls replaced by that default."""
    return cleaning.fill_missing_with_defaults(read_records(spark, data_dir)).select(
        *_MARKED_COLUMNS
    )


_MARKED = "SELECT row_id, " + ", ".join(
    f"coalesce({c}, '{DEFAULT_FILL_VALUES[c]}') AS {c}" for c in _MARKED_COLUMNS[1:]
)
FILL_CONSTANT_SQL = f"{_MARKED} FROM treatment_records"


def drop_and_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with neither a diagnosis nor a site, then fill the remaining nulls with defaults."""
    return cleaning.fill_missing_with_defaults(
        drop_all_missing(spark, data_dir)
    ).select(*_MARKED_COLUMNS)


DROP_AND_FILL_MISSING_SQL = f"{_MARKED} FROM ({DROP_ALL_MISSING_SQL})"


def department_summary_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's record count, patient count and average minutes after imputation."""
    return cleaning.summarize_departments(read_records(spark, data_dir))


DEPARTMENT_SUMMARY_AFTER_REPAIR_SQL = f"""
WITH unsplit AS (SELECT *, 'train' AS side FROM treatment_records)
SELECT coalesce(department, 'diğer') AS department, count(*) AS n_rows, count(DISTINCT patient_id) AS patients,
    avg({MINUTES_SQL}) AS avg_minutes
FROM ({mode_cascade_sql("unsplit")}) WHERE coalesce(diagnoses, sites) IS NOT NULL GROUP BY 1"""


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's nulls by outcome: filled from patient records, a mode or a constant, or dropped."""
    return cleaning.audit_imputation(read_records_with_splits(spark, data_dir))


_FATES = """
SELECT side, '{c}' AS column_name, CASE
    WHEN raw.{c} IS NOT NULL THEN NULL WHEN %s THEN '%s'
    WHEN filled.diagnoses IS NULL AND filled.sites IS NULL THEN 'dropped' ELSE 'constant' END AS fate
FROM treatment_records raw JOIN filled USING (row_id)
UNION ALL SELECT unnest(['train', 'test']), '{c}', NULL"""
IMPUTATION_AUDIT_SQL = f"""
WITH sided AS {RECORDS_WITH_SPLITS_SQL}, filled AS ({mode_cascade_sql("sided")})
SELECT side, column_name, count(fate) AS n_missing, count(*) FILTER (fate = 'patient') AS from_patient,
    count(*) FILTER (fate = 'mode') AS from_mode, count(*) FILTER (fate = 'dropped') AS dropped,
    count(*) FILTER (fate = 'constant') AS from_constant
FROM (
    {union_per_column_sql(_FATES % ("count(raw.{c}) OVER (PARTITION BY raw.patient_id) > 0", "patient"), PERSONAL_COLUMNS)}
    UNION ALL {union_per_column_sql(_FATES % ("filled.{c} IS NOT NULL", "mode"), ("department", "diagnoses", "sites"))}
) GROUP BY ALL"""


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mode imputation accuracy on known test values with a most-frequent-value baseline."""
    return review.evaluate_mode_imputation(read_records_with_splits(spark, data_dir))


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's cleaning outcome, representative row and, for test rows, any duplicate in train."""
    return review.trace_record_lineage(read_records_with_splits(spark, data_dir))
