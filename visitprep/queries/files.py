"""Queries for loading, validating, merging and exporting records."""

from pyspark.sql import DataFrame, SparkSession

from visitprep.jobs import loading
from visitprep.operators.validation import PROBLEMS
from visitprep.plans.conventions import SESSION_LEVELS
from visitprep.queries.shared import (
    MINUTES_SQL,
    SHEET_COLUMNS_SQL,
    union_per_column_sql,
)
from visitprep.runtime.scratch import create_scratch_dir
from visitprep.schema import PATIENT_ID, ROW_ID, SHEET_SCHEMA
from visitprep.sources.csv_files import infer_types
from visitprep.sources.deliveries import MISSING_MARKERS
from visitprep.sources.tables import read_table, table_path
from visitprep.sources.workbooks import audit_workbooks


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all input workbooks into one typed table, with each record's source file and sheet row."""
    source_path = table_path(data_dir, "workbook_files")
    return loading.load_workbooks(
        spark, source_path, create_scratch_dir(spark, "workbooks")
    ).records


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input workbook is readable, has a complete header, and duplicates an earlier one."""
    audit = audit_workbooks(
        read_table(spark, data_dir, "workbook_files"), SHEET_SCHEMA, PATIENT_ID
    )
    return audit.drop("file_name").withColumnRenamed(
        "n_without_key", "n_without_patient"
    )


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all input CSV files into one typed table, with each record's source file and record number."""
    return loading.load_csv_exports(
        spark, table_path(data_dir, "csv_files"), create_scratch_dir(spark, "exports")
    ).records


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each input CSV file to reveal schema mismatches between files."""
    return infer_types(read_table(spark, data_dir, "csv_files"))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the records through CSV. The only change is that missing-value markers become null."""
    output_dir = create_scratch_dir(spark, "export")
    loading.export_csv(spark, table_path(data_dir, "treatment_records"), output_dir)
    return loading.read_export(spark, output_dir)


WRITE_CSV_SQL = f"""
SELECT row_id, patient_id, age,
    {", ".join(f"if({c} IN {MISSING_MARKERS}, NULL, {c}) AS {c}" for c, dtype in SHEET_SCHEMA.items() if dtype == "string")}
FROM treatment_records"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that would fail feature preparation or leave a record without a target."""
    source_path = table_path(data_dir, "treatment_records")
    invalid_records = loading.validate_records(
        spark, source_path, create_scratch_dir(spark, "validation")
    )
    return invalid_records.selectExpr(ROW_ID, f"inline({PROBLEMS})")


_NEVER_FILLED = union_per_column_sql(
    "SELECT row_id, '{c}', 'missing', NULL FROM treatment_records WHERE {c} IS NULL",
    ("age", "nationality", "treatment", "sessions", "duration"),
)
VALIDATE_RECORDS_SQL = f"""
SELECT row_id, 'duration' AS column_name, 'not_integer' AS problem, duration AS cell
FROM treatment_records WHERE duration IS NOT NULL AND {MINUTES_SQL} IS NULL
UNION ALL SELECT row_id, 'sessions', 'unmapped', sessions FROM treatment_records WHERE sessions NOT IN {SESSION_LEVELS}
UNION ALL {_NEVER_FILLED}"""


def merge_record_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the records and return the latest version of each record with its origin."""
    merged_dir = create_scratch_dir(spark, "merged")
    loading.merge_feed(
        spark,
        table_path(data_dir, "treatment_records"),
        table_path(data_dir, "record_feed"),
        merged_dir,
    )
    return loading.read_merged(spark, merged_dir)


MERGE_RECORD_FEED_SQL = f"""
SELECT row_id, {SHEET_COLUMNS_SQL}, message_id,
    if(row_id IN (SELECT row_id FROM treatment_records), 'updated', 'inserted') AS origin
FROM record_feed QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY edited_at DESC, message_id DESC) = 1
UNION ALL
SELECT row_id, {SHEET_COLUMNS_SQL}, NULL, 'kept' FROM treatment_records ANTI JOIN record_feed USING (row_id)"""
