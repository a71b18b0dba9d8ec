"""Readers for a data directory of tables named ``<name>.parquet``, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession

from visitprep import schema

TABLE_SCHEMAS = {
    "treatment_records": schema.RECORDS_SCHEMA,
    "record_feed": schema.FEED_SCHEMA,
    "workbook_files": schema.WORKBOOK_FILES_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "diagnosis_terms": {"term_id": "bigint", "term": "string"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one to avoid a schema inference job."""
    reader = (
        spark.read.schema(schema.to_ddl(TABLE_SCHEMAS[name]))
        if name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "treatment_records")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_feed")
