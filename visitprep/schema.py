"""Schemas for the treatment records and related tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

TableSchema = Mapping[str, str]

# For each column, its header name in a source file, or a tuple of accepted aliases.
Headers = Sequence[str | tuple[str, ...]]

ROW_ID = "row_id"
PATIENT_ID = "patient_id"

# One row per treatment application, as exported by the clinics.
SHEET_SCHEMA: TableSchema = {
    "patient_id": "bigint",
    "age": "bigint",
    "sex": "string",
    "blood_type": "string",
    "nationality": "string",
    "conditions": "string",
    "department": "string",
    "allergies": "string",
    "diagnoses": "string",
    "treatment": "string",
    "sessions": "string",
    "sites": "string",
    "duration": "string",
}
ANONYMOUS_COLUMNS = tuple(name for name in SHEET_SCHEMA if name != PATIENT_ID)

# Accepted header names in source files, in SHEET_SCHEMA column order.
HEADERS = {
    "english": tuple(SHEET_SCHEMA),
    "turkish": (
        "HastaNo",
        "Yas",
        "Cinsiyet",
        "KanGrubu",
        "Uyruk",
        "KronikHastalik",
        "Bolum",
        "Alerji",
        "Tanilar",
        "TedaviAdi",
        "TedaviSuresi",
        "UygulamaYerleri",
        "UygulamaSuresi",
    ),
}
HEADERS["either"] = tuple(zip(*HEADERS.values()))

# row_id is unique and defines the record order; physical row order is irrelevant.
RECORDS_SCHEMA: TableSchema = {"row_id": "bigint", **SHEET_SCHEMA}

# Messages that upsert a full record. Rows with the same message_id are duplicates.
FEED_SCHEMA: TableSchema = {
    "message_id": "bigint",
    "row_id": "bigint",
    "edited_at": "timestamp",
    "received_at": "timestamp",
    **SHEET_SCHEMA,
}

# Source files, one per row.
WORKBOOK_FILES_SCHEMA: TableSchema = {
    "file_id": "bigint",
    "file_name": "string",
    "file_body": "binary",
}
CSV_FILES_SCHEMA: TableSchema = {
    "file_id": "bigint",
    "file_name": "string",
    "file_body": "string",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's columns, or raise :class:`SchemaError` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {data_type}"
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*schema)
