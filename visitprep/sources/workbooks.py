"""Reader for .xlsx workbooks. Reads the stored cell values of the first sheet, with row 1 as the header."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, nullif, sha2, unhex

from visitprep.functions.numbers import parse_whole_number
from visitprep.functions.sql import quote_identifiers
from visitprep.operators.joins import lookup_join
from visitprep.runtime.scratch import measure
from visitprep.schema import Headers, TableSchema
from visitprep.sources.deliveries import (
    BAD_HEADER,
    HEADER_LINE,
    IS_HEADER_COMPLETE,
    UNREADABLE,
    Delivery,
    Sheet,
    UnreadableFileError,
    extract_columns,
    scan_lines,
)

SUFFIX = ".xlsx"
SHEET_ROW = "sheet_row"

_STREAM_FROM_BYTES = 4 * 1024 * 1024
_MAX_COLUMNS = 16_384
_MAX_ROW_NUMBER = 2**31 - 1

# Exceptions that reading a corrupt archive or sheet can raise. Malformed XML raises a SyntaxError.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)


def read_workbooks(
    files_df: DataFrame, schema: TableSchema, headers: Headers | None = None
) -> Delivery:
    """Read a table or stream of workbooks, matching columns by name and skipping empty rows.

    :param headers: header names used in the sheets, if they differ from the schema's column names.
    """
    return Delivery.from_cells(
        _non_empty_lines(files_df, schema, headers), SHEET_ROW, schema
    )


def audit_workbooks(
    files_df: DataFrame, schema: TableSchema, key: str, headers: Headers | None = None
) -> DataFrame:
    """Report each file's load status, row count, count of rows without a valid ``key``, and the file it duplicates."""
    return mark_duplicate_files(
        describe_files(parse_lines_with_digest(files_df, schema, headers), key)
    )


def parse_lines_with_digest(
    files_df: DataFrame, schema: TableSchema, headers: Headers | None = None
) -> DataFrame:
    """Parse files into lines tagged with their file's SHA-256 ``digest``. Used for both loading and auditing."""
    return _non_empty_lines(
        files_df.withColumn("digest", unhex(sha2("file_body", 256))), schema, headers
    )


def describe_files(lines_df: DataFrame, key: str) -> DataFrame:
    """Compute the per-file audit status and row counts from the output of :func:`parse_lines_with_digest`."""
    is_record = expr(f"line <> {HEADER_LINE} AND {IS_HEADER_COMPLETE}")
    counts_df = lines_df.groupBy(
        "file_id", "file_name", "digest", "error", "missing_columns"
    ).agg(
        count_if(is_record).alias("n_rows"),
        count_if(is_record & parse_whole_number(key).isNull()).alias("n_without_key"),
    )
    return counts_df.selectExpr(
        *("file_id", "file_name", "digest"),
        f"CASE WHEN error IS NOT NULL THEN '{UNREADABLE}' WHEN size(missing_columns) > 0 THEN '{BAD_HEADER}' "
        "WHEN n_rows = 0 THEN 'no_rows' ELSE 'ok' END AS status",
        "if(error IS NULL, missing_columns, array()) AS missing_columns",
        *("n_rows", "n_without_key"),
    )


def mark_duplicate_files(file_stats_df: DataFrame) -> DataFrame:
    """Replace ``digest`` in the output of :func:`describe_files` with ``copy_of``, the first identical file's ID."""
    measured_stats = measure(file_stats_df)
    originals_df = measured_stats.frame.groupBy("digest").agg(
        F.min("file_id").alias("copy_of")
    )
    joined_df = lookup_join(
        measured_stats.frame,
        measured_stats.reduced_to(originals_df),
        ["digest"],
        "file_id",
    )
    return joined_df.withColumn("copy_of", nullif("copy_of", "file_id")).drop("digest")


def _non_empty_lines(
    files_df: DataFrame, schema: TableSchema, headers: Headers | None = None
) -> DataFrame:
    lines_df = extract_columns(
        scan_lines(files_df, parse_workbook, list(headers or schema)), schema
    )
    return lines_df.filter(
        f"line = {HEADER_LINE} OR coalesce({', '.join(quote_identifiers(schema))}) IS NOT NULL"
    )


def parse_workbook(body: bytes) -> Sheet:
    """Parse the first sheet in workbook order into raw string values. Missing and error cells are ``None``."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            workbook_path = [
                part
                for rel_type, part in _links(archive, "").values()
                if rel_type == "officeDocument"
            ][0]
            relationships = _links(archive, workbook_path)
            sheet_attrs = [
                dict(sheet.attrib)
                for sheet, _ in _iter_elements(archive, workbook_path, "sheet")
            ][0]
            _, sheet_path = relationships[
                [value for name, value in sheet_attrs.items() if name.endswith("}id")][
                    0
                ]
            ]
            shared_strings = [
                _rich_text(item, namespace)
                for rel_type, part in relationships.values()
                if rel_type == "sharedStrings"
                for item, namespace in _iter_elements(archive, part, "si")
            ]
            rows = dict(_iter_rows(archive, sheet_path, shared_strings))
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"{type(error).__name__}: {error}") from error
    return Sheet(rows.pop(1, []), list(rows.items()))


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[tuple[Element, str]]:
    """Yield each matching element in an XML part with its namespace. Large parts are streamed, which is slower."""
    with archive.open(part) as content:
        if archive.getinfo(part).file_size <= _STREAM_FROM_BYTES:
            root = ElementTree.parse(content).getroot()
            elements = list(root.iter(root.tag.partition("}")[0] + "}" + tag_name))
        else:
            elements = (
                element
                for _, element in ElementTree.iterparse(content)
                if element.tag.endswith("}" + tag_name)
            )
        for element in elements:
            yield element, element.tag.removesuffix(tag_name)
            element.clear()


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel, _ in _iter_elements(
            archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
        )
    }


def _rich_text(item: Element, namespace: str) -> str:
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return text


def _iter_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    row_number = 0
    for row, namespace in _iter_elements(archive, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row.iter(f"{namespace}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            cells[column] = _cell_text(cell, namespace, shared_strings)
        width = max(cells, default=0)
        if width > _MAX_COLUMNS or not 1 <= row_number <= _MAX_ROW_NUMBER:
            raise ValueError(f"row {row_number} lies outside the sheet")
        yield row_number, list(map(cells.get, range(1, width + 1)))


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        item = cell.find(f"{namespace}is")
        return None if item is None else _rich_text(item, namespace)
    raw_value = None if cell_type == "e" else cell.findtext(f"{namespace}v")
    return (
        shared_strings[int(raw_value)] if raw_value and cell_type == "s" else raw_value
    )
