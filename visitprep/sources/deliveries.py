"""Ingestion of externally delivered files, which may have differing headers or be corrupt.

Files are parsed in parallel into lines of string cells. Type casting, missing-value handling and validation of
each file and line are then done with native column expressions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from visitprep.functions.numbers import parse_whole_number
from visitprep.functions.sql import quote_identifiers, literal, quote_identifier
from visitprep.operators.joins import lookup_join
from visitprep.operators.ranking import add_rank
from visitprep.runtime.files import exists
from visitprep.runtime.local import create_small_dataframe
from visitprep.runtime.parallel import ensure_min_partitions
from visitprep.runtime.scratch import measure, stage
from visitprep.schema import Headers, TableSchema, to_ddl

# Strings that spreadsheet and statistics tools write for a missing value. Matched exactly against the whole cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
HEADER_LINE = 0
OUTCOME = "outcome"
IS_HEADER_COMPLETE = "array_min(places) >= 0"

_FILE_KEY_COLUMNS = ["file_name", "size", "changed"]
_LINES_PER_BATCH = 10_000
_LINE_SCHEMA = (
    "line int, cells array<string>, width int, places array<int>, error string"
)
_LINE_TYPES = (
    pa.int32(),
    pa.list_(pa.string()),
    pa.int32(),
    pa.list_(pa.int32()),
    pa.string(),
)


class UnreadableFileError(ValueError):
    """Raised by a parser when a file is corrupt or in the wrong format."""


class Sheet(NamedTuple):
    """A parsed file: its header, plus the line number and cells of each record."""

    header: list[str | None]
    records: Iterable[tuple[int, list[str | None]]]


Parser = Callable[[bytes], Sheet]


def null_if_missing_marker(cell_expr: str) -> str:
    """Return a SQL expression that replaces missing-value markers with null."""
    return f"if({cell_expr} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {cell_expr})"


def is_table(path: str) -> bool:
    """Return whether the path is a Parquet table of files rather than a directory of raw files."""
    return str(path).rstrip("/").endswith(".parquet")


def open_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read ``file_id``, ``file_name`` and ``file_body`` from a Parquet table or a directory.

    A directory is read recursively, and its files, including empty ones, are assigned IDs in path order.
    """
    if is_table(path):
        return spark.read.parquet(path).select("file_id", "file_name", "file_body")
    return _assign_file_ids(_read_folder_files(spark, path, suffix)).select(
        "file_id", "file_name", "file_body"
    )


def append_new_files(
    spark: SparkSession, folder: str, suffix: str, table_path: str
) -> None:
    """Append the files in ``folder`` that are not yet in the table, continuing from its highest ``file_id``.

    Files are keyed by path, size and modification time, so a replaced file is ingested again. Producers should
    move completed files into the folder; a partially written file is recorded as unreadable and re-ingested later.
    """
    files_df = _read_folder_files(spark, folder, suffix)
    last_id = 0
    new_files = files_df.select(*_FILE_KEY_COLUMNS)
    if table_exists := exists(spark, table_path):
        existing_df = spark.read.schema(
            StructType([*files_df.schema]).add("file_id", "long")
        ).parquet(table_path)
        new_files = new_files.join(existing_df, _FILE_KEY_COLUMNS, "left_anti")
        last_id = existing_df.agg(F.max("file_id")).first()[0] or 0
    new_files = measure(new_files)
    if new_files.n_rows or not table_exists:
        # Avoid opening files that were modified before the oldest new file.
        min_mtime = (
            new_files.frame.filter("size > 0")
            .agg(unix_micros(F.min("changed")))
            .first()[0]
        )
        recent_df = files_df.filter(
            (col("changed") >= timestamp_micros(lit(min_mtime))) | (col("size") == 0)
        )
        _assign_file_ids(recent_df, new_files.frame, last_id).write.mode(
            "append"
        ).parquet(table_path)


def _read_folder_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read ``file_name``, ``size``, ``changed`` and ``file_body``, adding the empty files Spark lists but skips."""
    raw_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)
        .load(folder)
    )
    non_empty_df = raw_df.toDF("file_name", "changed", "size", "file_body")
    paths = (unquote(uri).replace(":///", ":/", 1) for uri in raw_df.inputFiles())
    empty_files_df = create_small_dataframe(spark, zip(paths), "file_name string").join(
        non_empty_df, "file_name", "left_anti"
    )
    return non_empty_df.union(
        empty_files_df.selectExpr(
            "file_name", "timestamp_micros(0)", "0L", "binary('')"
        )
    )


def _assign_file_ids(
    files_df: DataFrame, selected_df: DataFrame | None = None, last_id: int = 0
) -> DataFrame:
    """Return the selected files (all by default) with a ``file_id`` assigned in path order."""
    keys_df = (files_df if selected_df is None else selected_df).selectExpr(
        *_FILE_KEY_COLUMNS, "0 AS folder"
    )
    ids_df = add_rank(keys_df, ["folder"], ["file_name"]).selectExpr(
        *_FILE_KEY_COLUMNS, f"place + {last_id}L AS file_id"
    )
    return lookup_join(
        files_df, measure(ids_df), _FILE_KEY_COLUMNS, "file_name", "inner"
    )


def scan_lines(files_df: DataFrame, parser: Parser, columns: Headers = ()) -> DataFrame:
    """Parse files into one row per header and per record, keeping the file metadata columns.

    ``line`` is 0 for the header; an unreadable file yields only that row, with ``error`` set. ``width`` is the header
    length, and ``places`` holds the first header index of each of ``columns``, or -1 if it is missing.
    """
    column_aliases = [(name,) if isinstance(name, str) else name for name in columns]

    def parse_lines(body: bytes) -> Iterable[tuple]:
        try:
            header, records = parser(body)
        except UnreadableFileError as error:
            return [(HEADER_LINE, [], 0, [-1] * len(columns), str(error))]
        column_indices = [
            next((index for index, cell in enumerate(header) if cell in aliases), -1)
            for aliases in column_aliases
        ]
        return (
            (line, cells, len(header), column_indices, None)
            for line, cells in chain([(HEADER_LINE, header)], records)
        )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = enumerate(batch["file_body"])
            lines = (
                (file_index, *line)
                for file_index, body in bodies
                for line in parse_lines(body.as_py())
            )
            for chunk in batched(lines, _LINES_PER_BATCH):
                file_indices, *fields = zip(*chunk)
                metadata_columns = (
                    batch.drop_columns("file_body").take(list(file_indices)).columns
                )
                yield pa.record_batch(
                    [*metadata_columns, *map(pa.array, fields, _LINE_TYPES)],
                    names=output_names,
                )

    output_schema = StructType(
        [*files_df.drop("file_body").schema, *StructType.fromDDL(_LINE_SCHEMA)]
    )
    output_names = output_schema.names
    binary_df = files_df.withColumn("file_body", col("file_body").cast("binary"))
    return ensure_min_partitions(binary_df, "file_id").mapInArrow(
        parse_files, output_schema
    )


def extract_columns(lines_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Add the schema's columns as strings with missing-value markers nulled, plus a sorted ``missing_columns``."""
    missing_names_sql = ", ".join(
        f"if(places[{index}] < 0, {literal(name)}, NULL)"
        for index, name in enumerate(schema)
    )
    column_exprs = [
        f"{null_if_missing_marker(f'get(cells, places[{index}])')} AS {quote_identifier(name)}"
        for index, name in enumerate(schema)
    ]
    missing_columns_expr = f"if({IS_HEADER_COMPLETE}, array(), sort_array(array_compact(array({missing_names_sql}))))"
    return lines_df.selectExpr(
        "*", *column_exprs, f"{missing_columns_expr} AS missing_columns"
    )


@dataclass(frozen=True)
class Delivery:
    """Typed records together with rejected files and lines, in a single DataFrame.

    :param lines: contains ``file_id``, ``file_name``, the line number, the ``layout`` columns, and ``problem`` and
        ``detail``, which are null for valid records.
    """

    lines: DataFrame
    line_name: str
    layout: TableSchema

    @classmethod
    def from_cells(
        cls,
        extracted_df: DataFrame,
        line_name: str,
        schema: TableSchema,
        line_error_expr: str = "NULL",
    ) -> "Delivery":
        """Validate and cast the output of :func:`extract_columns`. An invalid file yields one reject and no records.

        :param line_error_expr: SQL expression for the validation error of a single line in a valid file.
        """
        file_error_expr = f"if(error IS NOT NULL, '{UNREADABLE}', if({IS_HEADER_COMPLETE}, NULL, '{BAD_HEADER}'))"
        # Keep the records of valid files and only the header line of invalid files.
        validated_df = extracted_df.filter(
            f"(line <> {HEADER_LINE}) = ({IS_HEADER_COMPLETE})"
        ).selectExpr(
            "file_id",
            "file_name",
            f"nullif(line, {HEADER_LINE}) AS {line_name}",
            *quote_identifiers(schema),
            f"coalesce({file_error_expr}, {line_error_expr}) AS problem",
            f"CASE WHEN line = {HEADER_LINE} THEN coalesce(error, 'lacks ' || array_join(missing_columns, ', ')) "
            f"WHEN {line_error_expr} IS NOT NULL THEN to_json(cells) END AS detail",
        )
        casts = {
            name: (
                parse_whole_number(name)
                if data_type == "bigint"
                else col(quote_identifier(name)).try_cast(data_type)
            )
            for name, data_type in schema.items()
            if data_type != "string"
        }
        return cls(validated_df.withColumns(casts), line_name, schema)

    @classmethod
    def stored(
        cls, spark: SparkSession, path: str, line_name: str, schema: TableSchema
    ) -> "Delivery":
        """Load a delivery previously written from :attr:`by_outcome`."""
        ddl = f"file_id bigint, file_name string, {line_name} int, {to_ddl(schema)}, problem string, detail string"
        return cls(
            spark.read.schema(ddl).parquet(path).drop(OUTCOME), line_name, schema
        )

    @property
    def records(self) -> DataFrame:
        return self.lines.filter("problem IS NULL").selectExpr(
            "file_id", self.line_name, *quote_identifiers(self.layout)
        )

    @property
    def rejects(self) -> DataFrame:
        return self.lines.filter("problem IS NOT NULL")

    @property
    def by_outcome(self) -> DataFrame:
        """All lines with an ``outcome`` column. Partition by it to store valid and quarantined rows in one write."""
        return self.lines.withColumn(
            OUTCOME, expr("if(problem IS NULL, 'loaded', 'quarantined')")
        )

    def keyed(self, key_column: str) -> DataFrame:
        """Return the records with a struct key of file ID and line number, which sorts in delivery order."""
        return self.records.selectExpr(
            f"struct(file_id, {self.line_name}) AS {quote_identifier(key_column)}",
            *quote_identifiers(self.layout),
        )

    def numbered(self, key_column: str) -> DataFrame:
        """Like :meth:`keyed`, but with a bigint surrogate key built from the file's rank and the line number."""
        ranked_files_df = add_rank(
            self.records.selectExpr("file_id", "0 AS everyone").distinct(),
            ["everyone"],
            ["file_id"],
        )
        file_ranks = measure(ranked_files_df.selectExpr("file_id", "place AS _rank"))
        joined_df = lookup_join(self.records, file_ranks, ["file_id"], self.line_name)
        return joined_df.selectExpr(
            f"_rank * {2**31} + {self.line_name} AS {quote_identifier(key_column)}",
            *quote_identifiers(self.layout),
        )

    def requiring(self, column: str) -> "Delivery":
        """Return a delivery that also rejects records where ``column`` is null."""
        error_expr = f"coalesce(problem, if({quote_identifier(column)} IS NULL, {literal(f'no_{column}')}, NULL))"
        return Delivery(
            self.lines.withColumn("problem", expr(error_expr)),
            self.line_name,
            self.layout,
        )

    def staged(self) -> "Delivery":
        """Materialize the lines so that records and rejects can both be read without parsing twice."""
        return Delivery(stage(self.lines), self.line_name, self.layout)
