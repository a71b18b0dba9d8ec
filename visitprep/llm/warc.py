"""The ``warc`` data source: web archives as a table with one row per record.

The reader assigns whole files to partitions. Predicates on ``HEADER_COLUMNS`` and ``content_length`` are pushed down:
headers are parsed first, and the block of a non-matching record is skipped without being decoded.

Each write task creates its own files, with one gzip member per record. Files stay hidden until the job commits, so
output from failed or duplicate task attempts is never read. Paths may be local or on any file system PyArrow supports.
"""

import io
import operator
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from visitprep.llm.warc_records import (
    RECORD_END,
    CorruptArchiveError,
    RecordStream,
    format_fields,
    gzip_member,
    parse_http,
)

# Maps each column name to its WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": _HEADER_MAP_TYPE,
        "http_status": pa.int32(),
        "http_headers": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
        "file": pa.string(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_FILTER_OPERATORS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = 16 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Keys in ``headers`` and ``http_headers`` are lowercase. ``payload`` is the body for HTTP messages and the whole
    block otherwise. Missing headers are null. The DataFrame is empty if there are no records.

    :param where: filter condition. Predicates on header columns are applied before any payload is decoded.
    :param payloads: if false, skip every block and leave ``payload`` and the HTTP columns null.
    :param partition_bytes: small files are combined into partitions of up to this size.
    :param strict: fail on a corrupt file. If false, return the records before the corruption, then a row with ``error``.
    """
    register(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads, partition_bytes=partition_bytes, strict=strict
    )
    # Spark 4.1 reuses one reader per loaded table, so filters pushed down for one query would leak into the others.
    # The non-deterministic filter blocks pushdown of later filters, so every query pushes down only `where`.
    return (
        reader.option("pushdown", True)
        .load(path)
        .where(where)
        .where("spark_partition_id() >= 0")
    )


def write_warc(records: DataFrame, path: str, file_bytes: int = 128 << 20) -> None:
    """Append records to a directory as ``.warc.gz`` files of about ``file_bytes`` each.

    ``records`` must have a binary ``block`` column (null is written as empty), and may have any of ``HEADER_COLUMNS``
    and a ``headers`` map of extra headers. Null headers are omitted and other columns are ignored.
    """
    register(records.sparkSession)
    records.write.format("warc").option("file_bytes", file_bytes).mode("append").save(
        path
    )


class WarcSource(source.DataSource):
    """WARC data source. Accepts the ``read_warc`` and ``write_warc`` options, plus ``pushdown`` for single-use tables."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


class WarcReader(source.DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._strict = options.get("strict", "true").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._pushdown = options.get("pushdown", "false").lower() == "true"
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [
            predicate
            for predicate in filters
            if self._pushdown and _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._filters]

    def partitions(self) -> list[source.InputPartition]:
        fs, root = _resolve_filesystem(self._path)
        files = [fs.get_file_info(root)]
        if not files[0].is_file:
            entries = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        file_groups, remaining_bytes = [], -1
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [source.InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._read_file, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def _read_file(self, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), 1 << 20
        ) as file:
            try:
                for row in self._records(RecordStream(file)):
                    yield {**row, "file": path}
            except CorruptArchiveError as error:
                if self._strict:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                row = {"file": path, "error": str(error)}
                if self._wants(row):
                    yield row

    def _records(self, stream: RecordStream) -> Iterator[dict]:
        while (headers := stream.next_headers()) is not None:
            row = {
                column: headers.get(header.lower())
                for column, header in HEADER_COLUMNS.items()
            }
            row |= {
                "content_length": int(headers["content-length"]),
                "headers": headers,
            }
            matches_filters = self._wants(row)
            if not (matches_filters and self._payloads):
                stream.skip(row["content_length"])
            elif (row["content_type"] or "").lower().startswith("application/http"):
                row["http_status"], row["http_headers"], row["payload"] = parse_http(
                    stream.read(row["content_length"])
                )
            else:
                row["payload"] = stream.read(row["content_length"])
            if matches_filters:
                yield row

    def _wants(self, row: dict) -> bool:
        return all(_evaluate_filter(predicate, row) for predicate in self._filters)


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 128 << 20))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        fs, output_dir = _resolve_filesystem(self._path)
        fs.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (
            gzip_member(_serialize_record(row))
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        names = []
        for member in members:
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with fs.open_output_stream(
                _temp_file_path(output_dir, names[-1]),
                compression=None,
                buffer_size=1 << 20,
            ) as file:
                bytes_written = file.write(member)
                while bytes_written < self._file_bytes and (
                    next_member := next(members, None)
                ):
                    bytes_written += file.write(next_member)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        fs, output_dir = _resolve_filesystem(self._path)
        fs.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            fs.move(_temp_file_path(output_dir, name), posixpath.join(output_dir, name))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete the temporary files reported by this job's tasks."""
        fs, output_dir = _resolve_filesystem(self._path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            if fs.get_file_info(_temp_file_path(output_dir, name)).is_file:
                fs.delete_file(_temp_file_path(output_dir, name))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return pyarrow.fs.FileSystem.from_uri(quote(path, safe="/:@?=&"))
    return pyarrow.fs.LocalFileSystem(), os.path.abspath(path)


def _temp_file_path(output_dir: str, name: str) -> str:
    return posixpath.join(output_dir, f".{name}.open")


def _serialize_record(row: dict) -> bytes:
    block = row["block"] or b""
    fields = {header: row.get(column) for column, header in HEADER_COLUMNS.items()} | {
        "Content-Length": len(block)
    }
    reserved_names = {name.lower() for name in fields}
    extra_fields = {
        name: value
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    }
    return format_fields("WARC/1.1", fields | extra_fields) + block + RECORD_END


def _is_header_filter(predicate: source.Filter) -> bool:
    if isinstance(predicate, source.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (
        *_FILTER_OPERATORS,
        source.IsNull,
        source.IsNotNull,
        source.EqualNullSafe,
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in (*HEADER_COLUMNS, "content_length")
    )


def _evaluate_filter(predicate: source.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down predicate with SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row.get(predicate.attribute[0])
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )
