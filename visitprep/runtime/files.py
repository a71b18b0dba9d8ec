"""File utilities for any filesystem accessible to the Spark session. None of them delete data."""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it does not depend on the working directory."""
    fs, hadoop_path = resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Lazily yield the names of the direct children of ``folder`` that match a glob, in descending order."""
    return (
        status.getPath().getName()
        for status in reversed(_glob_children(spark, folder, pattern))
    )


def count_children(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_glob_children(spark, folder, pattern))


def _glob_children(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = resolve_filesystem(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def rename_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Replace the suffix ``old`` with ``new`` on the files that a job has just written to ``folder``."""
    fs, _ = resolve_filesystem(spark, folder)
    for status in _glob_children(spark, folder, f"*{old}"):
        _, target = resolve_filesystem(
            spark, f"{folder}/{status.getPath().getName().removesuffix(old)}{new}"
        )
        if not fs.rename(status.getPath(), target):
            raise OSError(f"could not create {target}")


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_filesystem(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a single-line JSON file."""
    fs, target = resolve_filesystem(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    temp_path = target.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, ensure_ascii=False).encode() + b"\n")
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files under ``path`` without reading their contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_sql = "count(*) || '-' || hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return listing.selectExpr(digest_sql).first()[0]
