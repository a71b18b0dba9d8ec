"""Incremental Parquet tables whose append and upsert cost scales with the new rows, not the table size.

Each write is published as a version that contains one part and lists the earlier parts still in use. Parts are
compacted periodically, so that a row is rewritten only a logarithmic number of times.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType

from visitprep.functions.sql import quote_identifiers
from visitprep.runtime import files
from visitprep.sources.versions import (
    Version,
    get_current_version,
    find_current_version,
    publish,
)

MAX_PARTS = 8


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. An interrupted write leaves it unchanged."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return find_current_version(self.spark, self.folder) is not None

    def read(self) -> DataFrame:
        version = get_current_version(self.spark, self.folder)
        return self._read(version, list(version.notes["uses"]))

    def add(
        self, df: DataFrame, batch_id: int | None = None, is_reduced: bool = False
    ) -> None:
        """Add rows atomically.

        :param batch_id: micro-batch ID. If it matches the last committed batch, the write is a replay and is skipped.
        :param is_reduced: for a keyed table, the caller's guarantee that keys are unique, which avoids a shuffle.
        """
        previous_version = find_current_version(self.spark, self.folder)
        if (
            previous_version
            and batch_id is not None
            and previous_version.notes["batch_id"] == batch_id
        ):
            return
        sizes = dict(previous_version.notes["uses"]) if previous_version else {}
        if parts_to_compact := _select_parts_to_compact(sizes):
            df = df.unionByName(self._parts(previous_version, parts_to_compact))
        with publish(self.spark, self.folder, batch_id=batch_id) as version:
            part_df = df if is_reduced and not parts_to_compact else self._reduce(df)
            part_df.write.parquet(version / "rows")
            retained_sizes = {
                name: size
                for name, size in sizes.items()
                if name not in parts_to_compact
            }
            version.notes["uses"] = retained_sizes | {
                version.name: files.size_in_bytes(self.spark, version.path)
            }
            version.notes["schema"] = part_df.schema.jsonValue()

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _read(self, version: Version, names: Sequence[str]) -> DataFrame:
        return self._parts(version, names)

    def _parts(self, version: Version, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.notes["schema"]))
        return reader.parquet(*(f"{self.folder}/{name}/rows" for name in names))


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A table with one row per key, where :meth:`add` performs an upsert. Null keys compare equal.

    :param merge: a SQL aggregate for each non-key column. Like ``min`` or ``max_by``, each must be commutative,
        associative and idempotent, so that replays and late-arriving rows are safe.
    """

    keys: Sequence[str]
    merge: dict[str, str]

    def _reduce(self, df: DataFrame) -> DataFrame:
        aggregates = [
            expr(aggregate).alias(name) for name, aggregate in self.merge.items()
        ]
        return df.groupBy(*quote_identifiers(self.keys)).agg(*aggregates)

    def _read(self, version: Version, names: Sequence[str]) -> DataFrame:
        base_df = self._parts(version, names[:1])
        if len(names) == 1:
            return base_df
        # The oldest part is by far the largest, so re-aggregate only its rows whose keys have updates.
        updates_df = self._parts(version, names[1:])
        key_hash = xxhash64(*quote_identifiers(self.keys))
        updated_hashes_df = updates_df.select(key_hash.alias("_changed"))
        matched_df = base_df.join(
            updated_hashes_df, key_hash == col("_changed"), "left_semi"
        )
        unmatched_df = base_df.join(
            updated_hashes_df, key_hash == col("_changed"), "left_anti"
        )
        return unmatched_df.unionByName(
            self._reduce(matched_df.unionByName(updates_df))
        )


def _select_parts_to_compact(sizes: dict[str, int]) -> list[str]:
    """Once ``MAX_PARTS`` is reached, select the newest parts, stopping at one over twice their combined size."""
    if len(sizes) < MAX_PARTS:
        return []
    selected_parts, total_bytes = [], 0
    for name in reversed(sizes):
        if len(selected_parts) >= 2 and sizes[name] > 2 * total_bytes:
            break
        selected_parts.append(name)
        total_bytes += sizes[name]
    return selected_parts
