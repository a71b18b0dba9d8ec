"""Per-batch operations and conversion helpers for Arrow UDFs."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def map_distinct_texts(texts: Column, func: Callable[[str], str]) -> Column:
    """Apply a Python function once per distinct string in each Arrow batch. Nulls are preserved.

    Manually entered values repeat heavily, so this does a fraction of the work of a per-row call and
    avoids the two shuffles of a global distinct and join.
    """

    def rewrite_texts(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        rewritten = [func(text) for text in encoded.dictionary.to_pylist()]
        return pa.array(rewritten, batch.type).take(encoded.indices)

    return arrow_udf(rewrite_texts, "string")(texts)


def is_first_in_batch(keys: Sequence[Column | str], order_by: Column | str) -> Column:
    """Flag the row with the lowest ``order_by`` value per key within each Arrow batch.

    The globally first row per key is always flagged, so this can pre-filter rows before an exact aggregation.
    It holds only one batch in memory and needs no shuffle.
    """

    def flag_first_rows(order_values: pa.Array, *key_arrays: pa.Array) -> pa.Array:
        sorted_indices = pc.sort_indices(
            pa.table({"order": order_values}), [("order", "ascending")]
        )
        key_names = [f"key_{index}" for index in range(len(key_arrays))]
        table = (
            pa.table(list(key_arrays), key_names)
            .take(sorted_indices)
            .append_column("rank", pa.array(np.arange(len(sorted_indices))))
        )
        min_ranks = table.group_by(key_names, use_threads=False).aggregate(
            [("rank", "min")]
        )["rank_min"]
        mask = np.zeros(len(sorted_indices), bool)
        mask[sorted_indices.to_numpy()[min_ranks.to_numpy()]] = True
        return pa.array(mask)

    # Marked nondeterministic because it depends on the batch: Spark must not re-evaluate it or push filters past it.
    return arrow_udf(flag_first_rows, "boolean").asNondeterministic()(order_by, *keys)


def deduplicate_within_batch(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. Use before an exact aggregation that duplicates do not affect."""

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow array of non-null, equal-length lists to a matrix of doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dimensions)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.asarray(matrix, np.float64).ravel())
