"""Sources and sinks shared by the streaming jobs."""

import posixpath
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from visitprep.runtime.files import escape_glob
from visitprep.runtime.session import defaulting_to, is_local
from visitprep.schema import FEED_SCHEMA, TableSchema, to_ddl

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def stream_table(
    spark: SparkSession, path: str, schema: TableSchema, **options
) -> DataFrame:
    """Stream a Parquet file or landing directory. Options such as ``maxBytesPerTrigger`` are passed to the reader."""
    # Spark can stream a single file only if its path is a glob pattern.
    folder, name = posixpath.split(str(path).rstrip("/"))
    pattern = posixpath.join(escape_glob(folder), "{" + escape_glob(name) + "}")
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(**_with_default_options(options))
        .parquet(pattern)
    )


def stream_feed(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream feed messages."""
    return stream_table(spark, path, FEED_SCHEMA, **options)


def _with_default_options(options: dict) -> dict:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in options:
        # Split a large backlog into micro-batches so that a failure does not lose all progress.
        defaults["maxBytesPerTrigger"] = 16 * 1024**3
    return defaults | options


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key over the lifetime of the stream. Rows with the same key must be exact duplicates.

    Spark shuffles every duplicate to the task that holds its key's state, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``process_batch``.

    State grows with the data, so it is kept off-heap in RocksDB unless the session configures its own state store.
    """
    spark = stream_df.sparkSession
    settings = {
        STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
        _CHANGELOG_CHECKPOINTING_KEY: "true",
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with defaulting_to(spark, settings):
        return start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            folder,
            interval,
        )
