"""Size thresholds at which operators switch strategy. They affect speed and memory use, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer limit that can be overridden in the Spark session configuration."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast table, in measured uncompressed bytes.
BROADCAST_BYTES = Limit("spark.visitprep.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows and bytes of a pre-aggregated table to sort or cluster in a single task.
SINGLE_TASK_ROWS = Limit("spark.visitprep.singleTaskRows", 250_000)
SINGLE_TASK_BYTES = Limit("spark.visitprep.singleTaskBytes", 64 * 1024 * 1024)

# Target rows per task when grouping or joining a large table. The task count scales with the row count.
ROWS_PER_TASK = Limit("spark.visitprep.rowsPerTask", 500_000)

# Maximum bucket size, averaged over texts, before spelling variants are clustered in multiple passes.
HOT_BUCKET_THRESHOLD = Limit("spark.visitprep.crowdedBucket", 200)

# Maximum number of indicator values to inline as literals in a query plan. Above this, a lookup join is used.
MAX_COLUMNS = Limit("spark.visitprep.maxColumns", 10_000)

# Maximum size of a wide table, in estimated bytes of text, to write as uncompressed CSV.
PLAIN_CSV_BYTES = Limit("spark.visitprep.plainCsvBytes", 64 * 1024 * 1024)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
