"""Materialization of intermediate results that are read more than once.

Results are stored in the shared directory set by ``spark.checkpoint.dir``, so they survive executor loss.
"""

import posixpath
import tempfile
import threading
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from visitprep.functions.sql import quote_identifier
from visitprep.runtime import files
from visitprep.runtime.limits import (
    BROADCAST_BYTES,
    SINGLE_TASK_BYTES,
    SINGLE_TASK_ROWS,
)
from visitprep.runtime.session import is_local

_CELL_BYTES = 12
_ROW_BYTES = 16
_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and posixpath.normpath(urlsplit(configured_dir).path) not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitprep-"))
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later reads benefit from column pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A DataFrame with guaranteed upper bounds on its row count and uncompressed size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def can_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        spark = self.frame.sparkSession
        return self.n_rows <= SINGLE_TASK_ROWS.of(
            spark
        ) and self.n_bytes <= SINGLE_TASK_BYTES.of(spark)

    def viewed_as(self, projected_df: DataFrame) -> "Measured":
        """Reuse these bounds for a selection or renaming of this DataFrame."""
        return Measured(projected_df, self.n_rows, self.n_bytes)

    def reduced_to(
        self, aggregated_df: DataFrame, rows_per_group: int = 1
    ) -> "Measured":
        """Return bounds for an aggregate of this DataFrame that adds only numeric columns.

        Bounds derived from the current ones are used if they are small enough to broadcast, which saves a Spark job.
        """
        n_bytes = self.n_bytes + self.n_rows * _CELL_BYTES * len(aggregated_df.columns)
        estimate = Measured(
            aggregated_df, self.n_rows * rows_per_group, n_bytes * rows_per_group
        )
        return estimate if estimate.can_broadcast else measure(aggregated_df)


def measure(rows: DataFrame) -> Measured:
    """Checkpoint a DataFrame and collect its row count and size in the same pass."""
    size_exprs = [
        _size(quote_identifier(field.name), field.dataType) for field in rows.schema
    ]
    observation = Observation()
    observed_df = rows.observe(
        observation,
        expr("count(*) AS n_rows"),
        expr(f"coalesce(sum({_ROW_BYTES}L + {' + '.join(size_exprs)}), 0) AS n_bytes"),
    )
    return Measured(checkpoint(observed_df), **observation.get)


def _size(column: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of a column value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_CELL_BYTES} + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"{_CELL_BYTES} + 8 * coalesce(array_size({column}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                str(_ROW_BYTES),
                *(
                    _size(f"{column}.{quote_identifier(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"{_CELL_BYTES} + 4 * coalesce(octet_length(to_json({column})), 0)"
    return str(_CELL_BYTES)
