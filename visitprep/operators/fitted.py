"""Spark ML stages that persist their fitted state as queryable tables.

A saved model is a directory with one Parquet table per part and a JSON file, ``metadata``, holding its
parameters. The metadata is written last, so its absence indicates an incomplete save. The stages also
work inside ``pyspark.ml.Pipeline`` and are saved and loaded with it.
"""

from abc import abstractmethod
from dataclasses import dataclass, field
from functools import partial
from pkgutil import resolve_name
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitprep.runtime import files
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import Measured

_DATA_FILES = "*.parquet"


class StateError(RuntimeError):
    """Raised when saved state is missing, incomplete or of an unexpected type."""


@dataclass
class Parts:
    """Serializable model state: JSON parameters, tables and nested models. ``Measured`` tables keep their size stats."""

    parameters: dict = field(default_factory=dict)
    tables: dict[str, DataFrame | Measured] = field(default_factory=dict)
    models: dict[str, "Fitted"] = field(default_factory=dict)

    @property
    def measured(self) -> dict[str, Measured]:
        return {
            name: table
            for name, table in self.tables.items()
            if isinstance(table, Measured)
        }

    @property
    def frames(self) -> dict[str, DataFrame]:
        return self.tables | {
            name: table.frame for name, table in self.measured.items()
        }


class Learner(Estimator):
    """Base class for estimators defined as dataclasses."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Fitted(Model, MLReadable, MLWritable):
    """Base class for models defined as dataclasses and saved as :class:`Parts`."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    @abstractmethod
    def to_parts(self, spark: SparkSession) -> Parts:
        """Return all state needed to apply the model without its training data."""

    @classmethod
    @abstractmethod
    def from_parts(cls, parts: Parts) -> "Fitted":
        """Rebuild the model from the output of :meth:`to_parts`."""

    def save_with(self, spark: SparkSession, path: str) -> None:
        """Like ``save``, but use the given session instead of the active one."""
        self.write().session(spark).save(path)

    @classmethod
    def load_with(cls, spark: SparkSession, path: str) -> Self:
        """Like ``load``, but use the given session instead of the active one."""
        return cls.read().session(spark).load(path)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: Fitted):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        model_class = type(self.model)
        parts = self.model.to_parts(spark)
        writes = [
            partial(df.write.parquet, f"{path}/{name}")
            for name, df in parts.frames.items()
        ]
        writes += [
            partial(model.save_with, spark, f"{path}/{name}")
            for name, model in parts.models.items()
        ]
        run_concurrently(spark, *writes)
        metadata = {
            "class": f"{model_class.__module__}.{model_class.__name__}",
            "parameters": parts.parameters,
            "tables": {
                name: df.schema.jsonValue() for name, df in parts.frames.items()
            },
            "sizes": {
                name: [table.n_rows, table.n_bytes]
                for name, table in parts.measured.items()
            },
            "files": {
                name: files.count_children(spark, f"{path}/{name}", _DATA_FILES)
                for name in parts.frames
            },
            "models": list(parts.models),
        }
        files.write_json(spark, f"{path}/metadata", metadata)


class _ModelReader(MLReader):
    def __init__(self, expected_class: type[Fitted]):
        super().__init__()
        self.expected = expected_class

    def load(self, path: str) -> Fitted:
        spark = self.sparkSession
        if not files.exists(spark, f"{path}/metadata"):
            raise StateError(
                f"saved state is missing or incomplete: {path} has no metadata"
            )
        metadata = files.read_json(spark, f"{path}/metadata")
        model_class = resolve_name(metadata["class"])
        if not issubclass(model_class, self.expected):
            raise StateError(
                f"{path} holds a {model_class.__name__}, not a {self.expected.__name__}"
            )
        tables = {}
        for name, schema in metadata["tables"].items():
            if (
                files.count_children(spark, f"{path}/{name}", _DATA_FILES)
                != metadata["files"][name]
            ):
                raise StateError(
                    f"saved state is missing or incomplete: {path}/{name} lacks files"
                )
            df = spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{name}"
            )
            tables[name] = (
                Measured(df, *metadata["sizes"][name])
                if name in metadata["sizes"]
                else df
            )
        models = run_concurrently(
            spark,
            *(
                partial(Fitted.load_with, spark, f"{path}/{name}")
                for name in metadata["models"]
            ),
        )
        return model_class.from_parts(
            Parts(metadata["parameters"], tables, dict(zip(metadata["models"], models)))
        )
