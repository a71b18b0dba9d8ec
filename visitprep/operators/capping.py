"""Cap outliers at lower and upper fences fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnan, when

from visitprep.functions.sql import as_column
from visitprep.operators.distributions import Distribution
from visitprep.operators.fitted import Fitted, Learner, Parts
from visitprep.runtime.local import create_small_dataframe


@dataclass(eq=False)
class OutlierCapperModel(Fitted):
    """Add ``<column>_capped`` with values clipped to the fences. Nulls and columns without fences pass through."""

    columns: Sequence[str]
    fences: Mapping[str, tuple[float, float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{column}_capped": self._capped(column) for column in self.columns}
        )

    def _capped(self, column: str) -> Column:
        value = as_column(column).cast("double")
        if column not in self.fences:
            return value
        low, high = self.fences[column]
        return (
            when(value < low, low)
            .when((value > high) & ~isnan(value), high)
            .otherwise(value)
        )

    def to_parts(self, spark: SparkSession) -> Parts:
        rows = [(column, *bounds) for column, bounds in self.fences.items()]
        fences_df = create_small_dataframe(
            spark, rows, "column_name string, low_fence double, high_fence double"
        )
        return Parts({"columns": list(self.columns)}, {"fences": fences_df})

    @classmethod
    def from_parts(cls, parts: Parts) -> "OutlierCapperModel":
        return cls(parts.parameters["columns"], _collect_fences(parts.tables["fences"]))


@dataclass(eq=False)
class OutlierCapper(Learner):
    """Fit each column's outlier fences from its exact quantiles at ``tail`` and ``1 - tail``."""

    columns: Sequence[str]
    tail: float = 0.25

    def _fit(self, df: DataFrame) -> OutlierCapperModel:
        fences_df = Distribution.of_columns(df, self.columns).fences([self.tail])
        return OutlierCapperModel(self.columns, _collect_fences(fences_df))


def _collect_fences(fences_df: DataFrame) -> dict[str, tuple[float, float]]:
    return {
        row.column_name: (row.low_fence, row.high_fence) for row in fences_df.collect()
    }
