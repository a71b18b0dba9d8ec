"""Impute missing values with the mode of each group."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from visitprep.functions.sql import quote_identifiers, quote_identifier, row_count
from visitprep.operators.entities import fill_from_lookup
from visitprep.operators.fitted import Fitted, Learner, Parts
from visitprep.operators.joins import prefilter_lookup
from visitprep.operators.repeats import prefilter_by_keys
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import Measured, checkpoint, measure, stage

# Maximum number of salt buckets for a hot key during fitting. Low cardinality keeps the salt column compact.
_SPREAD = 4096


class ModeFill(NamedTuple):
    """An imputation step that fills nulls in ``column`` with its mode, grouped by ``keys``."""

    column: str
    keys: Sequence[str]


def group_modes(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return a column's ``mode``, the mode's frequency and the row count for each group with no null keys.

    The mode is the most frequent non-null value (the smallest on a tie), or null if there is none. Values are
    counted and then compared in a second aggregation, so no task holds a key's full frequency table.

    :param weight: optional column of frequency weights.
    """
    keys, column = quote_identifiers(keys), quote_identifier(column)
    return (
        df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .groupBy(*keys, column)
        .agg(expr(f"{row_count(weight)} AS _n"))
        .groupBy(*keys)
        .agg(
            expr(
                f"min(struct(-_n AS rarity, {column} AS value)) FILTER (WHERE {column} IS NOT NULL) AS _best"
            ),
            expr("sum(_n) AS n_rows"),
        )
        .selectExpr(
            *keys,
            "_best.value AS mode",
            "coalesce(-_best.rarity, 0) AS mode_rows",
            "n_rows",
        )
    )


@dataclass(eq=False)
class ModeImputerModel(Fitted):
    """Impute nulls from one mode lookup table per step. The tables can be as large as the data and stay distributed."""

    fills: Sequence[ModeFill]
    tables: Sequence[Measured]
    order: str

    def _transform(self, df: DataFrame) -> DataFrame:
        complete_dfs = []
        for step, (fill, lookup) in enumerate(zip(self.fills, self.tables)):
            if not lookup.can_broadcast:
                # Scanning twice is cheaper than shuffling rows that no remaining step can change; joining twice is not.
                df = checkpoint(df) if complete_dfs else df
                has_nulls = " OR ".join(
                    f"{quote_identifier(pending.column)} IS NULL"
                    for pending in self.fills[step:]
                )
                complete_dfs.append(df.filter(f"NOT ({has_nulls})"))
                # Materialize so that hot key detection does not recompute the earlier steps.
                incomplete = measure(df.filter(has_nulls))
                df = incomplete.frame
                lookup = prefilter_lookup(incomplete, lookup, fill.keys)
                if not incomplete.can_broadcast:
                    lookup = measure(prefilter_by_keys(lookup.frame, df, fill.keys))
            df = fill_from_lookup(df, lookup, fill.keys, self.order, fill=[fill.column])
        return reduce(DataFrame.unionByName, [*complete_dfs, df])

    def to_parts(self, spark: SparkSession) -> Parts:
        tables = {f"modes_{step}": table for step, table in enumerate(self.tables, 1)}
        return Parts(
            {"fills": [fill._asdict() for fill in self.fills], "order": self.order},
            tables,
        )

    @classmethod
    def from_parts(cls, parts: Parts) -> "ModeImputerModel":
        fills = [ModeFill(**fill) for fill in parts.parameters["fills"]]
        return cls(fills, list(parts.tables.values()), parts.parameters["order"])


@dataclass(eq=False)
class ModeImputer(Learner):
    """Fit a sequence of mode imputation steps, which the model applies in the same order.

    The input is scanned once to stage the required columns, and all modes are computed from the staged copy.

    :param order: a column that identifies rows, used to salt hot keys.
    :param chained: fit each step on the output of the preceding steps instead of the original input.
    """

    fills: Sequence[ModeFill]
    order: str
    chained: bool = True

    def _fit(self, df: DataFrame) -> ModeImputerModel:
        required_cols = quote_identifiers(
            dict.fromkeys(
                name for fill in self.fills for name in (*fill.keys, fill.column)
            )
        )
        staged_df = stage(
            df.selectExpr(
                *required_cols,
                f"monotonically_increasing_id() % {_SPREAD} AS {quote_identifier(self.order)}",
            )
        )
        steps = range(len(self.fills))
        tables: dict[int, Measured] = {}

        def build_model(indices: Sequence[int]) -> ModeImputerModel:
            return ModeImputerModel(
                [self.fills[i] for i in indices],
                [tables[i] for i in indices],
                self.order,
            )

        def fit_step(step: int) -> Measured:
            column, keys = self.fills[step]
            non_null_df = (
                build_model(self._prerequisites(step))
                .transform(staged_df)
                .filter(f"{quote_identifier(column)} IS NOT NULL")
            )
            modes = group_modes(non_null_df, keys, column)
            return measure(
                modes.selectExpr(
                    *quote_identifiers(keys), f"mode AS {quote_identifier(column)}"
                )
            )

        while ready_steps := [
            s
            for s in steps
            if s not in tables and tables.keys() >= set(self._prerequisites(s))
        ]:
            tables.update(
                zip(
                    ready_steps,
                    run_concurrently(
                        df.sparkSession,
                        *(partial(fit_step, step) for step in ready_steps),
                    ),
                )
            )
        return build_model(steps)

    def _prerequisites(self, step: int) -> list[int]:
        """Return the earlier steps that modify a column this step reads, directly or transitively through their keys."""
        if not self.chained:
            return []
        input_cols = {self.fills[step].column, *self.fills[step].keys}
        dependencies = []
        for prior_step in reversed(range(step)):
            if self.fills[prior_step].column in input_cols:
                dependencies.insert(0, prior_step)
                input_cols.update(self.fills[prior_step].keys)
        return dependencies
