"""Rule-based validation, so invalid rows can be quarantined instead of failing the job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, expr, when

from visitprep.functions.sql import literal, quote_identifier

PROBLEMS = "problems"


class Rule(NamedTuple):
    """A validation rule that reports ``problem`` for ``column`` on rows where ``broken`` is true."""

    column: str
    problem: str
    broken: Column

    def finding(self) -> Column:
        """Return a struct describing the violation, or null if the row passes the rule."""
        rule_fields = (
            f"{literal(self.column)} AS column_name, {literal(self.problem)} AS problem"
        )
        return when(
            self.broken,
            expr(
                f"struct({rule_fields}, string({quote_identifier(self.column)}) AS cell)"
            ),
        )


def split_valid_invalid(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, DataFrame]:
    """Return valid and invalid rows. The latter get a ``problems`` array of ``column_name``, ``problem``, ``cell``."""
    violations = [rule.finding() for rule in rules]
    is_valid = coalesce(*violations).isNull()
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        PROBLEMS, array_compact(array(*violations))
    )
