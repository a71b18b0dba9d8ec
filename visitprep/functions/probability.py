"""Tail probabilities of test statistics, from the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when

FLUSH_TO_ZERO_THRESHOLD = 1e-100

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def flush_to_zero(probability: Column) -> Column:
    """Replace a probability or density below the threshold with 0, since its digits are not significant."""
    return when(probability < FLUSH_TO_ZERO_THRESHOLD, 0.0).otherwise(probability)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of ``statistic`` under the chi-square distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def two_sided_t_tail(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``statistic`` under Student's t-distribution."""
    return _call_special_function(
        "Beta",
        "regularizedBeta",
        dof / (dof + statistic * statistic),
        dof / 2,
        lit(0.5),
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = java_method(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args[1:], double_args[0]).isNotNull(), result.cast("double"))
