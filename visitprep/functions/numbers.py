"""Numeric parsing and validation. Results are the same with ANSI mode on or off."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    concat,
    expr,
    forall,
    lit,
    nullifzero,
    raise_error,
    regexp_extract,
    replace,
    substring_index,
    when,
)

from visitprep.functions.sql import as_column, literal
from visitprep.functions.text import SPACE_PATTERN

# Eighteen digits always fit in a bigint. \z, unlike $, does not match before a trailing newline.
_DIGITS = "[+-]?[0-9]{1,18}"
INTEGER_PATTERN = rf"^{_DIGITS}\z"
WHOLE_NUMBER_PATTERN = rf"^{_DIGITS}(\.0)?\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_whole_number(text: Column | str) -> Column:
    """Parse an integer in spreadsheet format (``41`` or ``41.0``). Anything else returns null."""
    text = as_column(text)
    return when(
        text.rlike(WHOLE_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_unit_int(text: Column | str, unit: str, strict: bool = False) -> Column:
    """Parse an integer after removing ``unit`` and surrounding whitespace: ``"20 Dakika"`` returns 20.

    Invalid text returns null, or fails the job if ``strict`` is set. Null input always returns null.
    """
    text = as_column(text)
    digits = regexp_extract(
        replace(text, lit(unit)),
        rf"^{SPACE_PATTERN}*+({_DIGITS}){SPACE_PATTERN}*+\z",
        1,
    )
    number = digits.try_cast("bigint")
    if strict:
        error_message = concat(lit(f"not a whole number of {unit}: "), text)
        return coalesce(number, when(text.isNotNull(), raise_error(error_message)))
    return number


def parse_status(text: Column | str, parsed: Column | str) -> Column:
    """Classify a parse result as ``missing`` (null input), ``invalid`` (unparseable input) or ``ok``."""
    return (
        when(as_column(text).isNull(), "missing")
        .when(as_column(parsed).isNull(), "invalid")
        .otherwise("ok")
    )


def ordinal_code(text: Column | str, levels: Sequence[str]) -> Column:
    """Return the zero-based index of the text in ``levels``, or null if there is no exact match."""
    levels_array = expr(f"array({', '.join(map(literal, levels))})")
    return (nullifzero(array_position(levels_array, as_column(text))) - 1).cast("int")


def is_finite(number: Column | str) -> Column:
    """Return true unless the number is NaN or infinite, and null for null input. Spark orders NaN above infinity."""
    return F.abs(as_column(number).cast("double")) < float("inf")


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Return true for an array of exactly ``dimensions`` finite numbers, and false or null otherwise."""
    vector = as_column(vector)
    return (array_size(vector) == dimensions) & forall(vector, lambda x: is_finite(x))
