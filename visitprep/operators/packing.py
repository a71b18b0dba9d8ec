"""Pack multiple string columns into one to reduce shuffle size.

Each string in a shuffled row has its own offset, length and padding, which compress poorly. One concatenated
string takes about a third less space than the same values in separate columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from visitprep.functions.sql import quote_identifiers, literal

_SEPARATOR = literal("\x1f")


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack the given string columns into one. Values that would not round-trip stay in their original column."""
    if not columns:
        return df
    pack_conditions = {
        name: f"{name} <> '' AND NOT contains({name}, {_SEPARATOR}) AND is_valid_utf8({name})"
        for name in quote_identifiers(columns)
    }
    packed_exprs = ", ".join(
        f"if({condition}, {name}, '')" for name, condition in pack_conditions.items()
    )
    residual_exprs = {
        name: f"if({condition}, NULL, {name}) AS {name}"
        for name, condition in pack_conditions.items()
    }
    select_exprs = (
        residual_exprs.get(name, name) for name in quote_identifiers(df.columns)
    )
    return df.selectExpr(
        *select_exprs, f"concat_ws({_SEPARATOR}, {packed_exprs}) AS _packed"
    )


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by :func:`pack_texts`. ``columns`` must match those used for packing."""
    if not columns:
        return df
    unpack_exprs = {
        name: f"coalesce({name}, nullif(_pieces[{index}], '')) AS {name}"
        for index, name in enumerate(quote_identifiers(columns))
    }
    select_exprs = (
        unpack_exprs.get(name, name)
        for name in quote_identifiers(df.drop("_packed").columns)
    )
    return df.selectExpr("*", f"split(_packed, {_SEPARATOR}) AS _pieces").selectExpr(
        *select_exprs
    )
