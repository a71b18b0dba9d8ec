"""Reshape columns into rows so they can all be processed with one scan and one shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from visitprep.functions.labels import split_labels
from visitprep.functions.sql import quote_identifiers, literal, quote_identifier


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    keep: Sequence[str] = (),
    as_text: bool = True,
) -> DataFrame:
    """Unpivot to one row per input row and column, with the ``keep`` columns, ``column_name`` and ``value_col``."""
    value_exprs = [
        f"string({name})" if as_text else name for name in quote_identifiers(columns)
    ]
    structs = ", ".join(
        f"struct({literal(name)} AS column_name, {value_expr} AS {quote_identifier(value_col)})"
        for name, value_expr in zip(columns, value_exprs)
    )
    return df.selectExpr(*quote_identifiers(keep), f"inline(array({structs}))")


def explode_labels(
    df: DataFrame, labels: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode label arrays into rows of the ``keep`` columns, ``column_name``, 1-based ``label_no`` and ``label``."""
    arrays = [
        array.alias(f"_labels_{index}") for index, array in enumerate(labels.values())
    ]
    structs = ", ".join(
        f"struct({literal(name)} AS column_name, _labels_{index} AS _labels)"
        for index, name in enumerate(labels)
    )
    keep = quote_identifiers(keep)
    return (
        df.select(*keep, *arrays)
        .selectExpr(*keep, f"inline(array({structs}))")
        .selectExpr(*keep, "column_name", "posexplode(_labels) AS (label_no, label)")
        .selectExpr(*keep, "column_name", "label_no + 1 AS label_no", "label")
    )


def distinct_values(
    df: DataFrame, category_cols: Sequence[str], label_list_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct ``column_name`` and ``value`` pairs.

    Categorical values are kept whole, including null, while comma-separated lists are split into labels.
    Values are deduplicated first, so each list is split only once however many rows contain it.
    """
    distinct_df = unpivot_columns(
        df, [*category_cols, *label_list_cols], "cell"
    ).distinct()
    values = when(
        col("column_name").isin(*label_list_cols), split_labels("cell")
    ).otherwise(F.array("cell"))
    return distinct_df.select("column_name", explode(values).alias("value")).distinct()


def feature_columns(
    df: DataFrame, target_col: str, keys: Sequence[str] = ()
) -> list[str]:
    """List the key and feature columns. Non-key names containing ``target_col`` are excluded as target-derived."""
    return [name for name in df.columns if name in keys or target_col not in name]


def split_features_target(
    df: DataFrame, target_col: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a DataFrame of its :func:`feature_columns` and a target DataFrame.

    Both include ``keys`` because Spark does not guarantee row order.
    """
    feature_cols = feature_columns(df, target_col, keys)
    aliases = {name: f"_{index}" for index, name in enumerate(df.columns)}
    # Select by position to support generated column names that differ only in case.
    aliased_df = df.toDF(*aliases.values())

    def select_columns(names: Sequence[str]) -> DataFrame:
        return aliased_df.selectExpr(*(aliases[name] for name in names)).toDF(*names)

    return select_columns(feature_cols), select_columns([*keys, target_col])
