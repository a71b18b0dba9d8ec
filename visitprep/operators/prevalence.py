"""Count distinct entities per label.

The input is a long-format table of ``column_name``, ``label`` and entity columns, as returned by
:func:`visitprep.operators.reshape.explode_labels`. Entity-label pairs are deduplicated before they are counted,
which distributes a frequent label across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from visitprep.functions.sql import quote_identifiers, quote_identifier
from visitprep.operators.entities import repartition_for_dedup
from visitprep.runtime.scratch import checkpoint


def distinct_entity_labels(
    labels_df: DataFrame,
    entity_cols: Sequence[str],
    group_col: str | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Deduplicate to one row per entity and label. A pair seen in several groups keeps the minimum ``group_col``.

    :param n_rows: the row count of the labels' source table, if known. Used to size the tasks.
    """
    keys = [*entity_cols, "column_name", "label"]
    quoted_keys = quote_identifiers(keys)
    if group_col is None:
        return repartition_for_dedup(
            labels_df.select(*quoted_keys), keys, n_rows
        ).distinct()
    partitioned_df = repartition_for_dedup(
        labels_df.select(*quoted_keys, quote_identifier(group_col)), keys, n_rows
    )
    return partitioned_df.groupBy(*quoted_keys).agg(
        expr(f"min({quote_identifier(group_col)}) AS {quote_identifier(group_col)}")
    )


def count_entities_per_label(
    entity_labels_df: DataFrame, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count entities per column, label and group, as ``count_col``."""
    return entity_labels_df.groupBy(
        "column_name", "label", *quote_identifiers(group_cols)
    ).agg(count("*").alias(count_col))


def top_labels(entity_labels_df: DataFrame, count_col: str, k: int) -> DataFrame:
    """Return the top ``k`` labels by entity count, with a 1-based rank in ``place``. Ties are ordered by label."""
    top_df = (
        count_entities_per_label(entity_labels_df, "n")
        .orderBy(desc("n"), "label", "column_name")
        .limit(k)
    )
    return (
        top_df.agg(
            expr(
                "array_sort(collect_list(struct(-n AS fewer, label, column_name))) AS ranking"
            )
        )
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr(
            "entry.column_name",
            "entry.label",
            f"-entry.fewer AS {quote_identifier(count_col)}",
            "place + 1 AS place",
        )
    )


def keep_top_labels(entity_labels_df: DataFrame, k: int) -> DataFrame:
    """Filter entity-label pairs to the ``k`` most common labels. The broadcast has at most ``k`` rows."""
    entity_labels_df = checkpoint(entity_labels_df)
    return entity_labels_df.join(
        broadcast(top_labels(entity_labels_df, "n", k)),
        ["column_name", "label"],
        "left_semi",
    )
