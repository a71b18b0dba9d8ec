"""Spelling correction for dictionaries that are large tables or must be derived from the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    monotonically_increasing_id,
    split,
)

from visitprep.functions.labels import split_on_commas
from visitprep.functions.sql import quote_identifiers, quote_identifier
from visitprep.functions.text import collapse_spaces, lower_case
from visitprep.operators.components import connected_components, replace_with_roots
from visitprep.operators.joins import lookup_join
from visitprep.operators.similar_texts import similar_pairs, similarity_links
from visitprep.runtime.parallel import run_concurrently
from visitprep.runtime.scratch import checkpoint, measure


def repair_with_dictionary(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    row_id_col: str,
    threshold: int = 85,
) -> DataFrame:
    """Replace each word in a comma-separated list with the similar ``term`` that has the lowest ``term_id``.

    Values are lowercased, words are rejoined with single spaces, and non-empty labels with unspaced commas.
    ``n_changed`` counts the corrected words. Each distinct cell value is rebuilt once, and each distinct word
    is matched once.
    """
    normalized = array_join(split_on_commas(collapse_spaces(lower_case("cell"))), ",")
    cells, terms = run_concurrently(
        df.sparkSession,
        lambda: checkpoint(
            df.groupBy(expr(f"{quote_identifier(column)} AS cell"))
            .agg(expr(f"min({quote_identifier(row_id_col)}) AS cell_id"))
            .filter("cell IS NOT NULL")
            .withColumn("tokens", split(normalized, "(?<=[ ,])"))
        ),
        lambda: checkpoint(
            dictionary.filter("term <> ''")
            .groupBy(expr("term AS text"))
            .agg(expr("min(term_id) AS id"), expr("0 AS scope"))
        ),
    )
    # A token is a word plus its trailing separator. Cell values can be long, so only the first token's row keeps one.
    words = cells.selectExpr(
        "cell", "cell_id", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        "if(place = 0, cell, NULL) AS cell",
        "cell_id",
        "place",
        "token",
        "btrim(token, ' ,') AS text",
    )
    vocabulary = checkpoint(
        words.filter("text <> ''")
        .selectExpr("0 AS scope", "text AS id", "text")
        .distinct()
    )
    corrections = (
        similar_pairs(vocabulary, terms, threshold)
        .groupBy("text")
        .agg(expr("min_by(other_text, other_id) AS term"))
        .filter("term <> text")
    )
    corrected_token = "coalesce(term || substring(token, length(text) + 1), token)"
    corrected_cells = (
        lookup_join(words, measure(corrections), ["text"], "cell_id")
        .groupBy("cell_id")
        .agg(
            expr(f"max(cell) AS {quote_identifier(column)}"),
            expr(
                f"listagg({corrected_token}, '') WITHIN GROUP (ORDER BY place) AS _repaired"
            ),
            expr("int(count(term)) AS n_changed"),
        )
        .drop("cell_id")
    )
    joined = lookup_join(df, measure(corrected_cells), [column], row_id_col)
    return (
        joined.withColumn(column, col("_repaired"))
        .drop("_repaired")
        .fillna({"n_changed": 0})
    )


def cluster_spellings(
    labels: DataFrame, weight_col: str, threshold: int = 85
) -> DataFrame:
    """Cluster labels into the connected components of their similarity graph.

    :param labels: one row per ``column_name`` and non-empty ``label``; columns are clustered separately.
    :param weight_col: the label with the highest weight becomes ``canonical``; ties go to the label that sorts first.
    :returns: the input with ``canonical`` and ``group_size`` added.
    """
    nodes = checkpoint(labels.withColumn("node", monotonically_increasing_id()))
    texts = nodes.selectExpr("column_name AS scope", "node AS id", "label AS text")
    roots = measure(connected_components(similarity_links(texts, threshold)))
    members = replace_with_roots(
        nodes.withColumn("root", col("node")), "root", roots, spread_by="node"
    )
    clusters = members.groupBy("root").agg(
        expr(f"min(struct(-{quote_identifier(weight_col)}, label)).label AS canonical"),
        expr("count(*) AS group_size"),
    )
    clustered = lookup_join(members, measure(clusters), ["root"], "node")
    return clustered.selectExpr(
        *quote_identifiers(labels.columns), "canonical", "group_size"
    )
