"""Connected components of a graph, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from visitprep.operators.joins import lookup_join
from visitprep.runtime.scratch import Measured, measure


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's ``root``, given edges as bigint columns ``a`` and ``b``.

    Each iteration merges every node into its lowest-hash neighbour, which removes a constant fraction of the nodes
    regardless of graph diameter. Once the remaining graph fits in a single task, it is resolved with union-find.
    """
    edges = measure(_normalize_edges(edges_df))
    contractions: list[DataFrame] = []
    while not edges.fits_one_task:
        leaders = measure(_select_leaders(edges.frame, seed=len(contractions)))
        contractions.append(leaders.frame)
        partially_contracted = replace_with_roots(
            edges.frame, "a", leaders, spread_by="b"
        )
        edges = measure(
            _normalize_edges(
                replace_with_roots(partially_contracted, "b", leaders, spread_by="a")
            )
        )
    roots = edges.frame.coalesce(1).mapInArrow(_union_find, "node bigint, root bigint")
    for leaders in reversed(contractions):
        roots = replace_with_roots(leaders, "root", measure(roots), spread_by="node")
    return roots


def replace_with_roots(
    df: DataFrame, column: str, roots: Measured, spread_by: str
) -> DataFrame:
    """Replace each node ID in ``column`` with its root. Nodes missing from ``roots`` are unchanged."""
    joined = lookup_join(
        df, roots.viewed_as(roots.frame.toDF(column, "_root")), [column], spread_by
    )
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_expr(column: str) -> str:
        return f"xxhash64({column}, {seed})"

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({hash_expr('a')} < {hash_expr('b')}, a, b) AS root",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(root, {hash_expr('root')}) AS root")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "root": pa.array(map(find_root, nodes), pa.int64()),
        }
    )
