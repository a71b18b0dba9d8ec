"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so shards are balanced for any vector distribution and every row is
indexed. Queries are partitioned into blocks, and each block searches every shard. A task holds at most one shard and
one block at a time.

Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or non-finite component.
Only vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest vector. Identical
vectors share one node that stores all their ids. Empty input produces no rows; other columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from visitprep.functions.batches import to_lists, to_matrix
from visitprep.functions.sql import as_column
from visitprep.llm import pruned_graph
from visitprep.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import stage

MAX_PARTITION_ROWS = 131_072

_NODE_SCHEMA = "dims int, shard int, node int, ids array<bigint>, vector array<double>, edges array<int>, entry boolean"
_RANKING_BATCH_SIZE = 64


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index, stored as a DataFrame with one row per node."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        rows_per_shard: int | None = None,
        max_degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
    ) -> "GraphIndex":
        """Build an index over all valid rows.

        :param rows_per_shard: average rows per shard. Search cost per shard barely depends on its size, while more
            shards increase build parallelism, so by default both shard size and shard count grow with the table.
        :param max_degree: maximum out-degree of a node.
        :param beam_width: beam width used to find candidate neighbours.
        :param alpha: pruning relaxation factor; values above 1 keep some longer edges, which shorten searches.
        """

        def build_shard(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            ids, vectors = _deduplicate_by_id(table)
            unique_vectors, nodes, counts = np.unique(
                vectors, axis=0, return_inverse=True, return_counts=True
            )
            graph, entry_points = pruned_graph.build(
                unique_vectors, max_degree, beam_width, alpha
            )
            node_ids = np.arange(len(unique_vectors), dtype=np.int32)
            return pa.table(
                {
                    "dims": pa.repeat(group_key[0], len(unique_vectors)),
                    "shard": pa.repeat(group_key[1], len(unique_vectors)),
                    "node": node_ids,
                    "ids": pa.ListArray.from_arrays(
                        lengths_to_offsets(counts),
                        ids[np.argsort(nodes, kind="stable")],
                    ),
                    "vector": to_lists(unique_vectors),
                    "edges": pa.ListArray.from_arrays(
                        np.arange(len(unique_vectors) + 1) * max_degree, graph.ravel()
                    ),
                    "entry": np.isin(node_ids, entry_points),
                }
            )

        sharded_df, n_shards = _assign_partitions(
            df, id_col, vector_col, rows_per_shard, "shard"
        )
        return cls(
            stage(
                _repartition_and_group(
                    sharded_df, n_shards, "dims", "shard"
                ).applyInArrow(build_shard, _NODE_SCHEMA)
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        beam_width: int | None = 128,
        exclude_self: bool = True,
        rows_per_block: int | None = None,
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the inner product of the original vectors in double precision. Ties go to the smaller id.

        :param beam_width: beam width per shard, at least ``k + 1``; larger values improve recall. None runs an exact
            brute-force search.
        :param exclude_self: exclude the row with the same id as the query.
        :param rows_per_block: average queries per block; defaults to the same heuristic as the shard size.
        """

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            return _search_shard(
                shard.sort_by("node"),
                *_deduplicate_by_id(block),
                k,
                beam_width,
                exclude_self,
            )

        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        partitioned_queries, n_blocks = _assign_partitions(
            queries, id_col, vector_col, rows_per_block, "block"
        )
        grouping_args = n_shards * n_blocks, "dims", "shard", "block"
        shards = _repartition_and_group(
            self.nodes.selectExpr(
                "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
            ),
            *grouping_args,
        )
        blocks = _repartition_and_group(
            partitioned_queries.selectExpr(
                "*", f"explode(sequence(0, {n_shards - 1})) AS shard"
            ),
            *grouping_args,
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def save(self, path: str) -> None:
        self.nodes.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GraphIndex":
        return cls(spark.read.schema(_NODE_SCHEMA).parquet(path))


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the approximate results, or 1 if ``exact_df`` is empty."""
    joined_df = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.selectExpr(
        "coalesce(try_divide(count(rank), count(*)), 1D)"
    ).first()[0]


def _assign_partitions(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    rows_per_partition: int | None,
    partition_col: str,
) -> tuple[DataFrame, int]:
    """Return the valid rows with their hash partition id in ``partition_col``, and the number of partitions."""
    typed_df = df.select(
        as_column(id_col).cast("bigint"), as_column(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    n_rows = max(typed_df.count(), 1)
    n_partitions = math.ceil(
        n_rows / (rows_per_partition or min(32 * math.sqrt(n_rows), MAX_PARTITION_ROWS))
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = typed_df.filter(
        f"id IS NOT NULL AND exists(vector, x -> x <> 0) AND {is_finite}"
    )
    return (
        valid_df.selectExpr(
            "*",
            "size(vector) AS dims",
            f"int(pmod(xxhash64(id), {n_partitions})) AS {partition_col}",
        ),
        n_partitions,
    )


def _repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, since the groups are compute-heavy for their size."""
    n_tasks = max(n_groups, min(4 * n_groups, shuffle_partitions(df.sparkSession)))
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def _extract_vectors(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"].combine_chunks(), table["dims"][0].as_py())


def _deduplicate_by_id(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["id"].to_numpy()
    vectors = _extract_vectors(table)
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[run_start_mask(ids[order])]
    return ids[order], vectors[order]


def _search_shard(
    shard: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam_width: int | None,
    exclude_self: bool,
) -> pa.Table:
    vectors = _extract_vectors(shard)
    id_lists = shard["ids"].combine_chunks()
    flat_ids = id_lists.flatten().to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    if beam_width is None:
        beams = np.broadcast_to(np.arange(len(shard)), (len(queries), len(shard)))
    else:
        graph = (
            shard["edges"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
        )
        entry_points = np.flatnonzero(shard["entry"].to_numpy())
        beams = pruned_graph.search(
            vectors, graph, entry_points, queries, max(beam_width, k + 1)
        )

    results = []
    coordinates = np.ascontiguousarray(vectors.T)
    for start in range(0, len(queries), _RANKING_BATCH_SIZE):
        beam = beams[start : start + _RANKING_BATCH_SIZE]
        pair_queries, pair_nodes = start + (beam >= 0).nonzero()[0], beam[beam >= 0]
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        scores = sum(
            node_coords[pair_nodes] * query_coords[pair_queries]
            for node_coords, query_coords in zip(coordinates, queries.T)
        )
        # Duplicate vectors tie on score, so only a node's k + 1 smallest ids can reach the top k.
        id_counts = np.minimum(np.diff(id_offsets)[pair_nodes], k + 1)
        ids = flat_ids[concat_ranges(id_offsets[pair_nodes], id_counts)]
        pair_queries, scores = np.repeat(query_ids[pair_queries], id_counts), np.repeat(
            scores, id_counts
        )
        order = np.lexsort([ids, -scores, pair_queries])
        if exclude_self:
            order = order[ids[order] != pair_queries[order]]
        order = order[
            np.arange(len(order))
            - np.searchsorted(pair_queries[order], pair_queries[order])
            < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": pair_queries[order],
                    "vec_id": ids[order],
                    "score": scores[order],
                }
            )
        )
    return pa.concat_tables(results)
