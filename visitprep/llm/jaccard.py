"""Exact Jaccard similarity self-join on word shingles using parity sketches, and near-duplicate clustering.

1. Each document's sketch is split into segments per size band (see ``parity``). By the pigeonhole principle, similar
   documents share a segment, even after each drops its most frequent segments, such as those from boilerplate.
2. The equi-join on segments is never expanded into pairs. Each segment selects one of its documents as the *pivot*,
   and all documents with the same pivot form a *candidate group*. Every similar pair is in at least one group.
3. Each document is assigned to a bounded block of its most central group, where sketches filter the candidate pairs
   before exact verification. A block emits only spanning edges, so a cluster of any size costs about one edge per
   member.
4. In any group that is still disconnected, members outside the largest component are compared with all other members.

Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct shingles of
``width`` words, compared by 64-bit hash; a shorter document is a single shingle. Two documents match if their Jaccard
similarity (intersection over union) is at least ``percent`` percent.

Null or blank text has an empty shingle set and no edges. Text is never truncated. Ids are integers: rows that share an
id form one node with the edges of all their texts, and rows with a null id are excluded from matching. Empty input
returns no rows, and other columns are never modified.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    expr,
    greatest,
    row_number,
    when,
)

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import run_start_mask, scramble, text_slices, encode_utf8
from visitprep.llm.frames import left_join_as_struct, broadcast_if_small
from visitprep.llm.parity import ShingleSets, segment_keys, find_spanning_edges
from visitprep.operators.components import connected_components, replace_with_roots
from visitprep.operators.joins import lookup_join
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import Measured, measure, stage

_SET_SIGNATURE_COLUMNS = ["n_shingles", "sum1", "sum2"]
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_KEYS_PER_BUCKET = 1_500_000
_MAX_HOT_KEYS = 1_000_000
_SAMPLED_PER_HOT_KEY = 25
_HOT_KEY_FLAG = 1 << 40


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard similarity self-join. Only ``percent`` and ``width`` affect results; the rest tune performance.

    :param block_docs: upper bound on the average number of documents per block.
    :param block_shingles: upper bound on the average number of shingles per block.
    :param hot_key_docs: approximate document frequency at which a segment key is salted across all tasks.
    """

    percent: int = 75
    width: int = 5
    block_docs: int = 500
    block_shingles: int = 1_000_000
    hot_key_docs: int = 20_000

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")

    def components(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        source = _select_documents(docs, doc_id, text)
        signatures = self._describe(source)
        joined, match_col = left_join_as_struct(
            signatures, self._component_ids(source, signatures), doc_id=col("doc_id")
        )
        return joined.select(
            "doc_id",
            "n_shingles",
            coalesce(col(match_col)["first"], "doc_id").alias("component_id"),
        )

    def drop_near_copies(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove near-duplicates, keeping the rows with the smallest id in each component unchanged."""
        source = _select_documents(docs, doc_id, text)
        joined, match_col = left_join_as_struct(
            docs,
            self._component_ids(source, self._describe(source)),
            doc_id=as_column(doc_id),
        )
        return joined.filter(col(match_col).isNull()).drop(match_col)

    def links(
        self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return enough verified edges (``a`` < ``b``, with their ``similarity``) to span every component."""
        source = _select_documents(docs, doc_id, text)
        edges = self._links(source, self._describe(source))
        return edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()

    def _component_ids(self, docs: DataFrame, signatures: DataFrame) -> Measured:
        """Map each document to the smallest id in its component (``first``), omitting self-mappings."""
        roots = stage(connected_components(self._links(docs, signatures)))
        min_ids = measure(roots.groupBy("root").agg(F.min("node").alias("first")))
        members = lookup_join(roots, min_ids, ["root"], spread_by="node")
        return measure(
            members.filter("node <> first").selectExpr("node AS doc_id", "first")
        )

    def _links(self, docs: DataFrame, signatures: DataFrame) -> DataFrame:
        docs = docs.filter("doc_id IS NOT NULL")
        signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        agg_exprs = (
            F.min("doc_id").alias("first"),
            F.min("spare").alias("spare"),
            count("*").alias("copies"),
        )
        distinct_sets = stage(
            signatures.groupBy(*_SET_SIGNATURE_COLUMNS).agg(
                *agg_exprs, F.sum("n_keys").alias("n_keys")
            )
        )
        duplicate_sets = measure(
            distinct_sets.filter("copies > 1").select(*_SET_SIGNATURE_COLUMNS, "first")
        )
        exact_duplicates = lookup_join(
            signatures,
            duplicate_sets,
            _SET_SIGNATURE_COLUMNS,
            spread_by="doc_id",
            how="inner",
        ).filter("doc_id <> first")

        n_keys = distinct_sets.agg(F.sum("n_keys")).first()[0] or 0
        members = self._circles(
            _select_rarest_keys(self._shared_keys(docs, n_keys), distinct_sets)
        )
        # Replicate the pivot to every block of its group to connect a cluster that spans several blocks.
        tile_expr = "explode(if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks)))) AS tile"
        primary_members = members.filter("at_home AND n_at_home > 1")
        edges = self._verify(
            docs,
            primary_members.selectExpr("pivot", tile_expr, "doc_id", "doc_id AS root"),
        )
        unresolved = members.filter("blocks > 1 OR NOT all_at_home").select(
            "pivot", "doc_id", "n_shingles"
        )
        if not unresolved.isEmpty():
            edges = edges.unionByName(
                self._verify(docs, self._remaining_tiles(unresolved, edges))
            )
        return edges.unionByName(
            exact_duplicates.selectExpr("first AS a", "doc_id AS b", "1D AS similarity")
        )

    def _describe(self, docs: DataFrame) -> DataFrame:
        """Compute each document's shingle set size and digest, key count and prunable key counts (``spare``)."""
        width, percent = self.width, self.percent

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, shingle_sets in _iter_shingle_sets(batches, width):
                doc_indices, _, n_prunable = zip(
                    *(segment_keys(shingle_sets, percent, side) for side in (0, 1))
                )
                n_keys = np.bincount(np.concatenate(doc_indices), minlength=len(ids))
                n_prunable = pa.array(
                    np.stack(n_prunable, axis=1).tolist(), pa.list_(pa.int64())
                )
                columns = [
                    ids,
                    shingle_sets.sizes,
                    *shingle_sets.digests(),
                    n_keys,
                    n_prunable,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", *_SET_SIGNATURE_COLUMNS, "n_keys", "spare"]
                )

        schema = "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, n_keys bigint, spare array<bigint>"
        return stage(docs.mapInArrow(compute_signatures, schema))

    def _hot_keys(
        self, docs: DataFrame, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hot keys of a sample and their sample counts. Used only to partition and rank keys."""
        width, percent = self.width, self.percent

        def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, keys in _iter_join_keys(batches, width, percent, n_buckets):
                yield pa.record_batch({"key": keys})

        sample_fraction = min(1.0, _SAMPLED_PER_HOT_KEY / self.hot_key_docs)
        key_counts = (
            docs.sample(sample_fraction, seed=0)
            .mapInArrow(extract_keys, "key bigint")
            .groupBy("key")
            .count()
        )
        hot_keys = measure(
            key_counts.filter(col("count") >= sample_fraction * self.hot_key_docs)
        )
        top_keys = hot_keys.frame.orderBy(desc("count"), "key").limit(
            min(hot_keys.n_rows, _MAX_HOT_KEYS)
        )
        sorted_keys = top_keys.toArrow().sort_by("key")
        return sorted_keys["key"].to_numpy(), sorted_keys["count"].to_numpy()

    def _shared_keys(self, docs: DataFrame, n_keys: int) -> DataFrame:
        """Return ``doc_id``, ``key`` and ``frequency`` for the keys that occur more than once in the corpus.

        Most keys are unique, so keys are shuffled as packed arrays and only repeated ones are expanded into rows.
        """
        width, percent = self.width, self.percent
        n_buckets = max(
            shuffle_partitions(docs.sparkSession), math.ceil(n_keys / _KEYS_PER_BUCKET)
        )
        hot_keys_bc = docs.sparkSession.sparkContext.broadcast(
            self._hot_keys(docs, n_buckets)
        )

        def partition_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for chunk in _iter_join_keys(batches, width, percent, n_buckets):
                pending.append(chunk)
                if sum(len(ids) for ids, _ in pending) >= _KEYS_PER_BUCKET:
                    yield from _pack_keys_by_bucket(
                        pending, hot_keys_bc.value[0], n_buckets
                    )
                    pending = []
            if pending:
                yield from _pack_keys_by_bucket(
                    pending, hot_keys_bc.value[0], n_buckets
                )

        def count_shared_keys(
            group_key: tuple[pa.Scalar, ...], packed_keys: pa.Table
        ) -> pa.Table:
            bucket, is_hot = (value.as_py() for value in group_key)
            ids = np.frombuffer(b"".join(encode_utf8(packed_keys["ids"])), np.int64)
            codes = np.frombuffer(
                b"".join(encode_utf8(packed_keys["codes"])), np.uint32
            )
            if is_hot:
                return pa.table(
                    {
                        "doc_id": ids,
                        "key": hot_keys_bc.value[0][codes],
                        "frequency": _HOT_KEY_FLAG + hot_keys_bc.value[1][codes],
                    }
                )
            order = np.argsort(codes)
            run_lengths = np.diff(
                np.flatnonzero(run_start_mask(codes[order])), append=len(codes)
            )
            shared_indices = order[np.repeat(run_lengths > 1, run_lengths)]
            frequencies = run_lengths[run_lengths > 1]
            keys = (bucket << 32) | codes[shared_indices].astype(np.int64)
            shared_keys = pa.table(
                {
                    "doc_id": ids[shared_indices],
                    "key": keys,
                    "frequency": np.repeat(frequencies, frequencies),
                }
            )
            return shared_keys.sort_by("doc_id")

        packed_keys = docs.mapInArrow(
            partition_keys, "bucket bigint, hot boolean, ids binary, codes binary"
        )
        by_bucket = packed_keys.repartition(n_buckets, "bucket").groupBy(
            "bucket", "hot"
        )
        return by_bucket.applyInArrow(
            count_shared_keys, "doc_id bigint, key bigint, frequency bigint"
        )

    def _circles(self, keys: DataFrame) -> DataFrame:
        """Build candidate groups, returning one row per group and member with the group's totals.

        ``at_home`` marks a document's primary groups: the one with its most central pivot, and any it is the pivot of.
        """
        pivot_expr = expr("min(struct(oddness, doc_id)) AS centre")
        pivots = measure(
            keys.groupBy("key")
            .agg(pivot_expr, count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        joined = lookup_join(
            keys.drop("oddness"), pivots, ["key"], spread_by="doc_id", how="inner"
        )
        is_primary_expr = "doc_id = centre.doc_id OR centre = min(centre) OVER (PARTITION BY doc_id) AS at_home"
        merged = self._merge_overlapping(joined.drop("key").distinct())
        members = stage(
            merged.selectExpr(
                "centre.doc_id AS pivot", "doc_id", "n_shingles", is_primary_expr
            )
        )
        group_stats = members.groupBy("pivot").agg(
            self._n_blocks(col("at_home")).alias("blocks"),
            count_if("at_home").alias("n_at_home"),
            every("at_home").alias("all_at_home"),
        )
        return lookup_join(members, measure(group_stats), ["pivot"], spread_by="doc_id")

    def _merge_overlapping(self, members: DataFrame) -> DataFrame:
        """Merge groups whose pivots share the same most central group, when that shuffles fewer texts to blocks.

        A loosely connected cluster has dozens of pivots with nearly the same members. Merging preserves all
        candidate pairs.
        """
        members = stage(
            members.selectExpr("*", "min(centre) OVER (PARTITION BY doc_id) AS home")
        )
        parent_expr = expr("min(home) FILTER (WHERE doc_id = centre.doc_id) AS parent")
        groups = members.groupBy("centre").agg(
            parent_expr, ceil(count("*") / self.block_docs).alias("visits")
        )
        members = lookup_join(
            members.drop("home"), measure(groups), ["centre"], spread_by="doc_id"
        )
        merged_size = count_distinct("doc_id")
        should_merge = merged_size * ceil(merged_size / self.block_docs) < F.sum(
            "visits"
        )
        merge_targets = measure(
            members.groupBy("parent").agg(should_merge.alias("pays")).filter("pays")
        )
        joined = lookup_join(members, merge_targets, ["parent"], spread_by="doc_id")
        return joined.selectExpr(
            "if(pays, parent, centre) AS centre", "doc_id", "n_shingles"
        ).distinct()

    def _n_blocks(self, condition: Column) -> Column:
        total_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
        return ceil(
            greatest(
                count_if(condition) / self.block_docs,
                total_shingles / self.block_shingles,
            )
        ).cast("int")

    def _remaining_tiles(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Build tiles (block pairs) comparing members outside a group's largest component with all other members."""
        roots = measure(connected_components(edges))
        members = stage(
            replace_with_roots(
                members.withColumn("root", col("doc_id")),
                "root",
                roots,
                spread_by="pivot",
            )
        )
        component_sizes = members.groupBy("pivot", "root").count()
        largest_components = measure(
            component_sizes.groupBy("pivot").agg(
                expr("max_by(root, struct(count, root)) AS main")
            )
        )
        members = lookup_join(
            members, largest_components, ["pivot"], spread_by="doc_id"
        )
        is_outside = col("root") != col("main")
        n_out = self._n_blocks(is_outside)
        n_in = self._n_blocks(~is_outside)
        block_counts = members.groupBy("pivot").agg(
            n_out.alias("n_out"), n_in.alias("n_in")
        )
        members = lookup_join(
            members,
            measure(block_counts.filter("n_out > 0")),
            ["pivot"],
            spread_by="doc_id",
            how="inner",
        )
        block_pairs = members.selectExpr(
            "*",
            "if(root <> main, pmod(hash(doc_id), n_out), n_out + pmod(hash(doc_id), n_in)) AS own",
            "explode(sequence(0, if(root <> main, n_out + n_in, n_out) - 1)) AS other",
        )
        # All documents in a tile are compared with each other, so a block need not be paired with itself.
        tile_expr = (
            "shiftleft(bigint(least(own, other)), 32) + greatest(own, other) AS tile"
        )
        return block_pairs.filter("own <> other").selectExpr(
            "pivot", tile_expr, "doc_id", "root"
        )

    def _verify(self, docs: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return verified edges within each ``pivot`` and ``tile``, between documents with a different ``root``."""
        width, percent = self.width, self.percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            shingle_sets = [
                shingles
                for _, chunk in _iter_shingle_sets(tile.to_batches(), width)
                for shingles in chunk.split()
            ]
            nonempty_indices = np.flatnonzero(
                [len(shingles) for shingles in shingle_sets]
            )
            ids = tile["doc_id"].to_numpy()[nonempty_indices]
            roots = tile["root"].to_numpy()[nonempty_indices]
            edges = find_spanning_edges(
                [shingle_sets[i] for i in nonempty_indices], roots, percent
            )
            rows = [
                {"a": ids[a], "b": ids[b], "similarity": similarity}
                for a, b, similarity in edges
            ]
            return pa.Table.from_pylist(rows, _EDGE_SCHEMA)

        by_tile = docs.join(broadcast_if_small(measure(tiles)), "doc_id").groupBy(
            "pivot", "tile"
        )
        return stage(
            by_tile.applyInArrow(verify_tile, "a bigint, b bigint, similarity double")
        )


def _select_documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        as_column(doc_id).cast("bigint").alias("doc_id"), as_column(text).alias("text")
    )


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, ShingleSets]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch["doc_id"][row_slice], ShingleSets.of(
                encode_utf8(batch["text"][row_slice]), width
            )


def _iter_join_keys(
    batches: Iterable[pa.RecordBatch], width: int, percent: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids and join keys. A key is a bucket number plus 32 hash bits; collisions only add work."""
    for ids, shingle_sets in _iter_shingle_sets(batches, width):
        for side in (0, 1):
            doc_indices, keys, _ = segment_keys(shingle_sets, percent, side)
            buckets = ((keys >> 32) * n_buckets) >> 32
            yield ids.to_numpy()[doc_indices], (
                (buckets << 32) | (keys & 0xFFFFFFFF)
            ).view(np.int64)


def _pack_keys_by_bucket(
    chunks: list[tuple[np.ndarray, np.ndarray]], hot_keys: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack ids and key codes by bucket. Hot keys are encoded as their index in ``hot_keys`` and salted by id."""
    ids, keys = map(np.concatenate, zip(*chunks))
    hot_key_indices = np.searchsorted(hot_keys, keys)
    is_hot = np.append(hot_keys, -1)[hot_key_indices] == keys
    buckets = (keys >> 32).astype(np.min_scalar_type(2 * n_buckets))
    codes = keys.astype(np.uint32)
    buckets[is_hot], codes[is_hot] = (
        n_buckets + scramble(ids[is_hot].view(np.uint64)) % n_buckets,
        hot_key_indices[is_hot],
    )
    order = np.argsort(buckets, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(buckets[order]))
    if len(run_starts):
        used_buckets = buckets[order[run_starts]].astype(np.int64)
        groups = np.split(order, run_starts[1:])
        packed = {
            "ids": [ids[indices].tobytes() for indices in groups],
            "codes": [codes[indices].tobytes() for indices in groups],
        }
        yield pa.record_batch(
            {
                "bucket": used_buckets % n_buckets,
                "hot": used_buckets >= n_buckets,
                **packed,
            }
        )


def _select_rarest_keys(shared_keys: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return the shared keys of each distinct shingle set after pruning the ``spare`` most frequent per side.

    ``oddness`` is low when most of a document's keys are frequent, so a cluster's most central document becomes its
    pivot.
    """
    representatives = distinct_sets.groupBy(col("first").alias("doc_id")).agg(
        F.max("n_shingles").alias("n_shingles"),
        expr("array(min(spare[0]), min(spare[1])) AS spare"),
    )
    keys = shared_keys.join(representatives.hint("shuffle_hash"), "doc_id")
    keys = keys.withColumns(
        {"side": expr("int(key & 1)"), "spare": expr("spare[int(key & 1)]")}
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id", "side").orderBy(desc("frequency"), "key")
    )
    rarest_keys = keys.withColumn("place", frequency_rank).filter("place > spare")
    rarity_score = -F.sum("frequency").over(Window.partitionBy("doc_id")) / col(
        "n_shingles"
    )
    return stage(
        rarest_keys.select(
            "key", "doc_id", "n_shingles", rarity_score.cast("float").alias("oddness")
        )
    )
