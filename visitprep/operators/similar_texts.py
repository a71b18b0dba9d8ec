"""Exact string similarity join that avoids an all-pairs comparison.

Scores are defined in :mod:`visitprep.functions.similarity`. For texts of lengths ``m`` and ``n``, the threshold bounds
the deletions and insertions allowed to turn the first into the second. If the first is split into one more segment
than the total allowed edits, some segment is unchanged and preceded by exactly as many edits as segments (Li, Deng,
Wang and Feng, "Pass-Join", 2011). One side is therefore split into *segments*, the other generates *probes*
(substrings at the positions such a segment could shift to), and the two are equi-joined on a *bucket* key of lengths,
segment index and segment text. A character bitmask filter in the join prunes most candidates, and the rest are
verified exactly. Long texts would need too many probes and are handled by :mod:`visitprep.operators.long_texts`.

Inputs are materialized tables with ``scope``, a unique ``id``, and a non-empty ``text`` that is distinct within its
scope. Only texts in the same scope are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, pmod, xxhash64

from visitprep.functions.similarity import is_similar
from visitprep.operators.components import connected_components, replace_with_roots
from visitprep.operators.impute import group_modes
from visitprep.operators.joins import lookup_join
from visitprep.operators.long_texts import LONG_TEXT, find_long_text_pairs
from visitprep.runtime.limits import HOT_BUCKET_THRESHOLD
from visitprep.runtime.parallel import ensure_min_partitions
from visitprep.runtime.scratch import Measured, checkpoint, measure

_BUCKET = ["scope", "m", "n", "piece_no", "piece"]
_PIECE_START = "int(piece_no * bigint(m) DIV pieces)"
_PIECE_SIZE = (
    f"if(is_cut, int((piece_no + 1) * bigint(m) DIV pieces) - {_PIECE_START}, 0)"
)
_FIRST_ADMITTED = 2
_GROWTH = 32


def similar_pairs(
    texts: DataFrame, other_texts: DataFrame, threshold: int
) -> DataFrame:
    """Return all similar pairs as ``id``, ``text``, ``other_id`` and ``other_text``."""
    probes, segments = _build_probes_and_segments(
        texts, other_texts, threshold, only_shorter=False
    )
    pairs = _verified(lookup_join(probes, segments, _BUCKET, "id", "inner"), threshold)
    return (
        pairs.union(find_long_text_pairs(texts, other_texts, threshold, spanning=False))
        if _has_long_texts(other_texts)
        else pairs
    )


def similarity_links(texts: DataFrame, threshold: int) -> DataFrame:
    """Return edges ``a``, ``b`` (bigint ids) with the same connected components as the full similarity graph."""
    edges = _short_text_links(texts, threshold)
    if not _has_long_texts(texts):
        return edges
    pairs = find_long_text_pairs(texts, texts, threshold, spanning=True).filter(
        "id <> other_id"
    )
    return edges.union(pairs.select("id", "other_id"))


def _has_long_texts(texts: DataFrame) -> bool:
    return texts.selectExpr(f"count_if(length(text) >= {LONG_TEXT}) > 0").first()[0]


def _short_text_links(texts: DataFrame, threshold: int) -> DataFrame:
    """Return the similarity edges between texts shorter than ``LONG_TEXT``.

    A large cluster of near duplicates would produce a quadratic number of pairs. Segments in hot buckets are therefore
    joined in passes, starting with about two per bucket and growing geometrically until all are processed. Texts
    connected in an earlier pass are not compared again, and a dense cluster is connected within the first few passes.
    """
    probes, segments = _build_probes_and_segments(
        texts, texts, threshold, only_shorter=True
    )
    bucket_sizes = segments.frame.groupBy(*_BUCKET).agg(count("*").alias("size"))
    max_size, weighted_mean_size = bucket_sizes.selectExpr(
        "max(size)", "coalesce(sum(pow(size, 2)) / sum(size), 0)"
    ).first()

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verified(candidates, threshold).selectExpr("id AS a", "other_id AS b")

    if weighted_mean_size <= HOT_BUCKET_THRESHOLD.of(texts.sparkSession):
        return build_edges(
            lookup_join(probes, segments, _BUCKET, "id", "inner").filter(
                "n < m OR id < other_id"
            )
        )

    slot = pmod(xxhash64("other_id", *_BUCKET), "size")
    slotted_segments = checkpoint(
        lookup_join(
            segments.frame, measure(bucket_sizes), _BUCKET, "other_id"
        ).withColumn("turn", slot)
    )
    slot_limit = _FIRST_ADMITTED
    edges = build_edges(
        lookup_join(
            probes,
            measure(slotted_segments.filter(f"turn < {slot_limit}")),
            _BUCKET,
            "id",
            "inner",
        )
    )
    while slot_limit < max_size:
        components = measure(connected_components(edges))
        batch = slotted_segments.filter(
            f"turn >= {slot_limit} AND turn < {slot_limit * _GROWTH}"
        )
        edges = build_edges(
            _cross_component_candidates(probes, batch, components)
        ).union(components.frame)
        slot_limit *= _GROWTH
    return edges


def _cross_component_candidates(
    probes: DataFrame, segments: DataFrame, components: Measured
) -> DataFrame:
    """Return the candidate pairs whose texts belong to different connected components.

    The largest component in each bucket gets its own sub-bucket, which probes from that component skip.
    """

    def add_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        return replace_with_roots(
            df.withColumn(output_col, col(node_col)),
            output_col,
            components,
            spread_by="piece",
        )

    segments = checkpoint(add_component(segments, "other_id", "other_family"))
    largest_components = measure(
        group_modes(segments, _BUCKET, "other_family").select(*_BUCKET, "mode")
    )
    keyed_segments = lookup_join(
        segments, largest_components, _BUCKET, "other_id"
    ).withColumn("is_leading", expr("other_family = mode"))
    keyed_probes = lookup_join(
        add_component(probes, "id", "family"),
        largest_components,
        _BUCKET,
        "id",
        "inner",
    ).withColumn(
        "is_leading",
        expr("explode(if(family = mode, array(false), array(false, true)))"),
    )
    joined = lookup_join(
        keyed_probes,
        measure(keyed_segments.drop("mode")),
        [*_BUCKET, "is_leading"],
        "id",
        "inner",
    )
    return joined.filter("family <> other_family")


def _verified(candidates: DataFrame, threshold: int) -> DataFrame:
    prefiltered = candidates.filter(
        "bit_count(other_once & ~once) + bit_count(other_twice & ~twice) <= may_lose AND "
        "bit_count(once & ~other_once) + bit_count(twice & ~other_twice) <= may_gain"
    )
    pairs = prefiltered.select("id", "text", "other_id", "other_text").distinct()
    return pairs.filter(is_similar("other_text", "text", threshold))


def _build_probes_and_segments(
    probing: DataFrame, indexed: DataFrame, threshold: int, only_shorter: bool
) -> tuple[DataFrame, Measured]:
    if not 0 < threshold <= 100:
        raise ValueError(
            f"the threshold must be above 0 and at most 100, not {threshold}"
        )
    lengths = measure(_length_pairs(probing, indexed, threshold, only_shorter))
    probes = (
        _join_candidate_lengths(probing, "n", lengths)
        .selectExpr("*", "explode(sequence(0, if(is_cut, may_lose, 0))) AS lost")
        .selectExpr("*", "explode(sequence(0, if(is_cut, may_gain, 0))) AS gained")
        .selectExpr("*", "lost + gained AS piece_no")
        .selectExpr(
            "*",
            f"substring(text, {_PIECE_START} + gained - lost + 1, {_PIECE_SIZE}) AS piece",
        )
    )
    segments = (
        _join_candidate_lengths(indexed, "m", lengths)
        .selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece_no")
        .selectExpr("*", f"substring(text, {_PIECE_START} + 1, {_PIECE_SIZE}) AS piece")
        .selectExpr(
            *_BUCKET,
            *(f"{name} AS other_{name}" for name in ("id", "text", "once", "twice")),
        )
    )
    return probes, measure(segments)


def _length_pairs(
    probing: DataFrame, indexed: DataFrame, threshold: int, only_shorter: bool
) -> DataFrame:
    """Compute the edit limits and segment count for each observed pair of lengths ``m``, ``n`` that can match.

    A text needs one probe per combination of deletion and insertion counts. If it has fewer candidates than that, it
    joins to all of them through a single empty segment instead.
    """
    max_length = "m" if only_shorter else f"int(m * {200 - threshold}L DIV {threshold})"
    min_length = f"int(ceil(m * {threshold}L / {200 - threshold}))"
    min_lcs_length = f"int(ceil((m + n) * {threshold}L / 200))"
    return (
        indexed.filter(f"length(text) < {LONG_TEXT}")
        .groupBy("scope", expr("length(text) AS m"))
        .agg(expr("count(*) AS partners"))
        .selectExpr("*", f"explode(sequence({min_length}, {max_length})) AS n")
        .join(
            probing.selectExpr("scope", "length(text) AS n").distinct(), ["scope", "n"]
        )
        .selectExpr(
            "*",
            f"m - {min_lcs_length} AS may_lose",
            f"n - {min_lcs_length} AS may_gain",
        )
        .selectExpr(
            "*",
            "partners > (may_lose + 1L) * (may_gain + 1) AND may_lose + may_gain < m AS is_cut",
        )
        .selectExpr("*", "if(is_cut, may_lose + may_gain + 1, 1) AS pieces")
        .drop("partners")
    )


def _join_candidate_lengths(
    texts: DataFrame, length_col: str, lengths: Measured
) -> DataFrame:
    """Return one row per text and candidate length, with bitmasks of characters seen at least ``once`` and ``twice``.

    Characters can collide on the same bit, which can only overestimate similarity.
    """
    char_masks = (
        "aggregate(transform(split(text, ''), letter -> shiftleft(1L, ascii(letter) % 63)), "
        "named_struct('once', 0L, 'twice', 0L), "
        "(seen, bit) -> named_struct('once', seen.once | bit, 'twice', seen.twice | (seen.once & bit)))"
    )
    texts_with_masks = ensure_min_partitions(texts, "id").selectExpr(
        "scope",
        "id",
        "text",
        f"length(text) AS {length_col}",
        f"inline(array({char_masks}))",
    )
    return lookup_join(texts_with_masks, lengths, ["scope", length_col], "id", "inner")
