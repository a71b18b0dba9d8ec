"""Load a SentencePiece model as a table and segment words with a relational query over it."""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    first,
    length,
    when,
)
from sentencepiece import sentencepiece_model_pb2

from visitprep.runtime.local import create_small_dataframe

# SentencePiece's whitespace marker. The lattice uses plain spaces instead.
SPACE_MARK = "▁"

# Subtracted from the lowest piece score to score an unknown character in a unigram model.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode and decode with a trained unigram or BPE model.

    :param pieces: text, id and score of each normal piece.
    :param surfaces: the bytes that each id decodes to.
    :param byte_ids: the 256 byte-fallback ids used to encode unknown characters; empty if the model has none.
    :param normalizer: the serialised model if it normalises text beyond adding a leading space, otherwise empty.
    """

    pieces: list[tuple[str, int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    merges_pairs: bool
    adds_space: bool
    normalizer: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. The file only needs to exist on the submitting machine."""
        serialised = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        piece_types = model.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that put spaces before words are supported"
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        pieces = []
        surfaces = [b""] * len(model.pieces)
        byte_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                pieces.append(
                    (piece.piece.replace(SPACE_MARK, " "), piece_id, piece.score)
                )
                surfaces[piece_id] = pieces[-1][0].encode()
            elif piece.type == piece_types.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                byte_ids[surfaces[piece_id]] = piece_id
            elif piece.type == piece_types.UNKNOWN:
                surfaces[piece_id] = trainer_spec.unk_surface.encode()
        return cls(
            pieces,
            surfaces,
            byte_ids=[piece_id for _, piece_id in sorted(byte_ids.items())],
            unknown_id=trainer_spec.unk_id,
            merges_pairs=trainer_spec.model_type == trainer_spec.BPE,
            adds_space=normalizer_spec.add_dummy_prefix,
            normalizer=(
                serialised
                if normalizer_spec.precompiled_charsmap
                or normalizer_spec.remove_extra_whitespaces
                else b""
            ),
        )

    @property
    def longest_piece(self) -> int:
        return max(len(text) for text, _, _ in self.pieces)

    def table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.pieces, "piece string, id int, score float"
        )


def segment_words(
    words: DataFrame, model: PieceModel, keys: Sequence[str] = ("word",)
) -> DataFrame:
    """Add the piece ``ids`` of each non-empty ``word``. ``keys`` must uniquely identify a row and include ``word``.

    Every substring up to the maximum piece length is joined to the piece table, matches are grouped by word into
    lattice edges, and a Viterbi pass finds the best path. Input already partitioned by ``keys`` is not shuffled.
    """
    passthrough_cols = [name for name in words.columns if name not in keys]
    substrings = (
        words.withColumn("n_chars", length("word"))
        .withColumn("start", expr("explode(sequence(0, n_chars - 1))"))
        .withColumn(
            "stop",
            expr(
                f"explode(sequence(start + 1, least(start + {model.longest_piece}, n_chars)))"
            ),
        )
        .withColumn("piece", expr("substr(word, start + 1, stop - start)"))
    )
    # Keep single characters as edges even when they are out of vocabulary, so that every word has a path.
    joined_df = substrings.join(
        broadcast(model.table(words.sparkSession)), "piece", "left"
    )
    edges = joined_df.filter("id IS NOT NULL OR stop = start + 1")
    unknown_score = min(score for _, _, score in model.pieces) - _UNKNOWN_PENALTY
    cost_sql = f"-coalesce(score, float({unknown_score!r}D))"
    edge = expr(f"struct({cost_sql} AS cost, stop, stop - start AS width, id) AS edge")
    first_edge_values = [
        when(col("stop") == 1, col(name)).alias(name) for name in passthrough_cols
    ]
    lattices = (
        edges.select(*keys, edge, *first_edge_values)
        .groupBy(*keys)
        .agg(
            collect_list("edge").alias("edges"),
            *(first(name, ignorenulls=True).alias(name) for name in passthrough_cols),
        )
    )
    best_path_sql = _viterbi_sql(
        _BPE_MERGE_SQL if model.merges_pairs else "edges", model
    )
    return lattices.select(*keys, *passthrough_cols, expr(best_path_sql).alias("ids"))


# BPE scores are merge priorities rather than additive weights, so the lattice is first filtered to the edges that
# remain after merging. The accumulator holds one flag per position marking whether a piece starts there. Edges are
# processed in cost order, and an edge merges the pieces it spans if there are exactly two.
_BPE_MERGE_SQL = """
aggregate(
    sort_array(filter(edges, e -> e.width > 1)),
    repeat('1', length(word) + 1),
    (cuts, e) -> if(
        substr(cuts, e.stop + 1, 1) = '1'
            AND substr(cuts, e.stop - e.width + 1, 1) = '1'
            AND replace(substr(cuts, e.stop - e.width + 2, e.width - 1), '0') = '1',
        overlay(cuts PLACING repeat('0', e.width - 1) FROM e.stop - e.width + 2),
        cuts
    ),
    cuts -> filter(
        edges,
        e -> substr(cuts, e.stop - e.width + 1, 1) = '1' AND locate('1', cuts, e.stop - e.width + 2) = e.stop + 1
    )
)
"""


def _viterbi_sql(edges_sql: str, model: PieceModel) -> str:
    """Build SQL for the piece ids on the lowest-cost path. Ties at a position go to the longer last piece.

    Edges are processed by end position. The accumulator holds the best path to each recent position, latest first.
    """
    unknown_ids_sql = f"array({model.unknown_id})"
    if model.byte_ids:
        hex_bytes_sql = "regexp_extract_all(hex(substr(word, e.stop, 1)), '..', 0)"
        byte_ids = ", ".join(map(str, model.byte_ids))
        unknown_ids_sql = f"transform({hex_bytes_sql}, octet -> array({byte_ids})[int(conv(octet, 16, 10))])"
    extended_path_sql = f"""array(named_struct(
        'stop', e.stop, 'cost', p.cost + e.cost, 'ids', concat(p.ids, if(e.id IS NULL, {unknown_ids_sql}, array(e.id)))
    ))"""
    return f"""
    aggregate(
        sort_array(transform(
            {edges_sql}, e -> struct(e.stop AS stop, e.stop - e.width AS start, e.cost AS cost, e.id AS id)
        )),
        array(named_struct('stop', 0, 'cost', float(0), 'ids', CAST(array() AS array<int>))),
        (paths, e) -> transform(
            filter(paths, p -> p.stop = e.start),
            p -> CASE
                WHEN paths[0].stop < e.stop THEN concat({extended_path_sql}, slice(paths, 1, {model.longest_piece}))
                WHEN p.cost + e.cost < paths[0].cost THEN concat({extended_path_sql}, slice(paths, 2, {model.longest_piece}))
                ELSE paths
            END
        )[0],
        paths -> paths[0].ids
    )
    """
