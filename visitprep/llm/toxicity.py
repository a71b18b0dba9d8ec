"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The whole model, including the lexicon, is trained on a bounded sample of labelled documents, so it works for any
language the labels cover. The trees are trained on features from out-of-fold lexicons, and calibration uses a fold
held out from the trees, so neither suffers target leakage from memorised words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from visitprep.functions.batches import to_lists
from visitprep.functions.sql import as_column
from visitprep.llm.arrays import text_slices, text_udf
from visitprep.llm.toxic_features import (
    FEATURES,
    FREQUENCY_LEVELS,
    LexiconTerm,
    build_feature_matrix,
    compute_stem_levels,
)
from visitprep.runtime import files
from visitprep.runtime.scratch import checkpoint, stage

MAX_TRAINING_ROWS = 10_000

_NUM_FOLDS = 5
_MAX_CANDIDATES = 2_000
_MAX_TERMS = 300
_ROWS_PER_TRAINING_TASK = 50_000
# Gain, in toxic documents, that a term must exceed at each frequency level. Many rare words occur in a few toxic
# texts by chance, but few are frequent within them.
_LEVEL_THRESHOLDS = np.array([3.5, 2.0, 1.5])
_NON_TOXIC_PENALTY = 2.0
# Weight multiplier for a toxic document each time a selected term covers it. Positive so synonyms are learned too.
_COVERED_DOC_WEIGHT = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated classifier. If the training data lacked a class, every row scores ``base_rate``."""

    lexicon: list[LexiconTerm]
    classifier: PipelineModel | None
    base_rate: float

    def score(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, the probability that the text as a whole is toxic.

        Scores depend only on the text, so duplicates tie. Null is scored as empty text; empty input returns no rows.
        """
        scored_df = self._scored(docs_df, text)
        return scored_df.select(
            col("row").withField("score", col("score")).alias("row")
        ).select("row.*")

    def drop_toxic(
        self, docs_df: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return (
            self._scored(docs_df, text).filter(col("score") < threshold).select("row.*")
        )

    def _scored(self, docs_df: DataFrame, text: str) -> DataFrame:
        row = struct("*").alias("row")
        if self.classifier is None:
            return docs_df.select(row, lit(self.base_rate).alias("score"))
        return self.classifier.transform(
            docs_df.select(
                row, _extract_features(as_column(text), lit(0), [self.lexicon])
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.classifier:
            self.classifier.save(f"{path}/classifier")
        metadata = {
            "lexicon": self.lexicon,
            "base_rate": self.base_rate,
            "trained": self.classifier is not None,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        metadata = files.read_json(spark, f"{path}/model.json")
        classifier = (
            PipelineModel.load(f"{path}/classifier") if metadata["trained"] else None
        )
        return cls(
            [LexiconTerm(*term) for term in metadata["lexicon"]],
            classifier,
            metadata["base_rate"],
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    known_terms: Sequence[LexiconTerm] = (),
    n_trees: int = 20,
) -> ToxicityModel:
    """Train a model on ``docs_df`` (``doc_id``, ``text``) and ``labels_df`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels are ignored. Rows are deduplicated by text, and a text is toxic if any of its labels is 1.

    :param max_rows: maximum number of labelled documents to train on, sampled by the hash of ``doc_id``.
    :param known_terms: lexicon entries to use in addition to the learned ones.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    )
    labelled_df = docs_df.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).join(sampled_labels_df, "doc_id")
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("label").alias("label"))
    sample_df = stage(
        deduplicated_df.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
    )
    counts = {
        (label, fold): n
        for label, fold, n in sample_df.groupBy("label", "fold").count().collect()
    }
    n_rows = sum(counts.values())
    n_toxic = sum(n for (label, _), n in counts.items() if label)
    if n_toxic in (0, n_rows):
        return ToxicityModel(list(known_terms), None, n_toxic / max(n_rows, 1))

    *fold_lexicons, lexicon = (
        [*known_terms, *learned_terms] for learned_terms in _fit_lexicons(sample_df)
    )
    features_df = checkpoint(
        sample_df.select(
            "label", "fold", _extract_features(col("text"), col("fold"), fold_lexicons)
        )
    )
    features_df = features_df.coalesce(math.ceil(n_rows / _ROWS_PER_TRAINING_TASK))
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=3,
        seed=0,
    )
    # Train on the full sample if holding out fold 0 would remove a class.
    can_hold_out = {label for label, fold in counts if fold} == {0, 1}
    gbt_model = gbt.fit(features_df.filter("fold > 0") if can_hold_out else features_df)

    # Anchor the calibration curve with synthetic rows at probability 0 and 1, in case the held-out fold lacks a class.
    anchor_probability = array_to_vector(expr("array(1D - id, double(id))")).alias(
        "probability"
    )
    anchors_df = docs_df.sparkSession.range(0, 2, 1, 1).select(
        col("id").alias("label"), anchor_probability
    )
    calibration_df = (
        gbt_model.transform(features_df.filter("fold = 0"))
        .select("label", "probability")
        .unionByName(anchors_df)
    )
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    ).fit(calibration_df)
    return ToxicityModel(
        lexicon, PipelineModel([gbt_model, calibrator]), n_toxic / n_rows
    )


def _extract_features(
    text: Column, lexicon_index: Column, lexicons: list[list[LexiconTerm]]
) -> Column:
    """Compute each text's feature vector using the lexicon selected by ``lexicon_index``."""

    def toxicity_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        lexicon_indices = lexicon_indices.to_numpy()
        for i in np.unique(lexicon_indices):
            matrix[lexicon_indices == i] = build_feature_matrix(
                texts.filter(lexicon_indices == i), lexicons[i]
            )
        return to_lists(matrix)

    return array_to_vector(
        text_udf(toxicity_features, pa.list_(pa.float64()))(text, lexicon_index)
    ).alias("features")


def _fit_lexicons(sample_df: DataFrame) -> list[list[LexiconTerm]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    candidates = _find_candidate_terms(sample_df)

    def match_candidates(texts: pa.Array) -> pa.Array:
        hits = compute_stem_levels(texts).join(
            candidates, "stem", join_type="inner", use_threads=False
        )
        hits = hits.filter(pc.field("level") >= pc.field("needed")).sort_by("row")
        offsets = np.searchsorted(hits["row"].to_numpy(), np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, hits["candidate"].combine_chunks())

    matches = text_udf(match_candidates, pa.list_(pa.int32()))("text")
    matches_df = sample_df.select(
        "label", "fold", matches.alias("matches"), xxhash64("text").alias("lot")
    )
    table = matches_df.toArrow().sort_by("lot")
    doc_indices = pc.list_parent_indices(table["matches"]).to_numpy()
    candidate_ids = pc.list_flatten(table["matches"]).to_numpy()
    doc_weights = np.where(table["label"].to_numpy() == 1, 1.0, -_NON_TOXIC_PENALTY)
    folds = table["fold"].to_numpy()
    return [
        _select_terms(
            candidates, doc_indices, candidate_ids, doc_weights * (folds != fold)
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _find_candidate_terms(sample_df: DataFrame) -> pa.Table:
    """Return the top (``stem``, ``needed`` level) pairs by toxic minus non-toxic document count, with candidate ids."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                stem_levels = compute_stem_levels(batch["text"][row_slice])
                votes = (
                    2
                    * batch["label"][row_slice].to_numpy()[
                        stem_levels["row"].to_numpy()
                    ]
                    - 1
                )
                grouped = stem_levels.append_column("vote", pa.array(votes)).group_by(
                    ["stem", "level"], use_threads=False
                )
                yield from grouped.aggregate([("vote", "sum")]).to_batches()

    votes_df = sample_df.mapInArrow(
        count_votes, "stem string, level bigint, vote_sum bigint"
    )
    votes_by_level = array(
        *(
            F.sum(when(col("level") >= level, col("vote_sum")))
            for level in range(len(FREQUENCY_LEVELS))
        )
    )
    margins_df = (
        votes_df.groupBy("stem")
        .agg(votes_by_level.alias("leads"))
        .selectExpr("stem", "posexplode(leads) AS (needed, lead)")
    )
    ranked_df = margins_df.filter("lead > 1").orderBy(
        desc("lead"), length("stem").desc(), "stem", "needed"
    )
    candidates = ranked_df.limit(_MAX_CANDIDATES).drop("lead").toArrow()
    return candidates.append_column(
        "candidate", pa.array(np.arange(len(candidates), dtype=np.int32))
    )


def _select_terms(
    candidates: pa.Table,
    doc_indices: np.ndarray,
    candidate_ids: np.ndarray,
    doc_weights: np.ndarray,
) -> list[LexiconTerm]:
    """Greedily select terms by weighted document coverage, excluding prefixes and extensions of selected stems."""
    stems = candidates["stem"].to_pylist()
    levels = candidates["needed"].to_numpy()
    support = np.bincount(candidate_ids, doc_weights[doc_indices], len(stems))
    thresholds, terms = _LEVEL_THRESHOLDS[levels], []
    while stems and len(terms) < _MAX_TERMS:
        gains = (
            np.bincount(candidate_ids, doc_weights[doc_indices], len(stems))
            - thresholds
        )
        best = int(gains.argmax())
        if gains[best] <= 0:
            break
        terms.append(
            LexiconTerm(stems[best], int(levels[best]), math.log1p(support[best]))
        )
        covered_docs = doc_indices[candidate_ids == best]
        doc_weights[covered_docs[doc_weights[covered_docs] > 0]] *= _COVERED_DOC_WEIGHT
        thresholds[
            [
                stem.startswith(stems[best]) or stems[best].startswith(stem)
                for stem in stems
            ]
        ] = np.inf
    return terms
