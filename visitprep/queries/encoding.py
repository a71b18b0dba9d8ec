"""Individual encoders, each fitted on the train split of the raw records, saved, and applied to both splits.

Indicators and PCA scores are returned as arrays. The tables written by their jobs have one column per feature.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from visitprep.functions.sql import literal
from visitprep.jobs.embedding import embed_distinct_texts
from visitprep.jobs.encoding import publish_indicators, publish_scores
from visitprep.jobs.state import fit_on_train, save_state
from visitprep.operators.capping import OutlierCapper
from visitprep.operators.classes import ClassEncoder
from visitprep.operators.embedding import TextEmbedder
from visitprep.operators.encoders import EMBEDDING, WORD_COUNTS
from visitprep.operators.indicators import FLAGS, IndicatorEncoder, IndicatorModel
from visitprep.operators.pca import PrincipalComponents
from visitprep.operators.reshape import feature_columns
from visitprep.operators.scaling import Standardizer
from visitprep.operators.split import SIDE, TRAIN, filter_split
from visitprep.operators.transformer import TransformerEncoder
from visitprep.plans.cleaning import Repairs
from visitprep.plans.conventions import (
    BASELINE_CATEGORIES,
    FREE_TEXT_COLUMNS,
    DEFAULT_FILL_VALUES,
    MEASURES,
    MISSPELT_INDICATORS,
    MULTI_HOT_COLUMNS,
    SESSION_LEVELS,
    parse_duration_minutes,
)
from visitprep.plans.exploration import WIDE_TAIL
from visitprep.plans.features import SCALED, TARGET, ordinal_target
from visitprep.queries.shared import (
    EMBEDDING_DIMENSIONS,
    MINUTES_SQL,
    RECORDS_WITH_SPLITS_SQL,
    union_per_column_sql,
    split_labels_sql,
    lower_sql,
    load_records_and_encoder,
    read_records_with_splits,
    load_word_encoder,
)
from visitprep.runtime.scratch import create_scratch_dir, stage
from visitprep.schema import PATIENT_ID, ROW_ID
from visitprep.sources.tables import read_records, read_table, table_path

_FLAGS_FROM_CANDIDATES = """
known AS (SELECT DISTINCT name FROM candidates WHERE side = 'train'),
found AS (SELECT row_id, list_sort(list(DISTINCT name)) AS flags FROM candidates JOIN known USING (name) GROUP BY 1)
SELECT row_id, side, coalesce(flags, []) AS flags, (SELECT CAST(count(*) AS INT) FROM known) AS width
FROM sided LEFT JOIN found USING (row_id)"""


def _select_sparse_features(model: IndicatorModel, records: DataFrame) -> DataFrame:
    return model.sparse(records).selectExpr(
        ROW_ID, SIDE, FLAGS, f"{model.width} AS width"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex, blood type, nationality and department, dropping the baseline category of each."""
    fill_values = {
        column: DEFAULT_FILL_VALUES[column]
        for column in BASELINE_CATEGORIES
        if column in DEFAULT_FILL_VALUES
    }
    records = read_records_with_splits(spark, data_dir).fillna(fill_values)
    model = publish_indicators(
        IndicatorEncoder(ROW_ID, BASELINE_CATEGORIES),
        records,
        create_scratch_dir(spark, "one-hot"),
    )
    return _select_sparse_features(model, records)


_CATEGORIES = union_per_column_sql(
    "SELECT row_id, side, '{c}_' || {c} AS name FROM sided WHERE {c} <> 'diğer'",
    ("sex", "blood_type", "department"),
)
ONE_HOT_SQL = f"""
WITH sided AS {RECORDS_WITH_SPLITS_SQL}, candidates AS (
    {_CATEGORIES} UNION ALL
    SELECT row_id, side, 'nationality_' || coalesce(nationality, 'nan')
    FROM sided WHERE nationality IS DISTINCT FROM 'Tokelau'
), {_FLAGS_FROM_CANDIDATES}"""


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode the allergy and condition lists, with one indicator per label."""
    records = read_records_with_splits(spark, data_dir)
    encoder = IndicatorEncoder(ROW_ID, label_lists=MULTI_HOT_COLUMNS)
    return _select_sparse_features(
        publish_indicators(encoder, records, create_scratch_dir(spark, "multi-hot")),
        records,
    )


_LABELS = union_per_column_sql(
    f"SELECT row_id, side, '{{c}}_' || unnest({split_labels_sql('{c}')}) AS name FROM sided",
    MULTI_HOT_COLUMNS,
)
MULTI_HOT_SQL = f"WITH sided AS {RECORDS_WITH_SPLITS_SQL}, candidates AS ({_LABELS}), {_FLAGS_FROM_CANDIDATES}"


def merge_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two known misspellings into their canonical indicators; a record with both spellings gets 2."""
    records = read_records_with_splits(spark, data_dir)
    model = IndicatorEncoder(ROW_ID, label_lists=MULTI_HOT_COLUMNS).fit(
        filter_split(records, TRAIN)
    )
    count_exprs = [
        f"size(filter({FLAGS}, flag -> flag = {literal(name)})) AS {name}"
        for name in MISSPELT_INDICATORS.values()
    ]
    return _select_sparse_features(
        model.merged(MISSPELT_INDICATORS), records
    ).selectExpr(ROW_ID, *count_exprs, "width")


MERGE_INDICATORS_SQL = f"""
WITH merged AS (
    SELECT row_id, list_transform(flags, lambda name: coalesce(MAP {MISSPELT_INDICATORS}[name], name)) AS flags
    FROM ({MULTI_HOT_SQL})
)
SELECT row_id,
    CAST(len(list_filter(flags, lambda name: name = 'allergies_voltaren')) AS INT) AS allergies_voltaren,
    CAST(len(list_filter(flags, lambda name: name = 'conditions_hipotirodizm')) AS INT) AS conditions_hipotirodizm,
    (SELECT CAST(count(DISTINCT name) AS INT) FROM (SELECT unnest(flags) AS name FROM merged)) AS width
FROM merged"""


def ordinal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the course length as its index in ``SESSION_LEVELS``."""
    return read_records(spark, data_dir).select(
        ROW_ID, "sessions", ordinal_target().alias(TARGET)
    )


ORDINAL_MAP_SQL = f"""
SELECT row_id, sessions, list_position({list(SESSION_LEVELS)}, sessions) - 1 AS target FROM treatment_records"""


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the course length using the classes of the train split, in lexicographic order."""
    records = read_records_with_splits(spark, data_dir).select(ROW_ID, SIDE, "sessions")
    model = fit_on_train(
        ClassEncoder("sessions", TARGET, ROW_ID),
        records,
        create_scratch_dir(spark, "state"),
    )
    return model.transform(records)


LABEL_ENCODE_SQL = f"""
WITH named AS (SELECT *, coalesce(sessions, 'nan') AS name FROM {RECORDS_WITH_SPLITS_SQL})
SELECT row_id, side, sessions, target FROM named LEFT JOIN (
    SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INT) AS target
    FROM named WHERE side = 'train' GROUP BY name
) USING (name)"""


def feature_target_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's split, features and ``target`` (course length). Features exclude columns named after it."""
    records = read_records_with_splits(spark, data_dir)
    features = feature_columns(records.drop(ROW_ID, SIDE, PATIENT_ID), "sessions")
    return records.select(ROW_ID, SIDE, *features, col("sessions").alias(TARGET))


FEATURE_TARGET_SPLIT_SQL = f"""
SELECT row_id, side, * EXCLUDE (row_id, side, patient_id, sessions), sessions AS target FROM {RECORDS_WITH_SPLITS_SQL}"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize age and minutes using the mean and standard deviation of the train split."""
    records = read_records_with_splits(spark, data_dir).withColumn(
        "minutes", parse_duration_minutes()
    )
    model = fit_on_train(
        Standardizer(MEASURES), records, create_scratch_dir(spark, "state")
    )
    return model.transform(records).select(ROW_ID, SIDE, *SCALED)


_SCALED = """({0} - avg({0}) FILTER (side = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (side = 'train') OVER (), 0), 1) AS {0}_scaled"""
STANDARD_SCALE_SQL = f"""
SELECT row_id, side, {_SCALED.format("age")}, {_SCALED.format("minutes")}
FROM (SELECT *, {MINUTES_SQL} AS minutes FROM {RECORDS_WITH_SPLITS_SQL})"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip age and minutes in the cleaned records to the wide outlier fences of the cleaned train split."""
    records = read_records_with_splits(spark, data_dir)
    cleaned = stage(
        Repairs.learn(records).clean(records).select(ROW_ID, SIDE, *MEASURES)
    )
    model = fit_on_train(
        OutlierCapper(MEASURES, WIDE_TAIL), cleaned, create_scratch_dir(spark, "state")
    )
    return model.transform(cleaned).drop(*MEASURES)


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each record's diagnoses as the mean of its in-vocabulary word vectors, and include the word counts."""
    records = read_records(spark, data_dir).select(ROW_ID, "diagnoses")
    output_expr = expr(f"struct({WORD_COUNTS}.*, {EMBEDDING} AS embedding)")
    return (
        load_word_encoder(spark, data_dir)
        .embed(records, {"diagnoses": output_expr}, ROW_ID)
        .select(ROW_ID, "diagnoses.*")
    )


EMBED_TEXT_SQL = rf"""
WITH texts AS (SELECT DISTINCT coalesce(diagnoses, '') AS text FROM treatment_records),
words AS (SELECT text, unnest(regexp_extract_all({lower_sql("text")}, '[\pL\pN_]+') || [NULL]) AS word FROM texts),
known AS (
    SELECT * FROM word_vectors
    WHERE len(embedding) = {EMBEDDING_DIMENSIONS} AND len(list_filter(embedding, lambda x: isfinite(x))) = {EMBEDDING_DIMENSIONS}
)
SELECT row_id, n_words, n_known, pooled AS embedding FROM treatment_records JOIN (
    SELECT text, CAST(count(word) AS INT) AS n_words, CAST(count(embedding) AS INT) AS n_known,
        [{", ".join(f"coalesce(avg(embedding[{index + 1}]), 0)" for index in range(EMBEDDING_DIMENSIONS))}] AS pooled
    FROM words LEFT JOIN known USING (word) GROUP BY text
) ON text = coalesce(diagnoses, '')"""


def embed_text_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct diagnosis, treatment and site text in 768 dimensions using the model in ``encoder_files``."""
    encoder = TransformerEncoder(table_path(data_dir, "encoder_files"))
    return embed_distinct_texts(read_records(spark, data_dir), encoder)


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the complete vectors in the ``embeddings`` table onto their top 15 principal components."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = PrincipalComponents("embedding", "scores", EMBEDDING_DIMENSIONS).fit(
        vectors
    )
    save_state(spark, model, create_scratch_dir(spark, "state"))
    return model.transform(vectors)


def embed_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed diagnoses, treatment and sites, then reduce each to 15 scores with PCA fitted on the train split."""
    records, embedder = _records_and_embedder(spark, data_dir)
    return publish_scores(embedder, records, create_scratch_dir(spark, "scores"))


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components fitted for each free-text column, with their explained variance."""
    records, embedder = _records_and_embedder(spark, data_dir)
    return embedder.fit(filter_split(records, TRAIN)).components(spark)


def _records_and_embedder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TextEmbedder]:
    records, encoder = load_records_and_encoder(spark, data_dir)
    return records, TextEmbedder(encoder, FREE_TEXT_COLUMNS, ROW_ID)
