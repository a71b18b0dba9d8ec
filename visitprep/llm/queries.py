"""Queries that run each corpus operator on a full table in a data directory, with DuckDB SQL reference versions."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, sha2, size

from visitprep.llm.decontamination import Decontaminator
from visitprep.llm.jaccard import JaccardJoin
from visitprep.llm.language import fit_languages
from visitprep.llm.licenses import scan_licenses
from visitprep.llm.line_dedup import dedup_lines
from visitprep.llm.neighbours import GraphIndex
from visitprep.llm.page_archive import archive_pages, read_page_records
from visitprep.llm.piece_lattice import PieceModel
from visitprep.llm.sharding import assign_shards
from visitprep.llm.tokenization import encode
from visitprep.llm.toxicity import ToxicityModel, fit_toxicity
from visitprep.runtime.scratch import create_scratch_dir
from visitprep.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _id_hash_bucket(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_buckets


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out 20%."""
    train_labels = read_table(spark, data_dir, "labels").filter(_id_hash_bucket(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def with_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, repeatable: bool = False
) -> DataFrame:
    """Replace ``text`` with its piece ``ids``, whether decoding them restores it (``round_trip``), and ``n_tokens``."""
    model = PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    encoded = encode(docs, model, round_trip="round_trip", repeatable=repeatable)
    return encoded.withColumn("n_tokens", array_size("ids").cast("bigint")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at a 0.5 threshold, and holdout flag."""
    scored = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_id_hash_bucket(5) == 0).alias("held_out"), "score", predicted
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and items matched; flag overlap of 5% or more."""
    overlap_df = Decontaminator(read_table(spark, data_dir, "benchmark")).scan(
        read_table(spark, data_dir, "documents")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM docs)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS found
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word
        FROM doc_windows JOIN item_windows USING (width, phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids decode to the original text."""
    return with_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        repeatable=True,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus, and flag low-margin predictions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _id_hash_bucket(4) == 2
    return (
        fit_languages(docs.filter(~held_out))
        .identify(docs.drop("lang"))
        .select(
            "doc_id",
            held_out.alias("held_out"),
            col("best_language").alias("lang_pred"),
            "score",
            "margin",
            (col("language") != col("best_language")).alias("rejected"),
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC with deduplicated payloads, then read back and return the record metadata."""
    archive_dir = create_scratch_dir(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_page_records(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their locations, and the most restrictive usage among them."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM docs
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, target FROM reach JOIN links ON other = source
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line in the document with the smallest id.

    Returns each document's line count, dropped line count, and the SHA-256 of its remaining text.
    """
    deduplicated_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes, co-locating identical texts. Null text counts as empty."""
    doc_metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "unhex(md5(coalesce(text, ''))) AS digest",
    )
    return assign_shards(doc_metadata, 8, size="size", group="digest").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
