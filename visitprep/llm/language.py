"""Compression-based language identification.

Text compresses best with a dictionary built from the same language. Each language gets a Zstandard raw-content
dictionary sampled from labelled documents, and a text is assigned the language with the smallest compressed size.
Long texts are compressed in independent frames; otherwise, after a few pages, matches against the text itself would
outweigh the dictionary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, row_number

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import text_udf, encode_utf8, make_translation_table
from visitprep.llm.frames import expand_struct
from visitprep.runtime.local import create_small_dataframe

UNDETERMINED = "und"

_FRAME_BYTES = 2048
_OVERSAMPLING_FACTOR = 2
_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)
_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("best_language", pa.string()),
        ("margin", pa.float64()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Raw compression dictionaries keyed by language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]

    def identify(
        self,
        docs: DataFrame,
        text: str = "text",
        min_margin: float = 0.01,
        min_bytes: int = 2,
    ) -> DataFrame:
        """Compress each full text with every dictionary and add or overwrite the prediction columns.

        - ``best_language``: the language with the smallest compressed size; ties go to the more common language.
        - ``margin``: the fraction of bytes saved relative to the runner-up (1 if there is only one language).
        - ``language``: ``best_language``, or ``und`` if the margin is below ``min_margin`` or fewer than ``min_bytes``
          bytes are saved.
        - ``score``: the best language's normalized weight, from 0 to 1, where each extra byte halves a weight.

        Null text, text without letters and any text scored by an empty model get ``und`` with zero margin and score.
        Duplicate rows get identical predictions, and empty input returns no rows.
        """
        dictionaries_bc = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        compressors: list[zstandard.ZstdCompressor] = []

        def identify_language(texts: pa.Array) -> pa.Array:
            if not compressors:
                compressors.extend(
                    map(_build_compressor, dictionaries_bc.value.values())
                )
            languages = list(dictionaries_bc.value)
            has_letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
            predictions = [
                (
                    _select_language(
                        languages,
                        _compressed_sizes(frames, compressors),
                        min_margin,
                        min_bytes,
                    )
                    if languages and has_letter
                    else (UNDETERMINED, UNDETERMINED, 0.0, 0.0)
                )
                for frames, has_letter in zip(_iter_text_frames(texts), has_letter_mask)
            ]
            return pa.array(predictions, _PREDICTION_TYPE)

        return expand_struct(
            docs, text_udf(identify_language, _PREDICTION_TYPE)(as_column(text))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(rank, *entry) for rank, entry in enumerate(self.dictionaries.items())]
        create_small_dataframe(
            spark, rows, "place int, language string, content binary"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        return cls(
            {
                language: bytes(content)
                for _, language, content in sorted(spark.read.parquet(path).collect())
            }
        )


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    excerpts: int = 800,
    excerpt_chars: int = 600,
    max_languages: int = 250,
) -> LanguageModel:
    """Build one dictionary per label from a bounded sample. Rows with a null label or no letters are ignored.

    :param excerpts: maximum number of documents sampled per language, selected by text hash. Duplicates count once.
    :param excerpt_chars: number of characters taken from each document, at an offset derived from its hash.
    :param max_languages: maximum number of distinct labels; exceeding it raises ``ValueError``. This bounds the model
        size at ``excerpts * excerpt_chars * max_languages``.
    """
    labelled = docs.select(
        as_column(label).cast("string").alias("label"), as_column(text).alias("text")
    )
    labelled = labelled.filter("label IS NOT NULL")
    label_counts = (
        labelled.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"column {label} holds more than {max_languages} languages")

    # Downsample each language to about twice its sample size before the shuffle to avoid skew from a dominant one.
    sample_fractions = [
        (language, _OVERSAMPLING_FACTOR * excerpts / count)
        for language, count in label_counts
    ]
    with_fractions = labelled.join(
        broadcast(
            create_small_dataframe(
                docs.sparkSession, sample_fractions, "label string, chance double"
            )
        ),
        "label",
    )
    downsampled = with_fractions.filter(
        f"crc32(binary(text)) < chance * {1 << 32}"
    ).filter(col("text").rlike(r"\p{L}"))
    start_expr = (
        f"int(pmod(hash(text), greatest(length(text) - {excerpt_chars}, 1))) + 1"
    )
    candidate_excerpts = downsampled.selectExpr(
        "label",
        "xxhash64(text) AS lot",
        f"substr(text, {start_expr}, {excerpt_chars}) AS text",
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    sample = (
        candidate_excerpts.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= excerpts)
        .toArrow()
        .sort_by("lot")
    )
    dictionaries = {}
    for language, _ in label_counts:
        language_texts = sample.filter(pc.field("label") == language)["text"]
        if len(language_texts):
            dictionaries[language] = b"".join(
                dict.fromkeys(map(b"".join, _iter_text_frames(language_texts)))
            )
    return LanguageModel(dictionaries)


def _iter_text_frames(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    """Split each text into frames, each normalized to its distinct lowercase words separated by single spaces.

    Formatting, digits, punctuation and repetition carry little information about the language.
    """
    for text in encode_utf8(pc.utf8_lower(texts)):
        chunks = (
            text[start : start + _FRAME_BYTES]
            for start in range(0, len(text), _FRAME_BYTES)
        )
        yield [
            b" ".join(
                [b"", *dict.fromkeys(chunk.translate(_TRANSLATION_TABLE).split()), b""]
            )
            for chunk in chunks
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Four-byte matches carry most of the signal in short texts, but the fast preset compression levels skip them.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=1,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    frames: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    return [
        sum(len(compressor.compress(frame)) for frame in frames)
        for compressor in compressors
    ]


def _select_language(
    languages: list[str], sizes: list[int], min_margin: float, min_bytes: int
) -> tuple[str, str, float, float]:
    best_size, *other_sizes = sorted(sizes)
    best_language = languages[sizes.index(best_size)]
    if not other_sizes:
        return best_language, best_language, 1.0, 1.0
    bytes_saved = other_sizes[0] - best_size
    margin = bytes_saved / other_sizes[0]
    score = 1 / float(np.exp2(best_size - np.array(sizes)).sum())
    return (
        (
            best_language
            if margin >= min_margin and bytes_saved >= min_bytes
            else UNDETERMINED
        ),
        best_language,
        margin,
        score,
    )
