"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into *words* at boundaries that no model piece can span, so words can be segmented
independently. Only distinct words go through the lattice (see ``piece_lattice``). No step creates a row per word
occurrence or broadcasts anything but the model:

1. Consecutive rows are grouped into *blocks*, and each block emits requests for its distinct words.
2. The requests are grouped by word, and each word is segmented once per group.
3. The responses are shuffled to the same task as the block's compressed rows, which concatenates the token ids.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StructField,
    StructType,
)

from visitprep.functions.sql import as_column
from visitprep.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    run_start_mask,
    slices_by_size,
    text_slices,
    encode_utf8,
)
from visitprep.llm.piece_lattice import SPACE_MARK, PieceModel, segment_words
from visitprep.runtime.limits import shuffle_partitions
from visitprep.runtime.scratch import stage

BLOCK_BYTES = 32 << 20
MAX_WORD_BYTES = 4096

# Words are grouped within regions of this many input partitions, which bounds skew from words found in every block.
_PARTITIONS_PER_REGION = 256
_NUM_BUCKETS = 1024
_PARTS_PER_BATCH = 6
_RESPONSE_BATCH_SIZE = 500_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class _DictionaryEncodedPart(NamedTuple):
    """A part's distinct words as block-level codes, each occurrence's index into them, and each text's start offset."""

    numbers: np.ndarray
    occurrences: np.ndarray
    offsets: np.ndarray


def encode(
    docs_df: DataFrame,
    model: PieceModel,
    text: str = "text",
    output: str = "ids",
    round_trip: str | None = None,
    repeatable: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text in full and append its token ids as ``output``, dropping any existing column of that name.

    The ids match SentencePiece, except for runs longer than ``MAX_WORD_BYTES`` bytes with no safe split point, such as
    one repeated letter. These are segmented in chunks of that length and still decode exactly. Null text returns null
    and empty text returns no ids. Duplicate rows are preserved; empty input returns no rows.

    Each task holds a block in memory alongside its Arrow batches, so a small batch size is set if the session has none.

    :param round_trip: name of an optional extra column indicating whether the ids decode to the original text.
    :param repeatable: whether ``docs_df`` returns the same rows in the same order on every read, like a stored table.
        It is read twice, so it is staged first if not. Setting this incorrectly raises an error, never wrong ids.
    :param block_bytes: size of the rows a task buffers at once. Larger blocks send fewer duplicate word requests.
    """
    new_columns = {output: ArrayType(IntegerType())} | (
        {round_trip: BooleanType()} if round_trip else {}
    )
    spark = docs_df.sparkSession
    column_names = docs_df.drop(*new_columns).columns
    decode_ids = _build_decoder(model)
    docs_df = docs_df.drop(*new_columns).toDF(
        *(f"column{i}" for i in range(len(column_names)))
    )
    docs_df = docs_df if repeatable else stage(docs_df)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    broadcast_config = spark.sparkContext.broadcast(
        (_mergeable_byte_pairs(model), model.adds_space, model.normalizer)
    )
    text_index = [name.lower() for name in column_names].index(text.lower())
    merged_unknown_id = None if model.byte_ids else model.unknown_id

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, parts in _iter_blocks(batches, text_index, block_bytes):
            words = _distinct_words(
                part_words.dictionary
                for part_words, _ in _pretokenize_parts(
                    (part[text_index] for part in parts), *broadcast_config.value
                )
            )
            order, buckets = _argsort_by_bucket(words)
            bucket_starts = np.flatnonzero(run_start_mask(buckets)).astype(np.int32)
            bucket_words = pa.ListArray.from_arrays(
                np.append(bucket_starts, len(words)),
                words.take(order).view(pa.string()),
            )
            columns = {
                "bucket": buckets[bucket_starts],
                "first": bucket_starts,
                "words": bucket_words,
            }
            yield pa.record_batch(
                {"block": np.full(len(bucket_starts), block_id), **columns}
            )

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, parts in _iter_blocks(batches, text_index, block_bytes):
            for part_index, part in enumerate(parts):
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "part": [part_index],
                        "data": [_compress_batch(part)],
                    }
                )

    def assemble_block(messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = [
            pair
            for batch in messages
            for pair in zip(batch["part"].to_pylist(), encode_utf8(batch["data"]))
        ]
        compressed_parts = [
            data for part_index, data in sorted(payloads) if part_index >= 0
        ]
        positions, encoded_parts = _dictionary_encode_parts(
            _pretokenize_parts(
                (_decompress_batch(data)[text_index] for data in compressed_parts),
                *broadcast_config.value,
            )
        )
        ids_by_word = _deserialize_responses(
            [data for part_index, data in payloads if part_index < 0]
        )
        if len(ids_by_word) != len(positions):
            raise RuntimeError(
                "the rows changed between two reads; encode them with repeatable=False"
            )
        for part, (word_codes, occurrences, offsets) in zip(
            map(_decompress_batch, compressed_parts), encoded_parts
        ):
            ids = _concat_token_ids(
                ids_by_word.take(positions[word_codes]).take(occurrences),
                offsets,
                part[text_index],
                merged_unknown_id,
            )
            round_trip_columns = (
                [pc.equal(decode_ids(ids), part[text_index]).fill_null(True)]
                if round_trip
                else []
            )
            yield pa.record_batch(
                [*part.columns, ids, *round_trip_columns],
                [*part.column_names, *new_columns],
            )

    group_keys = ["word", "bucket"]
    requests_df = (
        docs_df.mapInArrow(
            build_requests,
            "block bigint, bucket bigint, first int, words array<string>",
        )
        .withColumn(
            "bucket",
            expr(
                f"bucket + spark_partition_id() DIV {_PARTITIONS_PER_REGION} * {_NUM_BUCKETS}"
            ),
        )
        .repartition(shuffle_partitions(spark), "bucket")
        .selectExpr("*", "posexplode(words) AS (step, word)")
        .groupBy(*group_keys)
        .agg(expr("collect_list(struct(block, first + step AS place)) AS requests"))
    )
    message_schema = "block bigint, part bigint, data binary"
    responses_df = (
        segment_words(requests_df, model, group_keys)
        .select("requests", "ids")
        .mapInArrow(_build_responses, message_schema)
    )
    fields = [StructField(field.name, field.dataType) for field in docs_df.schema]
    output_schema = StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in new_columns.items()),
        ]
    )
    by_block = (
        docs_df.mapInArrow(compress_blocks, message_schema)
        .unionByName(responses_df)
        .groupBy("block")
    )
    return by_block.applyInArrow(assemble_block, output_schema).toDF(
        *column_names, *new_columns
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control pieces produce no text, null and out-of-range ids are treated as the unknown piece, and invalid UTF-8 bytes
    become U+FFFD. As in SentencePiece, a U+2581 in the original text decodes to a space.
    """
    decode_ids = _build_decoder(model)

    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_ids(id_lists[row_slice])
                for row_slice in slices_by_size(_list_lengths(id_lists), SLICE_BYTES)
            ]
        )

    return arrow_udf(decode_pieces, "string")(as_column(ids))


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(model.surfaces, pa.large_binary())
    unknown_id = model.unknown_id
    dummy_prefix = b" " if model.adds_space else b""

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        pieces = surfaces.take(
            np.where((flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id)
        )
        piece_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(_list_lengths(id_lists)), pieces, mask=id_lists.is_null()
        )
        joined = pc.binary_join(
            piece_lists, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            (
                None
                if text is None
                else text.removeprefix(dummy_prefix).decode(errors="replace")
            )
            for text in joined
        ]
        return pa.array(texts, pa.string())

    return decode_ids


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _mergeable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Return a mask of byte pairs that can be adjacent in a piece or character, indexed by ``256 * first + second``."""
    mergeable = np.zeros((256, 256), bool)
    mergeable[:, 0x80:0xC0] = True
    for first, second in {
        pair for text, _, _ in model.pieces for pair in pairwise(text.encode())
    }:
        mergeable[first, second] = True
    return mergeable.ravel()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], text_index: int, block_bytes: int
) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Yield a task's rows in blocks, each identified by a running hash of the partition id and all texts so far."""
    hasher = xxhash.xxh3_64(seed=TaskContext.get().partitionId())
    parts = []
    buffered_bytes = 0
    for batch in batches:
        for row_slice in text_slices(batch[text_index]):
            parts.append(batch[row_slice])
            buffered_bytes += parts[-1].nbytes
            hasher.update(b"\xff".join([*encode_utf8(parts[-1][text_index]), b""]))
            if buffered_bytes >= block_bytes:
                yield hasher.intdigest() - (1 << 63), parts
                parts, buffered_bytes = [], 0
    if parts:
        yield hasher.intdigest() - (1 << 63), parts


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_batch(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        data, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _pretokenize_parts(
    parts: Iterable[pa.Array],
    mergeable: np.ndarray,
    adds_space: bool,
    normalizer: bytes,
) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """For each part of a block, yield its dictionary-encoded words and the offset of each text's first word."""
    processor = (
        sentencepiece.SentencePieceProcessor(model_proto=normalizer)
        if normalizer
        else None
    )
    for texts in parts:
        # Workers are reused, and their allocators would otherwise retain memory freed by earlier parts and tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        if processor:
            normalized = [
                processor.normalize(text.decode(errors="replace")).encode()
                for text in encode_utf8(texts)
            ]
        else:
            normalized = [
                b" " + text if text and adds_space else text
                for text in encode_utf8(texts)
            ]
        words, offsets = _split_words(
            [text.replace(SPACE_MARK.encode(), b" ") for text in normalized], mergeable
        )
        yield words.dictionary_encode(), offsets


def _distinct_words(parts: Iterable[pa.Array]) -> pa.Array:
    words = pa.array([], pa.binary())
    for part_batch in batched(parts, _PARTS_PER_BATCH):
        words = pa.chunked_array([words, *part_batch]).unique()
    return words


def _dictionary_encode_parts(
    parts: Iterable[tuple[pa.DictionaryArray, np.ndarray]],
) -> tuple[np.ndarray, list[_DictionaryEncodedPart]]:
    """Assign word codes in order of appearance. Return each code's sorted position and the compactly encoded parts."""
    words = pa.array([], pa.binary())
    encoded_parts = []
    for part_batch in batched(parts, _PARTS_PER_BATCH):
        dictionaries = [words, *(part_words.dictionary for part_words, _ in part_batch)]
        encoded = pa.concat_arrays(dictionaries).dictionary_encode()
        words = encoded.dictionary
        boundaries = lengths_to_offsets(
            [len(dictionary) for dictionary in dictionaries]
        )
        for (part_words, offsets), (start, stop) in zip(
            part_batch, pairwise(boundaries[1:])
        ):
            occurrences = part_words.indices.to_numpy().astype(
                np.min_scalar_type(stop - start)
            )
            encoded_parts.append(
                _DictionaryEncodedPart(
                    encoded.indices[start:stop].to_numpy().copy(), occurrences, offsets
                )
            )
    order, _ = _argsort_by_bucket(words)
    return _invert_permutation(order), encoded_parts


def _argsort_by_bucket(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a block's words by hash bucket and then by value, along with the sorted buckets.

    This order defines each word's position within the block and compresses well.
    """
    word_bytes = (
        word
        for row_slice in text_slices(words)
        for word in encode_utf8(words[row_slice])
    )
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64) % _NUM_BUCKETS
    )
    batch = pa.record_batch({"bucket": buckets, "word": words})
    order = pc.sort_indices(
        batch, [("bucket", "ascending"), ("word", "ascending")]
    ).to_numpy()
    return order, buckets[order]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _split_words(
    texts: list[bytes], mergeable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~mergeable.take((data[:-1].astype(np.uint16) << 8) | data[1:])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    if len(oversized_words := np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)):
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        for i in oversized_words:
            is_boundary[
                char_starts[
                    np.searchsorted(
                        char_starts, np.arange(*boundaries[i : i + 2], MAX_WORD_BYTES)
                    )
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, text_starts)


def _build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize segmented words in bounded batches, each with one compressed message per requesting block."""
    pending = []
    for batch in batches:
        for row_slice in slices_by_size(
            _list_lengths(batch["requests"]), _RESPONSE_BATCH_SIZE
        ):
            requests = batch["requests"][row_slice]
            ids = batch["ids"][row_slice]
            flat_requests = pa.RecordBatch.from_struct_array(requests.flatten())
            pending.append(
                flat_requests.append_column(
                    "ids",
                    ids.take(np.repeat(np.arange(len(ids)), _list_lengths(requests))),
                )
            )
            if sum(map(len, pending)) >= _RESPONSE_BATCH_SIZE:
                yield _serialize_responses(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _serialize_responses(pa.concat_batches(pending))


def _serialize_responses(responses: pa.RecordBatch) -> pa.RecordBatch:
    """Build one compressed int32 message per block: word count, delta-encoded positions, lengths and token ids."""
    responses = responses.sort_by([("block", "ascending"), ("place", "ascending")])
    block_ids = responses["block"].to_numpy()
    positions = responses["place"].to_numpy()
    lengths = _list_lengths(responses["ids"])
    ids = responses["ids"].flatten().to_numpy()
    offsets = lengths_to_offsets(lengths)
    block_starts = np.flatnonzero(run_start_mask(block_ids))
    compressor = zstandard.ZstdCompressor()
    messages = []
    for start, stop in pairwise([*block_starts, len(block_ids)]):
        deltas = np.diff(positions[start:stop], prepend=0)
        fields = (
            [stop - start],
            deltas,
            lengths[start:stop],
            ids[offsets[start] : offsets[stop]],
        )
        messages.append(
            compressor.compress(np.concatenate(fields, dtype="<i4").tobytes())
        )
    return pa.record_batch(
        {
            "block": block_ids[block_starts],
            "part": np.full(len(block_starts), -1),
            "data": messages,
        }
    )


def _deserialize_responses(messages: list[bytes]) -> pa.Array:
    """Return the token ids of each word in a block, ordered by word position."""
    fields = [[np.empty(0, np.int32)] * 3]
    for message in messages:
        values = np.frombuffer(zstandard.decompress(message), "<i4")
        deltas, lengths, ids = np.split(values[1:], [values[0], 2 * values[0]])
        fields.append([deltas.cumsum(), lengths, ids])
    positions, lengths, ids = map(np.concatenate, zip(*fields))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        _invert_permutation(positions)
    )


def _concat_token_ids(
    ids_by_word: pa.Array,
    word_offsets: np.ndarray,
    texts: pa.Array,
    merged_unknown_id: int | None,
) -> pa.Array:
    """Return one list of token ids per text. Without byte fallback, consecutive unknown tokens collapse into one."""
    ids = ids_by_word.values.to_numpy()
    offsets = ids_by_word.offsets.to_numpy()[word_offsets]
    if merged_unknown_id is not None:
        keep_mask = (ids != merged_unknown_id) | run_start_mask(ids)
        keep_mask[offsets[offsets < len(ids)]] = True
        ids = ids[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())
