"""Sentence embeddings from a pretrained transformer exported to ONNX.

Requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from visitprep.operators.encoders import BatchEncoder, Encode
from visitprep.operators.fitted import Parts
from visitprep.runtime import files
from visitprep.sources.deliveries import is_table

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

# Maximum tokens in a multi-window batch, including padding. ONNX Runtime retains the memory of its largest batch.
TOKENS_PER_CALL = 1024


@dataclass(eq=False)
class TransformerEncoder(BatchEncoder):
    """Embeds a text by mean pooling the model's last hidden states over all tokens.

    Texts longer than ``max_tokens`` are split into consecutive windows rather than truncated.

    :param folder: a directory with ``model.onnx`` and ``tokenizer.json``, or a ``*.parquet`` table with their
        ``file_name`` and ``file_body``. Both files are broadcast; the ONNX format limits a model file to 2 GB.
    """

    folder: str
    dimensions: int = 768
    max_tokens: int = 512
    windows_per_call: int = 32

    def loader(self, spark: SparkSession) -> Callable[[], Encode]:
        if is_table(self.folder):
            files_df = spark.read.parquet(self.folder).select("file_name", "file_body")
        else:
            files_df = (
                spark.read.format("binaryFile")
                .load(self.folder)
                .select("_metadata.file_name", "content")
            )
        model_files = dict(
            files_df.filter(col("file_name").isin(MODEL_FILE, TOKENIZER_FILE)).take(2)
        )
        if len(model_files) < 2:
            raise FileNotFoundError(
                f"{self.folder} must hold {MODEL_FILE} and {TOKENIZER_FILE}"
            )
        broadcast_files = spark.sparkContext.broadcast(model_files)
        return partial(
            _InferenceRunner,
            broadcast_files,
            self.dimensions,
            self.max_tokens,
            self.windows_per_call,
        )

    def fingerprint(self, spark: SparkSession) -> str:
        return super().fingerprint(spark) + files.fingerprint(spark, self.folder)

    def to_parts(self, spark: SparkSession) -> Parts:
        return Parts(asdict(self))

    @classmethod
    def from_parts(cls, parts: Parts) -> "TransformerEncoder":
        return cls(**parts.parameters)


class _InferenceRunner:
    """Runs inference within a task, single-threaded because Spark allocates one core per task."""

    def __init__(
        self,
        broadcast_files: Broadcast,
        dimensions: int,
        max_tokens: int,
        windows_per_call: int,
    ):
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.model = onnxruntime.InferenceSession(
            bytes(broadcast_files.value[MODEL_FILE]), options
        )
        self.tokenizer = tokenizers.Tokenizer.from_str(
            broadcast_files.value[TOKENIZER_FILE].decode()
        )
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.window = max_tokens - self.tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        self.dimensions = dimensions
        self.windows_per_call = windows_per_call

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = [
            (text_index, token_ids)
            for text_index, text in enumerate(texts)
            for token_ids in self._windows(text)
            if token_ids
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self.dimensions))
        counts = np.zeros(len(texts))
        for batch in self._calls(windows):
            text_indices, token_ids = map(list, zip(*batch))
            np.add.at(sums, text_indices, self._summed_states(token_ids))
            np.add.at(counts, text_indices, list(map(len, token_ids)))
        return sums / np.maximum(counts, 1)[:, None]

    def _calls(
        self, windows: Sequence[tuple[int, list[int]]]
    ) -> Iterator[list[tuple[int, list[int]]]]:
        """Group windows, sorted by ascending length, into batches limited by window count and padded token count."""
        batch = []
        for text_index, token_ids in windows:
            if batch and (
                len(batch) == self.windows_per_call
                or (len(batch) + 1) * len(token_ids) > TOKENS_PER_CALL
            ):
                yield batch
                batch = []
            batch.append((text_index, token_ids))
        if batch:
            yield batch

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self.window)
        with_special_tokens = self.tokenizer.post_process(encoding)
        return [
            window.ids
            for window in (with_special_tokens, *with_special_tokens.overflowing)
        ]

    def _summed_states(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        lengths = np.array([len(token_ids) for token_ids in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        token_ids = np.zeros(mask.shape, np.int64)
        token_ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": token_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(token_ids),
        }
        hidden_states = self.model.run(
            None,
            {
                model_input.name: inputs[model_input.name]
                for model_input in self.model.get_inputs()
            },
        )[0]
        return (hidden_states * mask[:, :, None]).sum(axis=1, dtype=np.float64)
