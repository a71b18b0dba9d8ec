"""A stub ONNX model that replaces a pretrained one in tests. Each token's hidden state is just its embedding."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

_FLOAT, _INT64 = 1, 7


def write_model(model_dir: Path, vectors: dict[str, list[float]]) -> str:
    model_dir.mkdir(parents=True)
    for name, body in model_files(vectors).items():
        (model_dir / name).write_bytes(body)
    return str(model_dir)


def model_files(vectors: dict[str, list[float]]) -> dict[str, bytes]:
    """``model.onnx`` and ``tokenizer.json``. The tokens must include [UNK], [CLS] and [SEP]."""
    token_ids = {token: index for index, token in enumerate(vectors)}
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    special_tokens = [(token, token_ids[token]) for token in ("[CLS]", "[SEP]")]
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A [SEP]", special_tokens=special_tokens
    )

    # The first element of each pair is the field number in the ONNX protobuf message.
    weights = np.array(list(vectors.values()), "<f4")
    gather_node = _encode_message(
        (1, "weights"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    tensor = _encode_message(
        *((1, size) for size in weights.shape),
        (2, _FLOAT),
        (8, "weights"),
        (9, weights.tobytes())
    )
    inputs = [
        (11, _encode_value_info(name, _INT64))
        for name in ("input_ids", "attention_mask")
    ]
    graph = _encode_message(
        (1, gather_node),
        (2, "tiny"),
        (5, tensor),
        *inputs,
        (12, _encode_value_info("states", _FLOAT))
    )
    model = _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    return {"model.onnx": model, "tokenizer.json": tokenizer.to_str().encode()}


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
