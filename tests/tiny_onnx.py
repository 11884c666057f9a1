"""A minimal ONNX sequence classifier, serialized to protobuf without the ``onnx`` package."""

import numpy as np

_FLOAT, _INT64 = 1, 7


def build_masked_sum_classifier(token_logits: np.ndarray) -> bytes:
    """Return a serialized model that sums ``token_logits`` over each sequence's unmasked tokens."""
    nodes = [
        ("Gather", ["token_logits", "input_ids"], "each"),
        ("Gather", ["off_or_on", "attention_mask"], "mask"),
        ("Mul", ["each", "mask"], "masked"),
        ("ReduceSum", ["masked", "along_text"], "summed"),
        ("Squeeze", ["summed", "along_text"], "logits"),
    ]
    initializers = {
        "token_logits": (token_logits.astype(np.float32), _FLOAT),
        "off_or_on": (np.float32([[0], [1]]), _FLOAT),
        "along_text": (np.int64([1]), _INT64),
    }
    graph = [(2, "classifier")]
    for op_type, inputs, output in nodes:
        graph.append((1, [*[(1, name) for name in inputs], (2, output), (4, op_type)]))
    for name, (tensor, data_type) in initializers.items():
        dimensions = [(1, size) for size in tensor.shape]
        graph.append(
            (5, [*dimensions, (2, data_type), (8, name), (9, tensor.tobytes())])
        )
    io_specs = [
        (11, "input_ids", _INT64),
        (11, "attention_mask", _INT64),
        (12, "logits", _FLOAT),
    ]
    for field_number, name, data_type in io_specs:
        graph.append((field_number, [(1, name), (2, [(1, [(1, data_type)])])]))
    return _encode([(1, 8), (7, graph), (8, [(2, 17)])])


def _encode(value) -> bytes:
    if isinstance(value, int):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + _encode(value >> 7)
        )
    if isinstance(value, list):
        return b"".join(
            _encode_field(field_number, item) for field_number, item in value
        )
    return value.encode() if isinstance(value, str) else value


def _encode_field(field_number: int, value) -> bytes:
    payload = _encode(value)
    if isinstance(value, int):
        return _encode(field_number << 3) + payload
    return _encode(field_number << 3 | 2) + _encode(len(payload)) + payload
