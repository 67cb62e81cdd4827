"""Serialization of NumPy arrays as Spark rows, for counts too numerous to shuffle as individual rows."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from shoptrail.folders import create_scratch_folder
from shoptrail.llm.tasks import SLICE_BYTES, Batches, map_groups

MESSAGE_SCHEMA = "kind int, target long, sender long, payload binary"

_PAYLOAD_DTYPES = [np.dtype(name) for name in ("<i8", "<u8", "<f8")]
# Payloads are large and already compressed. Parquet's defaults would buffer 100 at a time and compress them again.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size": str(1 << 17),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class Message(NamedTuple):
    """Arrays of a given `kind` sent from `sender` to `target`. Small non-negative integers compress best."""

    kind: int
    target: int
    sender: int
    arrays: tuple[np.ndarray, ...]


def dispatch_messages(
    messages: DataFrame, handler: Callable[[Iterator[Message]], Iterable[Message]]
) -> DataFrame:
    """Stream each target's messages through `handler`, ordered by kind and sender, and return the messages it emits."""
    return map_groups(
        messages,
        "target",
        lambda batches: encode_messages(handler(decode_messages(batches))),
        MESSAGE_SCHEMA,
        ["kind", "sender"],
    )


def store(messages: DataFrame, label: str) -> DataFrame:
    """Materialize messages to a scratch Parquet table that survives executor loss, and read it back."""
    path = f"{create_scratch_folder(messages.sparkSession, label)}/parcels"
    messages.write.options(**_PARQUET_OPTIONS).parquet(path)
    return messages.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(path)


def encode_messages(messages: Iterable[Message]) -> Iterator[list]:
    """Serialize messages and yield the `MESSAGE_SCHEMA` columns in batches of about `SLICE_BYTES`."""
    rows, buffered_bytes = [], 0
    for *header, arrays in messages:
        rows.append((*map(int, header), _serialize_arrays(arrays)))
        buffered_bytes += len(rows[-1][-1])
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def decode_messages(batches: Batches) -> Iterator[Message]:
    """Yield messages from `MESSAGE_SCHEMA` rows. Signed integers and booleans decode as int32 if small, else int64."""
    for batch in batches:
        headers = zip(
            *(batch[name].to_pylist() for name in ("kind", "target", "sender"))
        )
        for header, payload in zip(headers, batch["payload"]):
            yield Message(*header, _deserialize_arrays(payload.as_py()))


def _serialize_arrays(arrays: tuple[np.ndarray, ...]) -> bytes:
    """Split each array into byte planes, drop the all-zero high-order planes, and compress the result."""
    header, planes = [len(arrays)], []
    for array in arrays:
        values = np.ascontiguousarray(
            array, array.dtype if array.dtype in _PAYLOAD_DTYPES else np.int64
        )
        byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header += [_PAYLOAD_DTYPES.index(values.dtype), len(values), byte_width]
        planes += [
            values.view(np.uint8)[plane::8].copy() for plane in range(byte_width)
        ]
    return zstandard.compress(b"".join([np.array(header, "<i8").tobytes(), *planes]), 1)


def _deserialize_arrays(payload: bytes) -> tuple[np.ndarray, ...]:
    stream = io.BytesIO(zstandard.decompress(payload))
    n_arrays = int.from_bytes(stream.read(8), "little")
    arrays = []
    for dtype_idx, length, byte_width in (
        np.frombuffer(stream.read(24 * n_arrays), "<i8").reshape(n_arrays, 3).tolist()
    ):
        values = np.zeros(
            length,
            (
                "<i4"
                if _PAYLOAD_DTYPES[dtype_idx].kind == "i" and byte_width < 4
                else _PAYLOAD_DTYPES[dtype_idx]
            ),
        )
        for plane in range(byte_width):
            values.view(np.uint8)[plane :: values.itemsize] = np.frombuffer(
                stream.read(length), np.uint8
            )
        arrays.append(values)
    return tuple(arrays)
