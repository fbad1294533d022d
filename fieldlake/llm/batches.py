"""Helpers for Spark tasks that process Arrow record batches."""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(arrays))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Rebatch rows, ending each batch at the row where ``column`` reaches ``target_bytes``.

    Task memory then depends on ``target_bytes`` and the largest row, not the session's batch size.
    Each row is counted with 16 bytes of overhead, which also bounds batches of empty values.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            stop = min(
                int(offsets.searchsorted(offsets[start] + remaining_bytes)), len(batch)
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a binary array with no nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, is_piece_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each flagged byte and dictionary-encode the resulting pieces.

    Returns the dictionary of distinct pieces, the dictionary index of each piece in order, and
    each text's offset into those indices.
    """
    is_boundary = np.append(is_piece_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        pieces.dictionary,
        pieces.indices.to_numpy(),
        boundaries.searchsorted(offsets),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.promote_types(values.dtype, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class, using cloudpickle as UDFs do."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
