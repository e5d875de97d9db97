"""Documents in blocks that tasks exchange arrays about.

A job that needs the whole corpus to judge a text sends a few packed arrays from
every block to buckets, and gets as many answers back, instead of a row for
every word or passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from usagelens.llm.stored import stored
from usagelens.llm.textbytes import text_bytes, text_chunks


def to_blocks(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in blocks of a few megabytes, each with a number, stored."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(text_chunks(batches, text)):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            size = sum(map(len, text_bytes(batch[text])))
            yield pa.RecordBatch.from_pydict({"block": [part + k], "size": [size], "rows": [out.getvalue().to_pybytes()]})

    return stored(docs.mapInArrow(pack, "block long, size long, rows binary"), "text-blocks")


def block_rows(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_all().combine_chunks().to_batches()[0]


def packed(values: np.ndarray) -> bytes:
    """An array of numbers, compressed by the bytes of equal weight."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 3)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.tobytes(), kind)


def packed_counts(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, in as few bytes each as the largest needs."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + packed(values.astype(kind))


def unpacked_counts(data: bytes) -> np.ndarray:
    return unpacked(data[1:], f"u{data[0]}").astype(np.int64)
