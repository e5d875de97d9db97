"""Vectors compressed to one byte per part, with integers only.

Components become integers, a vector is cut into equal parts, and each part is
replaced by the number of the nearest entry in the codebook of its position.
Distances are measured between Walsh-Hadamard transforms, whose coefficients
are taken in the order of their sign changes: slow waves hold most of the
difference between vectors, so most entries are out after a few coefficients.
The transform keeps squared distances up to a constant factor, so no result
depends on rounding, on how rows are dealt to tasks, or on their order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from usagelens.llm.stored import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps of a component's integer value between 0 and 1.
SCALE = 4096
MOST = 2**63 - 1


def walsh(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row (a power of two long), fewest sign changes first."""
    n = rows.shape[1]

    def transform(x: np.ndarray) -> np.ndarray:
        half = 1
        while half < n:
            pairs = x.reshape(-1, n // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(-1, n)
            half *= 2
        return x

    changes = (np.diff(transform(np.eye(n, dtype=np.int64)), axis=0) != 0).sum(0)
    return transform(rows)[:, np.argsort(changes)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest row of ``entries``, the first of equals, and the squared distance."""
    width = 1 << max(0, parts.shape[1] - 1).bit_length()
    largest = max(int(abs(x).max(initial=0)) for x in (parts, entries))
    # Sums stay below 4 * (width * largest) ** 2; beyond 64 bits Python's own integers take over.
    kind = np.int64 if 2 * width * largest < 2**31 else object
    a, b = (walsh(np.hstack([x.astype(kind), np.zeros((len(x), width - x.shape[1]), kind)])) for x in (parts, entries))
    so_far = (a[:, :1] - b[None, :, 0]) ** 2
    # The entry that leads after one coefficient is measured in full: what exceeds it on the way is out.
    bound = ((a - b[so_far.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    so_far = so_far[row, entry]
    for k in range(1, width):
        so_far = so_far + (a[row, k] - b[entry, k]) ** 2
        live = so_far <= bound[row]
        row, entry, so_far = row[live], entry[live], so_far[live]
    first = np.searchsorted(row, np.arange(len(a)))
    least = np.minimum.reduceat(so_far, first) if len(a) else so_far
    best = np.flatnonzero(so_far == least[row])
    return entry[best[np.searchsorted(row[best], np.arange(len(a)))]], least // width


def to_integers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, one row per vector, filled up with zeros to ``size``."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    if abs(values).max(initial=0) < 2**50:
        whole = np.floor(values * SCALE).astype(np.int64)
    else:
        whole = np.array([int(v) * SCALE if abs(v) >= 2**53 else math.floor(v * SCALE) for v in values.tolist()], object)
    rows = np.zeros((len(vectors), size), whole.dtype)
    rows[np.arange(size) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = whole
    return rows


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose ``vector`` is there and has finite numbers only, as doubles."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.withColumn(vector, F.col(vector).cast("array<double>")).where(F.col(vector).isNotNull() & finite)


def fit_codebooks(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (part, entry, component) of ``usable_vectors``, by ``rounds`` of assignment and averaging.

    They start as the vectors with the smallest ``key``; null keys come last,
    and of equal keys the smallest vector first. Fewer vectors than ``entries``
    give as many entries. Each round collects one row per part and entry.
    """
    length = -(-(vectors.agg(F.max(F.size(vector))).first()[0] or 1) // parts)
    size = parts * length
    starts = vectors.select(vector, key).orderBy(F.asc_nulls_last(key), vector).limit(entries).collect()
    first = to_integers(pa.array([r[0] for r in starts], pa.list_(pa.float64())), size)
    books = first.reshape(len(first), parts, length).transpose(1, 0, 2).astype(object)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            rows = to_integers(batch[vector], size).reshape(batch.num_rows, parts, length)
            for p in range(parts):
                entry, _ = nearest(rows[:, p], books[p])
                for e in np.unique(entry):
                    own = rows[entry == e, p]
                    count[p, e] += len(own)
                    total[p, e] += own.sum(0).astype(object)
        p, e = np.nonzero(count)
        # Sums travel as text: they may exceed every number type of Spark.
        text = [[str(v) for v in total[k]] for k in zip(p, e, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(p), pa.array(e), pa.array(count[p, e]), pa.array(text, pa.list_(pa.string()))], ["part", "entry", "n", "total"]
        )

    def means(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for entry, own in rows.groupby("entry"):
            n = int(own["n"].sum())
            found.append((own["part"].iloc[0], entry, [str(sum(map(int, column)) // n) for column in zip(*own["total"], strict=True)]))
        return pd.DataFrame(found, columns=["part", "entry", "mean"])

    for _ in range(rounds if len(first) else 0):
        found = vectors.select(vector).mapInArrow(sums, "part long, entry long, n long, total array<string>")
        new = books.copy()
        for part, entry, mean in found.groupBy("part").applyInPandas(means, "part long, entry long, mean array<string>").collect():
            new[part, entry] = [int(v) for v in mean]
        books = new
    return books


def encode(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (one byte per part) and ``error`` in place of ``vector``.

    ``error`` is the squared distance of the integer vectors, at most the
    largest long. Other columns called ``code`` or ``error`` are left out.
    """
    kept = [f for f in vectors.schema.fields if f.name.lower() not in (vector.lower(), "code", "error")]
    parts, _, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_integers(batch[vector], parts * length).reshape(batch.num_rows, parts, length)
            found = [nearest(rows[:, p], books[p]) for p in range(parts)]
            code = np.stack([e for e, _ in found], 1).astype(np.uint8)
            error = sum(d.astype(object) for _, d in found)
            yield pa.RecordBatch.from_arrays(
                [*[batch[f.name] for f in kept], pa.array([c.tobytes() for c in code], pa.binary()), pa.array([min(e, MOST) for e in error], pa.int64())],
                [*[f.name for f in kept], "code", "error"],
            )

    return vectors.mapInArrow(run, StructType([*kept, StructField("code", BinaryType()), StructField("error", LongType())]))


def compress_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Every usable row of ``df`` with its ``code`` and ``error``, and the codebooks that the codes point into.

    Rows without a vector, or with null or non-finite components, are left out.
    Shorter vectors count as filled up with zeros, to the longest one's length
    and to a multiple of ``parts``. Repeated rows each get a result and each
    count in the averages; an empty table gives an empty result. ``entries``
    is 256 at most.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: entries must be between 1 and 256")
    vectors = stored(usable_vectors(df, vector), "vectors")
    books = fit_codebooks(vectors, key, vector, parts, entries, rounds)
    return encode(vectors, vector, books), books
