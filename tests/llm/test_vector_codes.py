"""Vector codes against a plain version that measures every distance."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from usagelens.llm.vector_codes import MOST, compress_vectors, nearest, walsh

FIELDS = "vec_id long, embedding array<double>, code string, label int"


def _plain(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of ``(vec_id, vector)`` pairs, in Python's own integers."""
    length = -(-max(len(v) for _, v in vectors) // parts)
    whole = [[math.floor(4096 * x) if abs(x) < 2**50 else 4096 * int(x) for x in v] + [0] * (parts * length - len(v)) for _, v in vectors]
    cut = [[w[p * length : (p + 1) * length] for p in range(parts)] for w in whole]
    order = sorted(range(len(vectors)), key=lambda k: vectors[k])[:entries]
    books = [[cut[k][p] for k in order] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            at = [assign(c[p], books[p])[1] for c in cut]
            for k in set(at):
                own = [c[p] for c, a in zip(cut, at, strict=True) if a == k]
                books[p][k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = [[assign(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(bytes(k for _, k in f), min(MOST, sum(d for d, _ in f))) for f in found], books


@pytest.mark.parametrize(("size", "parts", "largest"), [(24, 8, 1), (10, 4, 1), (6, 2, 1e30)])
def test_codes_equal_a_plain_search(spark, size, parts, largest):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=size - (i == 40)) * (largest if i % 9 == 0 else 1)]) for i in range(90)]
    rows += [(95, rows[0][1]), (96, rows[0][1]), (97, [0.0] * size), (98, [])]
    odd = [(-3, None), (-2, [None] * size), (-1, [float("nan")] * size), (-4, [math.inf] + [0.0] * (size - 1))]
    df = spark.createDataFrame([(i, v, "own", 1) for i, v in [*rows, *odd]], FIELDS).repartition(5)
    coded, books = compress_vectors(df, parts=parts, entries=16, rounds=3)
    want, plain_books = _plain(rows, parts, 16, 3)
    assert books.tolist() == plain_books
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == {i: w for (i, _), w in zip(rows, want, strict=True)}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0], "", 1), (7, [3.0, 4.0], "", None), (7, [3.0, 4.0], "", None)], FIELDS)
    coded, books = compress_vectors(df, parts=2)
    assert books.shape == (2, 3, 1)
    assert [(r.vec_id, r.error) for r in coded.orderBy(F.asc_nulls_last("vec_id")).collect()] == [(7, 0), (7, 0), (None, 0)]
    assert compress_vectors(df.where("false"))[0].collect() == []


whole = st.integers(-(2**24), 2**24) | st.integers(-3, 3)


@settings(max_examples=60, deadline=None)
@given(arrays(np.int64, (9, 5), elements=whole), arrays(np.int64, (4, 5), elements=whole))
def test_nearest_takes_the_first_of_equally_near_entries(parts, entries):
    distance = ((parts[:, None] - entries[None]) ** 2).sum(2)
    entry, least = nearest(parts, entries)
    assert entry.tolist() == distance.argmin(1).tolist()
    assert least.tolist() == distance.min(1).tolist()


def test_waves_are_ordered_by_their_sign_changes():
    waves = walsh(np.eye(16, dtype=np.int64))
    assert ((np.diff(waves, axis=0) != 0).sum(0) == np.arange(16)).all()
    assert (waves.T @ waves == 16 * np.eye(16)).all()
