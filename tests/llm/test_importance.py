"""Sampling towards a target against a plain version that puts every run of words together."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from usagelens.llm.importance import feature_buckets, joined_crc, sample_like

FIELDS = "doc_id long, text string, rank string, row int"


def _features(text, buckets=10_000):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="aBz09é中 .-\x00\x7f\x85\xa0\n", max_size=30), max_size=5))
def test_buckets_are_those_of_joined_words(texts):
    bucket, n, words = feature_buckets([t.encode() for t in texts])
    ends = np.append(0, np.cumsum(n))
    for k, text in enumerate(texts):
        want, n_words = _features(text)
        assert sorted(bucket[ends[k] : ends[k + 1]].tolist()) == sorted(want)
        assert words[k] == n_words


@given(st.binary(max_size=9), st.integers(0, 70_000))
def test_checksums_of_parts_give_that_of_the_whole(first, size):
    second = b"xyz" * (size // 3)
    parts = [np.array([zlib.crc32(p)], np.uint32) for p in (first, second)]
    assert joined_crc(*parts, np.array([len(second)]))[0] == zlib.crc32(first + second)


def test_sample_equals_a_plain_one(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Éa", "x-y", "I'm"]
    rows = [(i * 3, " ".join(rng.choices(words[i % 9 :], k=rng.choice([3, 19, 20, 25, 90])))) for i in range(300)]
    rows += [(1, None), (2, ""), (4, "..."), rows[5], rows[5]]
    target = [" ".join(words[:30]), None, "w1 w2 w3 " * 9]
    df = spark.createDataFrame([(i, t, "own", 7) for i, t in rows], FIELDS).repartition(4)
    got = sample_like(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=13)

    own, wanted = (Counter(b for t in texts for b in _features(t)[0]) for texts in ([t for _, t in rows], target))
    all_own, all_wanted = own.total() + 10_000, wanted.total() + 10_000
    want = []
    for i, text in rows:
        found, n = _features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * all_own / ((own[b] + 1) * all_wanted))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(found), n, weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((w for w in want if w[2] >= 20), key=lambda w: (-w[4], w[0]))
    for place, w in enumerate(able[: len(able) * 13 // 100]):
        w[5] = place + 1
    columns = ["doc_id", "n_features", "n_words", "weight", "score", "rank"]
    assert got.columns == ["doc_id", "row", *columns[1:]]
    assert sorted(map(str, map(list, got.select(columns).collect()))) == sorted(map(str, want))


def test_nothing_to_sample(spark):
    empty = spark.createDataFrame([], FIELDS)
    assert sample_like(empty, empty).collect() == []
