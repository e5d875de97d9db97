"""Documents that resemble a target, drawn by the ratio of hashed word features.

A text's features are its runs of one to three words, and the checksum of a run
is its bucket. No run is ever put together to get it: the distinct words of many
texts, each bounded by the delimiters around it, form one automaton whose
entries carry the word's checksum and length. A scan of the texts emits them in
order, and the checksum of joined bytes follows from those of the parts.

A bucket gains when the target has more of it than the documents do. Each
document's gains, summed up, are its log weight; with noise added that depends
on its id only, the highest scores are a sample drawn by weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from usagelens.llm.stored import fresh, stored
from usagelens.llm.textbytes import text_bytes, text_chunks
from usagelens.operators.ranking import add_positions

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Text whose distinct words share an automaton, in bytes.
SCAN_BYTES = 8 << 20

#: ASCII letters, digits and all bytes beyond ASCII are parts of words; everything else delimits them.
_WORD = bytes(b + 32 * (64 < b < 91) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _zero_tables(bits: int) -> list[np.ndarray]:
    """For each ``k`` the change of a checksum by ``2 ** k`` zero bytes, as four tables of 256 values."""
    # Checksums of zeros alone differ from it by a constant, which the sum of two cancels.
    step = np.array([zlib.crc32(b"\0", 1 << b) ^ zlib.crc32(b"\0", 0) for b in range(32)], np.uint32)
    out = []
    for _ in range(bits):
        tables = np.zeros((4, 256), np.uint32)
        for b in range(32):
            tables[b // 8] ^= np.where(np.arange(256) >> b % 8 & 1, step[b], np.uint32(0)).astype(np.uint32)
        out.append(tables)
        step = _changed(tables, step)
    return out


def _changed(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


_ZEROS = _zero_tables(31)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of pairs of byte strings put together, from theirs and the ``length`` of the second."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        far = length >> k & 1 == 1
        out[far] = _changed(_ZEROS[k], out[far])
    return out ^ second


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum and length of every word of ``texts`` in order, and the number of words of each text."""
    plain = [b" ".join([b"", *t.translate(_WORD).split(b" "), b""]) for t in texts]
    distinct = set().union(*[t.split() for t in plain])
    if not distinct:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    automaton = ahocorasick.Automaton()
    for word in distinct:
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    found = [np.fromiter((payload for _, payload in automaton.iter(t.decode("latin-1"))), np.int64) for t in plain]
    payload = np.concatenate(found)
    return (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32, np.array([len(f) for f in found])


def feature_buckets(texts: list[bytes], buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, text by text, and how many runs and words each text has."""
    crc, length, words = word_payloads(texts)
    owner = np.repeat(np.arange(len(texts)), words)
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    found, inside, run = np.zeros((len(crc), longest), np.int64), np.zeros((len(crc), longest), bool), crc
    for n in range(min(longest, len(crc))):
        if n:
            run = joined_crc(joined_crc(run[:-1], space[n:], np.ones(len(crc) - n, np.int64)), crc[n:], length[n:])
        # A run belongs to the word it ends with.
        found[n:, n] = run % buckets
        inside[n:, n] = owner[n:] == owner[: len(run)]
    return found[inside], np.bincount(owner, inside.sum(1), len(texts)).astype(np.int64), words


def _number_type(buckets: int) -> type:
    return np.uint16 if buckets <= 1 << 16 else np.uint32


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many of all ``features`` fall into each bucket; one small row per bucket is collected."""
    kind = _number_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_chunks(batches, "features", SCAN_BYTES):
            total += np.bincount(np.frombuffer(b"".join(text_bytes(batch["features"])), kind), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": full, "n": total[full]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def add_features(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``features`` (the buckets as packed numbers), ``n_features`` and ``n_words`` in place of ``text``, stored."""
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("text", "features", "n_features", "n_words")]
    kind = _number_type(buckets)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, size=SCAN_BYTES):
            bucket, n, words = feature_buckets(text_bytes(batch["text"]), buckets)
            data, ends = bucket.astype(kind).tobytes(), (kind().nbytes * np.append(0, np.cumsum(n))).tolist()
            features = pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*[batch[f.name] for f in kept], features, pa.array(n, pa.int64()), pa.array(words, pa.int64())],
                [*[f.name for f in kept], "features", "n_features", "n_words"],
            )

    added = [StructField("features", BinaryType()), StructField("n_features", LongType()), StructField("n_words", LongType())]
    return stored(docs.mapInArrow(scan, StructType([*kept, *added])), "word-features")


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the smoothed shares of each bucket in the target and in the documents."""
    size = len(docs)
    ratio = (target + 1) * (int(docs.sum()) + size) / ((docs + 1) * float(int(target.sum()) + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS
) -> DataFrame:
    """``docs`` without their text, but with ``n_features``, ``n_words``, ``weight``, ``score`` and ``rank``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``. Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, of equals those
    with the smallest ids. ``rank`` is the place among them, null for all others.

    Null and empty texts have no features and weight 0. An empty target gives
    weights against even shares. Repeated rows each count and each have a
    result. Other columns with the names of the new ones are left out.
    """
    names = ["weight", "score", "rank"]
    docs = add_features(docs.select(*[c for c in docs.columns if c.lower() not in names]), buckets)
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(add_features(target.select("text"), buckets), buckets))
    kept, kind = [f for f in docs.schema.fields if f.name != "features"], _number_type(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "features", SCAN_BYTES):
            sums = np.append(0, np.cumsum(gains[np.frombuffer(b"".join(text_bytes(batch["features"])), kind)]))
            ends = np.append(0, np.cumsum(batch["n_features"].to_numpy()))
            weight = pa.array(sums[ends[1:]] - sums[ends[:-1]], pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], weight], [*[f.name for f in kept], "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    row = fresh(docs.columns, "row")
    scored = docs.mapInArrow(weigh, StructType([*kept, StructField("weight", LongType())])).withColumn("score", F.col("weight") + noise)
    scored = stored(scored.withColumn(row, F.monotonically_increasing_id()), "sample-scores")

    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    places = add_positions(able.select("doc_id", "score", row), [F.desc("score"), "doc_id", row], "rank")
    places = stored(places.where(F.col("rank") <= drawn).select(F.col(row), F.col("rank").cast("long")), "sample-places")
    return scored.join(places, row, "left").drop(row)
