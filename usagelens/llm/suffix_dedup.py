"""Removing passages that an earlier document already has.

In the sorted order of all suffixes, the earlier text that shares most with a
suffix is the nearest one before or after it with a smaller position: the
longest-previous-factor array. Here a position is a document, and a byte goes if
it lies in a match of ``MIN_LENGTH`` bytes or more with an earlier document.

No task sorts all suffixes. Every window of ``MIN_LENGTH`` bytes has a smallest
hash among the short grams within it, and equal windows have the same one.
Neighbouring windows with one smallest gram form a segment, and segments are
dealt out by that gram, so that all copies of a window meet in one suffix array.
Segments whose gram occurs in one document only stay where they are.

Texts travel in blocks. Within a block, copies of a segment are settled at once
and only the earliest is dealt out; so the inside of a passage that a third of
all documents share reaches its suffix array once per block.

Segments at the edges of such a passage hold what surrounds it in each document
and all differ. A gram with many of them is not dealt as a whole: each of its
windows goes by its own hash, with the first document of the block that has it,
and comes back with the first of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from usagelens.llm.blocks import block_rows, packed, to_blocks, unpacked
from usagelens.llm.stored import stored
from usagelens.llm.textbytes import hash_sums, mixed, range_hashes, text_bytes

MIN_LENGTH = 50
GRAM = 20
#: Text whose segments meet in one task, about.
BUCKET_BYTES = 6 << 20
#: Segments of one gram that may meet in one task; a long segment counts once per ``LONG`` bytes.
CROWDED = 1000
LONG = 256


class Segments:
    """The segments of a block: ``start`` and ``end`` in its joined bytes, the ``gram`` they are dealt by and their ``doc_id``."""

    def __init__(self, rows: pa.RecordBatch, text: str = "text"):
        texts = text_bytes(rows[text])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        ids = rows["doc_id"].to_numpy(zero_copy_only=False)
        self.sums = hash_sums(self.data)
        grams = np.arange(max(0, len(self.data) - GRAM + 1))
        least, size, width = range_hashes(self.sums, grams, grams + GRAM), 1, MIN_LENGTH - GRAM + 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: max(0, len(least) - width + size)], least[width - size :])
        owner = np.repeat(np.arange(len(texts)), np.diff(self.ends, prepend=0))[: len(least)]
        at = np.flatnonzero(np.arange(len(least)) + MIN_LENGTH <= self.ends[owner])
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]])
        self.start = at[new]
        self.end = np.append(at[np.flatnonzero(new)[1:] - 1], at[-1:]) + MIN_LENGTH
        self.gram, self.doc_id = mixed(least[self.start]), ids[owner[self.start]].astype(np.int64)

    def later_copies(self) -> np.ndarray:
        """Whether a document before a segment's own has a copy of it in this block."""
        same = range_hashes(self.sums, self.start, self.end)
        order = np.lexsort((self.doc_id, same))
        new = np.diff(same[order], prepend=same[order[:1]] - np.uint64(1)) != 0
        least = np.empty_like(self.doc_id)
        least[order] = self.doc_id[order[new]][np.cumsum(new) - 1]
        return self.doc_id > least

    def windows(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, hash and ``doc_id`` of every window in the chosen segments."""
        start, count = self.start[chosen], (self.end - self.start)[chosen] - MIN_LENGTH + 1
        at = _ranges(start, count)
        return at, range_hashes(self.sums, at, at + MIN_LENGTH), np.repeat(self.doc_id[chosen], count)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1.

    Everything skipped so far is no smaller, so a place whose candidate isn't
    smaller either can take over that one's candidate.
    """
    at = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero((at >= 0) & (values[at] >= values))
    while len(open_):
        at[open_] = at[at[open_]]
        open_ = open_[(at[open_] >= 0) & (values[at[open_]] >= values[open_])]
    return at


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and for each place in it the number of smaller distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[: len(keys)]).astype(np.uint64)


def has_earlier(data: np.ndarray, at: np.ndarray, doc_id: np.ndarray, length: int = MIN_LENGTH) -> np.ndarray:
    """Whether the longest previous factor of the suffix at each place of ``at`` has ``length`` bytes or more.

    ``doc_id`` is the suffixes' position. They are sorted eight bytes at a time.
    One that no other equals so far shares fewer bytes than ``length`` with its
    neighbours, whatever follows, and drops out.
    """
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    live, group = np.arange(len(at)), np.zeros(len(at), np.uint64)
    for k in range(0, length, 8):
        key = words[at[live] + k].copy()
        key[:, length - k :] = 0
        order, ranks = _ranks(key.view(">u8")[:, 0].astype(np.uint64))
        group[order] = (group[order] << np.uint64(32)) | ranks
        order, ranks = _ranks(group)
        shared = np.bincount(ranks.astype(np.int64))[ranks.astype(np.int64)] > 1
        live, group = live[order[shared]], ranks[shared]
        if not len(live):
            return np.zeros(len(at), bool)
    position = doc_id[live]
    before = previous_smaller(position)
    after = len(live) - 1 - previous_smaller(position[::-1])[::-1]
    found = (before >= 0) & (group[before] == group)
    found |= (after < len(live)) & (group[np.minimum(after, len(live) - 1)] == group)
    out = np.zeros(len(at), bool)
    out[live] = found
    return out


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``start[k]`` to ``start[k] + size[k] - 1`` for all ``k``, one after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _runs(at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the bytes covered by windows that begin at ``at`` (sorted)."""
    new = np.diff(at, prepend=at[:1] - 2) > 1
    return at[new], np.append(at[np.flatnonzero(new)[1:] - 1], at[-1:]) + length


def _later_windows(own: Segments, firsts: np.ndarray) -> np.ndarray:
    """Places of the windows whose hash is in ``firsts`` with an earlier document."""
    window, least = firsts[:, np.argsort(firsts[0])]
    at, hashes, doc_id = own.windows()
    # Most windows are ruled out by a few bits of their hash, without a search.
    bits = np.uint64((1 << 20) - 1)
    listed = np.zeros(1 << 20, bool)
    listed[window & bits] = True
    maybe = np.flatnonzero(listed[hashes & bits])
    found = np.minimum(np.searchsorted(window, hashes[maybe]), len(window) - 1)
    return at[maybe[(window[found] == hashes[maybe]) & (doc_id[maybe] > least.view(np.int64)[found])]]


def deal_segments(blocks: DataFrame, n_buckets: int, crowded: int = CROWDED) -> DataFrame:
    """What every block sends to each ``bucket``: ``segments``, or distinct windows from bucket ``n_buckets`` on.

    Windows are those of grams with more than ``crowded`` segments.
    """

    def deal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct grams as 32 bits each, which of them each of ``gram`` is, and where each bucket begins."""
        full = ((gram % np.uint64(n_buckets)) << np.uint64(32)) | (gram >> np.uint64(32))
        keys = np.unique(full)
        return keys, np.searchsorted(keys, full), np.searchsorted((keys >> np.uint64(32)).astype(np.int64), np.arange(n_buckets + 1))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                own = Segments(block_rows(rows.as_py()))
                keys, at, first = deal(own.gram)
                counts = np.bincount(at, ~own.later_copies() * (1 + (own.end - own.start) // LONG), len(keys))
                full = np.flatnonzero(np.diff(first))
                found = {"bucket": full, "block": np.full(len(full), block)}
                for name, values in (("grams", keys), ("counts", counts)):
                    values = values.astype(np.uint32)
                    found[name] = [values[first[k] : first[k + 1]].tobytes() for k in full]
                yield pa.RecordBatch.from_pydict(found)

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(g, np.uint32) for g in rows["grams"]]
        joined = np.concatenate(lists)
        order = np.argsort(joined)
        begin = np.flatnonzero(np.append(True, np.diff(joined[order]) != 0))
        distinct, counts = joined[order[begin]], np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
        twice = distinct[np.diff(begin, append=len(joined)) > 1]
        many = distinct[np.add.reduceat(counts[order].astype(np.int64), begin) > crowded]
        marks, spread = ([np.packbits(np.isin(g, some, assume_unique=True)).tobytes() for g in lists] for some in (twice, many))
        return pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "marks": marks, "spread": spread})

    def segments(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        own = Segments(block_rows(left["rows"][0].as_py()))
        keys, at, first = deal(own.gram)
        live, spread = np.zeros((2, len(keys)), bool)
        for name, marked in (("marks", live), ("spread", spread)):
            for bucket, marks in zip(right["bucket"].to_pylist(), right[name].to_pylist(), strict=True):
                a, b = first[bucket], first[bucket + 1]
                marked[a:b] = np.unpackbits(np.frombuffer(marks, np.uint8), count=b - a)
        bucket = (own.gram % np.uint64(n_buckets)).astype(np.int64)
        # A gram that only this block has can still be in several of its documents.
        order = np.argsort(at, kind="stable")
        change = np.flatnonzero(np.diff(at[order], prepend=-1))
        if len(order):
            live |= np.minimum.reduceat(own.doc_id[order], change) != np.maximum.reduceat(own.doc_id[order], change)
        dealt = ~own.later_copies() & live[at]
        chosen = np.flatnonzero(dealt & ~spread[at])
        chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
        cuts = np.searchsorted(bucket[chosen], np.arange(n_buckets + 1))
        found = {"bucket": [], "block": [], "segments": []}
        for k in np.flatnonzero(np.diff(cuts)):
            s = np.sort(chosen[cuts[k] : cuts[k + 1]])
            size = own.end[s] - own.start[s]
            parts = own.start[s].astype(np.uint32), size.astype(np.uint32), own.doc_id[s], own.data[_ranges(own.start[s], size)]
            found["bucket"].append(int(k))
            found["block"].append(key[0].as_py())
            found["segments"].append(zstandard.compress(len(s).to_bytes(4, "little") + b"".join(p.tobytes() for p in parts), 3))
        _, window, doc_id = own.windows(np.flatnonzero(dealt & spread[at]))
        order = np.lexsort((doc_id, window))
        window, doc_id = window[order], doc_id[order]
        begin = np.flatnonzero(np.append(True, window[1:] != window[:-1])[: len(window)])
        # Of each distinct window its hash and the first and last document here that have it.
        distinct = np.stack([window[begin], doc_id[begin].view(np.uint64), doc_id[np.append(begin[1:], len(window))[: len(begin)] - 1].view(np.uint64)])
        bucket = (distinct[0] % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            found["bucket"].append(n_buckets + int(k))
            found["block"].append(key[0].as_py())
            found["segments"].append(packed(distinct[:, order[cuts[k] : cuts[k + 1]]].ravel()))
        return pa.table(found, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("segments", pa.binary())]))

    marks = blocks.mapInArrow(grams, "bucket long, block long, grams binary, counts binary").groupBy("bucket").applyInPandas(
        repeated, "block long, bucket long, marks binary, spread binary"
    )
    return blocks.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(segments, "bucket long, block long, segments binary")


def first_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """For every block its windows that an earlier document has, each with the first document of all."""
    parts = [unpacked(p, np.uint64).reshape(3, -1) for p in rows["segments"]]
    window, (first, last) = np.concatenate([p[0] for p in parts]), np.concatenate([p[1:] for p in parts], 1).view(np.int64)
    order = np.lexsort((first, window))
    new = np.append(True, np.diff(window[order]) != 0)
    least = np.empty_like(first)
    least[order] = first[order[new]][np.cumsum(new) - 1]
    cuts = np.cumsum([0, *[p.shape[1] for p in parts]])
    known = [np.flatnonzero(last[a:b] > least[a:b]) + a for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame({"block": rows["block"], "runs": None, "firsts": [packed(np.append(window[k], least[k].view(np.uint64))) for k in known]})


def remove_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).

    ``docs`` needs ``doc_id`` (never null) and ``text``; of columns with those
    new names the old ones are left out. Matches never reach from one document
    into another, and documents are compared as they came, not as they end up.
    Null texts are empty. Rows with equal ``doc_id`` don't remove each other's
    passages. Bytes are removed regardless of characters.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    docs = docs.select(*[c for c in docs.columns if c.lower() not in added])
    blocks = to_blocks(docs)
    total = blocks.agg(F.sum("size")).first()[0] or 0
    n_buckets = 1 + total // BUCKET_BYTES

    def matches(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] >= n_buckets:
            return first_documents(rows)
        parts: list[list[np.ndarray]] = [[], [], [], []]
        for sent in rows["segments"]:
            raw = zstandard.decompress(sent)
            n = int.from_bytes(raw[:4], "little")
            for part, kind, count, offset in zip(parts, (np.uint32, np.uint32, np.int64, np.uint8), (n, n, n, -1), (4, 4 + 4 * n, 4 + 8 * n, 4 + 16 * n), strict=True):
                part.append(np.frombuffer(raw, kind, count, offset))
        start, size, doc_id, data = (np.concatenate(p) for p in parts)
        size = size.astype(np.int64)
        begin = np.cumsum(size) - size
        # Suffixes of equal segments are equal: only the earliest takes part, and the others match it as a whole.
        same = range_hashes(hash_sums(data), begin, begin + size)
        order = np.lexsort((doc_id, same))
        new = np.diff(same[order], prepend=same[order[:1]] - np.uint64(1)) != 0
        first, group = order[new], np.cumsum(new) - 1
        windows = size - MIN_LENGTH + 1
        covered = np.zeros(windows.sum(), bool)
        into = np.cumsum(windows) - windows
        found = has_earlier(data, _ranges(begin[first], windows[first]), np.repeat(doc_id[first], windows[first]))
        covered[_ranges(into[first], windows[first])] = found
        later = order[doc_id[order] > doc_id[first][group]]
        covered[_ranges(into[later], windows[later])] = True
        # Copies in rows of one doc_id share the verdict of the first.
        ties = order[~new & (doc_id[order] == doc_id[first][group])]
        if len(ties):
            source = first[group[~new & (doc_id[order] == doc_id[first][group])]]
            covered[_ranges(into[ties], windows[ties])] = covered[_ranges(into[source], windows[source])]
        place = _ranges(start.astype(np.int64), windows)
        cuts = np.cumsum([0, *[len(p) for p in parts[0]]])
        edges = np.append(into, len(covered))[cuts]
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            starts, ends = _runs(np.sort(place[a:b][covered[a:b]]), MIN_LENGTH)
            out.append(zstandard.compress(np.concatenate([starts, ends]).astype(np.uint32).tobytes()))
        return pd.DataFrame({"block": rows["block"], "runs": out, "firsts": None})

    result = StructType([*docs.schema.fields, StructField("kept", BinaryType()), *[StructField(c, LongType()) for c in added[1:]]])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = block_rows(left["rows"][0].as_py())
        own = Segments(rows)
        later = own.later_copies()
        change = np.zeros(len(own.data) + 1, np.int32)
        np.add.at(change, own.start[later], 1)
        np.add.at(change, own.end[later], -1)
        runs = [np.frombuffer(zstandard.decompress(r), np.uint32).reshape(2, -1) for r in right["runs"].drop_null().to_pylist()]
        firsts = [unpacked(f, np.uint64).reshape(2, -1) for f in right["firsts"].drop_null().to_pylist()]
        if sum(f.shape[1] for f in firsts):
            runs.append(_runs(_later_windows(own, np.concatenate(firsts, 1)), MIN_LENGTH))
        for starts, ends in runs:
            np.add.at(change, starts, 1)
            np.add.at(change, ends, -1)
        gone = np.cumsum(change[:-1]) > 0
        begin = np.diff(own.ends, prepend=0)
        begin = own.ends - begin
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edge = begin[begin < len(gone)]
        opens[edge] = gone[edge]
        removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
        kept = [own.data[a:b][~gone[a:b]].tobytes() for a, b in zip(begin, own.ends, strict=True)]
        columns = [kept, own.ends - begin, removed[own.ends] - removed[begin], spans[own.ends] - spans[begin]]
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.Table.from_arrays([*rows.columns, *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]], [*rows.schema.names, *added])

    dealt = deal_segments(blocks, n_buckets, crowded)
    runs = stored(dealt.groupBy("bucket").applyInPandas(matches, "block long, runs binary, firsts binary"), "repeated-runs")
    return blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(cut, result)
