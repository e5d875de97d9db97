"""Documents as token sequences of equal length, with hardly any padding.

Every task encodes its documents and fills windows from a pool of pieces that
wait for a place. A window starts with the longest piece. What else goes in is
the choice of lengths whose sum comes closest to the room left: sums that can
be reached are the bits of one number, one length after another, and the counts
of each length are traced back from the largest. If no choice fills the window,
another piece is cut.

What a task can't fill, less than one window, is packed again with that of
other tasks, so only the last window of the whole table can remain open.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.stored import stored
from usagelens.llm.textbytes import SPACE, text_bytes, text_chunks

CAPACITY = 4096
#: Tokens that wait for a place in a task, so that there are lengths to choose from.
WAITING = 64 * CAPACITY
#: Tokens that one task packs when what others left is packed again.
LEFT_TOKENS = 16 << 20
#: Bytes of text that a task encodes at once; the more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20
#: Words whose tokens a Python process keeps, and the longest such word in bytes.
KNOWN_WORDS, KNOWN_BYTES = 1_000_000, 48

_LETTER, _MARK = 2, 3
_KIND = np.array([_LETTER * (b < 128 and chr(b).isalpha()) or _MARK * (32 < b < 127 and b != ord("'")) for b in range(256)], np.uint8)


class WordEncoder:
    """Token ids, 32 bits each, from a tokenizer that lower-cases, drops white space and parts letters from marks.

    Such a tokenizer never joins what stands on both sides of white space, or of
    the border between an ASCII letter and an ASCII mark or digit (apostrophes
    aside). So texts are cut there, and every distinct piece is encoded once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self.ends_word[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(f.ids, "<u4").tobytes() for f in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words``: those of letters only as one text, cut after the tokens that end a word."""
        texts = {w: w.decode(errors="replace") for w in words}
        plain = [w for w, t in texts.items() if t.isalpha()]
        ids = np.frombuffer(self._ids([" ".join(map(texts.get, plain))])[0], "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(plain):
            data, at = ids.tobytes(), [0, *(4 * ends).tolist()]
            self.known.update((w, data[a:b]) for w, a, b in zip(plain, at[:-1], at[1:], strict=True))
            for w in plain:
                del texts[w]
        self.known.update(zip(texts, self._ids(list(texts.values())), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        kind = _KIND[data]
        # A capital before a combining mark stays: lower-cased first, the two might become one character.
        capital = (data > 64) & (data < 91)
        capital[:-1] &= data[1:] < 128
        border = np.flatnonzero(kind[:-1] * kind[1:] == _LETTER * _MARK) + 1
        cut = np.insert(data + capital.astype(np.uint8) * np.uint8(32), border, 32)
        ends = np.cumsum([1, *[len(t) + 1 for t in texts]])
        ends += np.searchsorted(border, ends)
        gap = SPACE[cut]
        start, end = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        bounds = np.append(0, np.cumsum(end - start)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(cut[~gap])]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        # Only distinct words are looked up; Arrow then puts the ids of all words in a row.
        values = list(map(self.known.get, distinct))
        unknown = [k for k, v in enumerate(values) if v is None]
        new = [distinct[k] for k in unknown]
        self._learn(new)
        for k, w in zip(unknown, new, strict=True):
            values[k] = self.known[w]
        ids = pa.array(values, pa.large_binary()).take(words.indices)
        at = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(start, ends)].tolist() if len(start) else [0] * len(ends)
        row = ids.buffers()[2]
        found = [row[a:b].to_pybytes() if b > a else b"" for a, b in zip(at[:-1], at[1:], strict=True)]
        for w in new:
            if len(w) > KNOWN_BYTES:
                del self.known[w]
        for k, text in enumerate(texts):
            if any(s in text for s in self.special):
                found[k] = self._ids([text.decode(errors="replace")])[0]
        return found


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to take each length so that the sum comes closest to ``room`` without exceeding it."""
    reached, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reached))
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            reached = wider
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: bytes | memoryview  # a view lets a long text be cut without copying the rest each time
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n :])


class Pool:
    """Pieces that wait for a place in a sequence."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = {}
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece.ids) // 4
        if n:
            self.by_length.setdefault(n, []).append(piece)
            self.tokens += n

    def take(self, length: int) -> Piece:
        same = self.by_length[length]
        piece = same.pop()
        if not same:
            del self.by_length[length]
        self.tokens -= length
        return piece

    def sequence(self, room: int) -> list[Piece]:
        """Pieces of ``room`` tokens together; the pool must hold as many."""
        chosen = []
        if (longest := max(self.by_length)) <= room:
            chosen.append(self.take(longest))
            room -= longest
            for length, n in closest_fill({k: len(v) for k, v in self.by_length.items()}, room).items():
                chosen += [self.take(length) for _ in range(n)]
                room -= n * length
        while room:
            # The longest piece spares others from being cut.
            head, rest = self.take(longest := max(self.by_length)).cut(room)
            chosen.append(head)
            self.add(rest)
            room -= min(room, longest)
        return chosen


def _fill(pieces: Iterable[Piece], first_id: int, capacity: int, last: bool) -> Iterator[tuple[int | None, list[Piece]]]:
    """Sequences of ``pieces`` with their numbers; what is left has none, or fills smaller ones if this is the ``last`` task."""
    pool, at = Pool(), first_id
    for piece in pieces:
        pool.add(piece)
        while pool.tokens >= max(WAITING, capacity):
            yield at, pool.sequence(capacity)
            at += 1
    while pool.tokens >= capacity:
        yield at, pool.sequence(capacity)
        at += 1
    while last and pool.tokens:
        yield at, pool.sequence(1 << pool.tokens.bit_length() - 1)
        at += 1
    yield None, [p for same in pool.by_length.values() for p in same]


def _rows(sequences: Iterable[tuple[int | None, list[Piece]]], names: list[str], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    types = [kind, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    size = 0
    for number, pieces in sequences:
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, bytes(p.ids), p.doc_tokens, number, None if number is None else offset))
            offset += len(p.ids) // 4
        size += offset
        if size > WAITING:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, definition: str, end_id: int, key: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The tokens of all ``docs`` in sequences of ``capacity`` tokens, one row per piece of a document.

    ``docs`` needs ``text`` and ``key`` (``doc_id``). ``definition`` is the
    tokenizer's JSON (see ``WordEncoder`` for which ones fit), and ``end_id``
    follows each document. A row has ``doc_id``, ``start`` (tokens of its
    document before it), ``ids`` (little-endian, 32 bits each), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every token is in exactly one piece. What
    remains of the table in the end, less than one window, is cut into sequences
    whose lengths are powers of two, which need no padding either.

    Null and empty texts have the end token only. Repeated rows are packed each.
    An empty table gives no rows.
    """
    docs = docs.select((F.col("doc_id") if key is None else key).alias("doc_id"), "text")
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = word_encoder(definition)
        for batch in text_chunks(batches, size=ENCODED_BYTES):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(text_bytes(batch["text"])), strict=True):
                yield Piece(doc_id, 0, memoryview(ids + end), len(ids) // 4 + 1)

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            yield from map(Piece, *[batch[n].to_pylist() for n in names[:4]])

    def packed(rows: DataFrame, read: Callable[..., Iterator[Piece]], step: int, last: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = iter(batches)
            first = next(batches, None)
            if first is not None:
                number = step << 56 | TaskContext.get().partitionId() << 32
                pieces = read(b for part in ([first], batches) for b in part)
                yield from _rows(_fill(pieces, number, capacity, last), names, first["doc_id"].type)

        return stored(rows.mapInArrow(run, fields), "packed-pieces")

    done = packed(docs, encoded, 0, False)
    result, step, last = done.where("sequence_id is not null"), 0, False
    while not last:
        rest = done.where("sequence_id is null")
        tasks = 1 + (rest.agg(F.sum(F.length("ids"))).first()[0] or 0) // (4 * LEFT_TOKENS)
        step, last = step + 1, tasks == 1
        done = packed(rest.repartition(tasks, "doc_id", "start"), left, step, last)
        result = result.unionAll(done.where("sequence_id is not null"))
    return result
