"""Finding benchmark items in training documents.

The items stand in an inverted index with BM25 weights, and every passage of
every document is a query to it. A passage's score for an item is relative to
what the item's own text would score, so one threshold fits all items. Upper
bounds keep the search small, as in block-max WAND: first from each word's
largest weight anywhere, then from its largest weight in each block of items;
only blocks that can still reach the threshold are scored. Every hit is verified
by the runs of words that the document has in common with the item's question
and with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.textbytes import MARKS, Words, mixed, split_words, text_bytes, text_chunks

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
LEAST_SCORE = 0.6
#: Share of the word runs of an item's question and answer that the document must have.
LEAST_OVERLAP = 0.8
RUN = 5
#: Blocks that an index's items are bounded in.
BLOCKS = 64
#: Words in more of the items than this are not worth a bound of their own.
COMMON = 0.04
#: Text of items in one index; more items are searched for in further passes over the documents.
INDEX_BYTES = 8 << 20


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words."""
    out = words[: max(0, len(words) - n + 1)].copy()
    for k in range(1, n):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(out)])
    return out


def question_and_answer(words: Words, item: int) -> tuple[np.ndarray, np.ndarray]:
    """An item's words without and with its last sentence alone; one sentence is both."""
    a, b = words.first[item], words.first[item + 1]
    stops = [k for k in range(a, b - 1) if words.data[words.end[k]] in b".?!:"]
    cut = stops[-1] + 1 if stops else a
    return words.hash[a:cut] if cut > a else words.hash[a:b], words.hash[cut:b]


@dataclass
class ItemIndex:
    """Postings sorted by word: for ``terms[k]`` those from ``first[k]`` to ``first[k + 1]``.

    ``peak`` is each word's largest weight, ``blocks`` that in each block of
    items. ``largest`` leaves common words out, which together add at most
    ``slack`` to any item.
    """

    ids: list[int]
    terms: np.ndarray
    first: np.ndarray
    item: np.ndarray
    weight: np.ndarray
    peak: np.ndarray
    largest: np.ndarray
    slack: float
    blocks: np.ndarray
    parts: list[list[tuple[int, np.ndarray]]]
    span: int

    @classmethod
    def build(cls, ids: list[int], texts: list[bytes]) -> ItemIndex:
        w = split_words(texts, gaps=MARKS)
        owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
        terms, term = np.unique(w.hash, return_inverse=True)
        pairs, tf = np.unique(term * len(texts) + owner, return_counts=True)
        term, item = pairs // max(1, len(texts)), pairs % max(1, len(texts))
        size = np.diff(w.first)
        df = np.bincount(term, minlength=len(terms))
        idf = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * size[item] / max(1e-9, size.mean() if len(size) else 1)))
        weight /= np.bincount(item, weight, minlength=len(texts))[item]
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        largest = np.maximum.reduceat(weight, first[:-1]) if len(terms) else weight
        blocks = np.zeros((len(terms), BLOCKS), np.float32)
        np.maximum.at(blocks, (term, item % BLOCKS), weight.astype(np.float32))
        common = df > COMMON * len(texts)
        slack = np.bincount(item, weight * common[term], minlength=len(texts)).max(initial=0)
        if slack >= LEAST_SCORE:  # an item of common words alone: bound them all
            common[:], slack = False, 0.0
        parts = [[(n := min(RUN, len(p)), np.unique(runs(p, n))) for p in question_and_answer(w, i)] for i in range(len(texts))]
        return cls(ids, terms, first, item, weight, largest, np.where(common, 0, largest), slack, blocks, parts, max(8, int(size.max(initial=0))))

    def lookup(self) -> tuple[np.ndarray, int]:
        """A table from the low bits of a word's hash to the words that have them, as a quick filter."""
        bits = max(12, int(np.log2(len(self.terms) + 1)) + 4)
        table = np.zeros(1 << bits, bool)
        table[(self.terms & np.uint64((1 << bits) - 1)).astype(np.int64)] = True
        return table, bits

    def candidates(self, term: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and items whose score reaches the threshold.

        ``term`` and ``passage`` are the index words of all passages, in order
        of passages. Repeated words only raise the first bounds.
        """
        bound = np.bincount(passage, self.largest[term]) + self.slack
        live = bound[passage] >= LEAST_SCORE - 1e-6
        pairs = np.sort(passage[live] * len(self.terms) + term[live])
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        passage, term = np.divmod(pairs, len(self.terms))
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        if len(starts):
            live = np.repeat(np.add.reduceat(self.peak[term], starts) >= LEAST_SCORE - 1e-6, np.diff(np.append(starts, len(passage))))
            passage, term = passage[live], term[live]
            starts = np.flatnonzero(np.diff(passage, prepend=-1))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        rare = np.flatnonzero(self.largest[term])
        begin = np.flatnonzero(np.diff(passage[rare], prepend=-1))
        open_ = np.add.reduceat(self.blocks[term[rare]], begin) + self.slack >= LEAST_SCORE - 1e-4 if len(rare) else np.zeros((0, BLOCKS), bool)
        for k in np.flatnonzero(open_.any(1)):
            a, b = np.searchsorted(passage, passage[rare[begin[k]]] + np.arange(2))
            lists = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in term[a:b]])
            lists = lists[open_[k, self.item[lists] % BLOCKS]]
            score = np.bincount(self.item[lists], self.weight[lists])
            hits = np.flatnonzero(score >= LEAST_SCORE)
            found.append((np.full(len(hits), passage[a]), hits))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([p for p, _ in found]), np.concatenate([i for _, i in found])


def item_leaks(words: Words, index: ItemIndex, table: np.ndarray, bits: int) -> list[tuple[int, int, float, float]]:
    """Text, item and the shares of its question and answer found, for every verified hit.

    A passage is two stretches as long as the longest item and begins at every
    stretch, so each item lies within one.
    """
    near = np.flatnonzero(table[(words.hash & np.uint64((1 << bits) - 1)).astype(np.int64)])
    at = np.searchsorted(index.terms, words.hash[near])
    hit = index.terms[np.minimum(at, len(index.terms) - 1)] == words.hash[near]
    near, term = near[hit], at[hit]
    if not len(near):
        return []
    text = np.searchsorted(words.first, near, "right") - 1
    stretches = np.append(0, np.cumsum(np.diff(words.first) // index.span + 2))
    own = stretches[text] + (near - words.first[text]) // index.span + 1
    passages, items = index.candidates(np.concatenate([term, term]), np.concatenate([own - 1, own]))
    texts = np.searchsorted(stretches, passages, "right") - 1
    found, seen = [], {}
    for d, i in sorted(set(zip(texts.tolist(), items.tolist(), strict=True))):
        shares = []
        for n, part in index.parts[i]:
            if (d, n) not in seen:
                seen[d, n] = np.unique(runs(words.hash[words.first[d] : words.first[d + 1]], n))
            shares.append(float(np.isin(part, seen[d, n], assume_unique=True).mean()))
        if min(shares) >= LEAST_OVERLAP:
            found.append((d, i, *shares))
    return found


LEAKS = "array<struct<item_id:bigint,question:double,answer:double>>"


def add_leaks(docs: DataFrame, items: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` (columns of ``docs``), ``text`` and ``leaks``: the items found in the text.

    ``items`` has ``item_id`` and ``text``. Null and empty texts leak nothing,
    nor do items without words; repeated items are all reported. Without items
    every list is empty.
    """
    usable = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + size // INDEX_BYTES
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))

    found = docs.select(*keep, "text", F.lit(None).cast(LEAKS).alias("leaks"))
    for k in range(n_shards):
        rows = sorted(usable.where(shard == k).collect())
        # Lower-cased as documents are: Python's own rule differs for some letters.
        texts = text_bytes(pc.utf8_lower(pa.array([t for _, t in rows], pa.string())))
        rows = [(i, t) for (i, _), t in zip(rows, texts, strict=True)]
        rows = [(i, t) for i, t in rows if len(split_words([t], gaps=MARKS).hash)]
        if rows:
            found = _search(found, ItemIndex.build([i for i, _ in rows], [t for _, t in rows]))
    return found.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS)))


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """``docs`` with the items of ``index`` that each text has added to ``leaks``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = index.lookup()
        for batch in text_chunks(batches):
            leaks = [x or [] for x in batch["leaks"].to_pylist()]
            for d, i, question, answer in item_leaks(split_words(text_bytes(pc.utf8_lower(batch["text"])), gaps=MARKS), index, table, bits):
                leaks[d].append({"item_id": index.ids[i], "question": question, "answer": answer})
            at = batch.schema.get_field_index("leaks")
            yield batch.set_column(at, "leaks", pa.array(leaks, batch.schema.field(at).type))

    return docs.mapInArrow(search, docs.schema)
