"""Token counts of texts under a unigram tokenizer, without tokenizing word by word.

The distinct words of many texts form a trie. The best segmentation of a prefix
is the same for all words that begin with it, so the forward pass of the Viterbi
search runs once per trie node, for all nodes of one depth at a time. Each
word's count stands at its last node; a text's count is the sum over its words.

How probable each piece is, is learnt from the texts themselves: the same trie
gives the expected uses of every piece over all segmentations, round by round.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.stored import stored
from usagelens.llm.textbytes import hash_sums, range_hashes, split_words, text_bytes, text_chunks

#: Stands before every word, as the vocabulary's pieces have it.
WORD_MARK = "▁".encode()
#: Highest score of a byte that no piece covers, and how far it stays below that of any piece.
BYTE_SCORE, BYTE_GAP = -20.0, 8.0
#: Words of more bytes share no prefix worth a trie and are counted one by one.
LONG_WORD = 256
#: Rounds in which the pieces' probabilities are learnt.
ROUNDS = 3


class Pieces:
    """Scores of vocabulary pieces, found by the hash of their bytes.

    The endings of all pieces are in the table too: a longer piece can only end
    where a shorter ending is one of these.
    """

    def __init__(self, scores: dict[bytes, float]):
        numbers = {p: k for k, p in enumerate(scores)}
        endings = {p[k:] for p in scores for k in range(1, len(p))}.difference(numbers)
        self.longest = max(map(len, scores), default=0)
        known = [*scores, *endings]
        ends = np.cumsum([len(p) for p in known], dtype=np.int64)
        keys = range_hashes(hash_sums(np.frombuffer(b"".join(known), np.uint8)), np.append(0, ends)[:-1], ends)
        self.bits = max(4, int(np.ceil(np.log2(2 * len(known) + 1))))
        self.keys, self.numbers = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, -2, np.int32)
        self.probes = 0
        left = np.arange(len(keys))
        while len(left):  # each round settles what finds its place free
            at = self._place(keys[left], self.probes)
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[left[free]]
            won = free & (self.keys[at] == keys[left])
            self.numbers[at[won]] = np.where(left[won] < len(scores), left[won], -1)
            left, self.probes = left[~won], self.probes + 1
        self.score_by(scores)

    def score_by(self, scores: dict[bytes, float]) -> None:
        """Takes new scores for the same pieces, in the same order."""
        self.by_piece, self.scores = scores, np.array(list(scores.values()), np.float64)
        self.byte_score = min(BYTE_SCORE, self.scores.min(initial=0) - BYTE_GAP)

    def _place(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return ((keys + np.uint64(probe)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's piece, -1 for the ending of a piece, or -2."""
        found = np.full(len(keys), -2, np.int32)
        open_ = np.arange(len(keys))
        for probe in range(self.probes):
            at = self._place(keys[open_], probe)
            there = self.keys[at]
            hit = there == keys[open_]
            found[open_[hit]] = self.numbers[at[hit]]
            open_ = open_[~hit & (there != 0)]
            if not len(open_):
                break
        return found


def read_pieces(model: str | Path) -> list[bytes]:
    """The pieces of a sentencepiece vocabulary that stand for text."""
    v = sentencepiece.SentencePieceProcessor(model_file=str(model))
    special = v.is_control, v.is_unknown, v.is_byte, v.is_unused
    return [v.id_to_piece(i).encode() for i in range(v.get_piece_size()) if not any(kind(i) for kind in special)]


class Trie:
    """The prefixes of ``words``, which are distinct and sorted."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        self.length = np.array([len(w) for w in words])
        self.begin = np.cumsum(self.length) - self.length
        self.sums = hash_sums(data)
        self.shared = np.zeros(len(words), np.int64)  # bytes in common with the word before
        begin, length, shared = self.begin, self.length, self.shared
        going = np.arange(1, len(words))
        while len(going):
            at = shared[going]
            going = going[(at < length[going]) & (at < length[going - 1])]
            going = going[data[begin[going] + shared[going]] == data[begin[going - 1] + shared[going]]]
            shared[going] += 1

    def nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Each word's node at ``depth``, -1 for shorter words, and a word of each node."""
        alive = np.flatnonzero(self.length >= depth)
        node = np.full(len(self.length), -1, np.int32)
        # A word without this prefix ends the run of words that share it.
        new = self.shared[alive] < depth
        new[0] = True
        new[1:] |= np.diff(alive) > 1
        node[alive] = np.cumsum(new) - 1
        return node, alive[new]

    def pieces_at(self, first: np.ndarray, depth: int, pieces: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By size, the nodes at ``depth`` that a piece ends at, and the pieces' numbers."""
        end, going = self.begin[first] + depth, np.arange(len(first))
        for size in range(1, min(depth, pieces.longest) + 1):
            number = pieces.find(range_hashes(self.sums, end[going] - size, end[going]))
            hit = number >= 0
            if hit.any():
                yield size, going[hit], number[hit]
            going = going[number > -2]
            if not len(going):
                return


def count_long_word(word: bytes, pieces: Pieces) -> int:
    """Tokens of one word's best segmentation, in time that grows with its length."""
    best, used = [0.0], [0]
    for end in range(1, len(word) + 1):
        score, count = best[-1] + pieces.byte_score, used[-1] + 1
        for size in range(1, min(end, pieces.longest) + 1):
            own = pieces.by_piece.get(word[end - size : end])
            if own is not None and best[end - size] + own > score:
                score, count = best[end - size] + own, used[end - size] + 1
        best.append(score)
        used.append(count)
    return used[-1]


def count_tokens(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Tokens of each word's best segmentation; ``words`` are distinct and sorted."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    long = np.array([len(w) > LONG_WORD for w in words])
    if long.any():
        out = np.zeros(n, np.int64)
        out[long] = [count_long_word(w, pieces) for w in words if len(w) > LONG_WORD]
        out[~long] = count_tokens([w for w in words if len(w) <= LONG_WORD], pieces)
        return out
    trie, tokens = Trie(words), np.zeros(n, np.int64)
    # By depth: each word's node, and the nodes' scores and counts. Only as many
    # depths stay as the longest piece reaches back.
    nodes = {0: (np.zeros(n, np.int32), np.zeros(1), np.zeros(1, np.int32))}
    for depth in range(1, int(trie.length.max()) + 1):
        node, first = trie.nodes(depth)
        before, score, count = nodes[depth - 1]
        best, used = score[before[first]] + pieces.byte_score, count[before[first]] + 1
        for size, at, piece in trie.pieces_at(first, depth, pieces):
            before, score, count = nodes[depth - size]
            start = before[first[at]]
            total = score[start] + pieces.scores[piece]
            better = total > best[at]
            best[at[better]], used[at[better]] = total[better], count[start[better]] + 1
        nodes[depth] = node, best, used
        nodes.pop(depth - max(1, pieces.longest), None)
        ends = np.flatnonzero(trie.length == depth)
        tokens[ends] = used[node[ends]]
    return tokens


def expected_uses(words: list[bytes], times: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in ``words`` that occur ``times`` times, over all their segmentations.

    ``words`` are distinct and sorted. Going down the trie sums the probability
    of every prefix. Going up, what reaches a node is shared among the pieces
    that may end there, and moves on to where they begin.
    """
    uses = np.zeros(len(pieces.scores) + 1)  # the last counts the bytes that no piece covers
    if not words:
        return uses[:-1]
    trie = Trie(words)
    nodes, scores, steps = [np.zeros(len(words), np.int32)], [np.zeros(1)], [[]]
    for depth in range(1, int(trie.length.max()) + 1):
        node, first = trie.nodes(depth)
        before = nodes[-1][first]
        total = scores[-1][before] + pieces.byte_score
        found = [(1, np.arange(len(first)), before, np.full(len(first), len(uses) - 1), total.copy())]
        for size, at, piece in trie.pieces_at(first, depth, pieces):
            before = nodes[depth - size][first[at]]
            score = scores[depth - size][before] + pieces.scores[piece]
            total[at] = np.logaddexp(total[at], score)
            found.append((size, at, before, piece, score))
        nodes.append(node)
        scores.append(total)
        steps.append(found)
    reached = [np.zeros(len(s)) for s in scores]
    for depth in range(len(nodes) - 1, 0, -1):
        ends = np.flatnonzero(trie.length == depth)
        reached[depth][nodes[depth][ends]] += times[ends]
        for size, at, before, piece, score in steps[depth]:
            share = reached[depth][at] * np.exp(score - scores[depth][at])
            np.add.at(uses, piece, share)
            reached[depth - size] += np.bincount(before, share, len(reached[depth - size]))
    return uses[:-1]


def word_table(docs: DataFrame) -> DataFrame:
    """Every distinct ``word`` of the texts with its mark and how many ``times`` it occurs.

    Words beyond ``LONG_WORD`` bytes are cut into stretches of that size.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            w = split_words(text_bytes(batch["text"]), lower=False)
            _, first, times = np.unique(w.hash, return_index=True, return_counts=True)
            whole, found = w.data.tobytes(), []
            for a, b, n in zip(w.start[first].tolist(), w.end[first].tolist(), times.tolist(), strict=True):
                word = WORD_MARK + whole[a:b]
                found += [(word[k : k + LONG_WORD], n) for k in range(0, len(word), LONG_WORD)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate((pa.binary(), pa.int64()))], ["word", "times"])

    return docs.select("text").mapInArrow(words, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def learn_scores(docs: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> dict[bytes, float]:
    """Log probabilities of ``pieces`` under which the words of all texts are likely.

    All pieces begin as equals. Each round counts their expected uses in every
    distinct word, sums them in Spark and makes them the new probabilities; one
    use is added to each, so that pieces without any keep a score. Only one
    number per piece reaches the driver. Without texts, all stay equal.
    """
    words = stored(word_table(docs).sortWithinPartitions("word"), "distinct-words")
    scores = dict.fromkeys(pieces, -float(np.log(max(1, len(pieces)))))
    known = Pieces(scores)
    for _ in range(rounds):

        def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(known.scores))
            for batch in batches:
                batch = batch.sort_by("word")
                total += expected_uses(batch["word"].to_pylist(), batch["times"].to_numpy(), known)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "uses"])

        counts = np.ones(len(scores))
        for piece, n in words.mapInArrow(uses, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect():
            counts[piece] += n
        scores = dict(zip(scores, np.log(counts / counts.sum()).tolist(), strict=True))
        known.score_by(scores)
    return scores


class WordCounts:
    """Token counts of words met so far in this Python process, by hash; forgotten when they are too many."""

    most = 1 << 21

    def __init__(self, pieces: Pieces):
        self.pieces, self.keys, self.tokens = pieces, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, data: np.ndarray, hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each word of ``data``."""
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        tokens = np.zeros(len(keys), np.int64)
        tokens[known] = self.tokens[at[known]]
        missing = np.flatnonzero(~known)
        whole = data.tobytes()
        words = [WORD_MARK + whole[start[i] : end[i]] for i in first[missing]]
        order = sorted(range(len(words)), key=words.__getitem__)
        tokens[missing[order]] = count_tokens([words[k] for k in order], self.pieces)
        if len(self.keys) + len(missing) > self.most:
            self.keys, self.tokens = keys, tokens
        elif len(missing):
            self.keys = np.insert(self.keys, at[missing], keys[missing])
            self.tokens = np.insert(self.tokens, at[missing], tokens[missing])
        return tokens[back]


def add_token_counts(docs: DataFrame, scores: dict[bytes, float], keep: list[Column]) -> DataFrame:
    """``keep`` (columns of ``docs``), ``n_words`` and ``n_tokens``.

    ``scores`` are the vocabulary's pieces. Words are runs between white space;
    a byte that no piece covers is a token. Null and empty texts have no
    tokens. Rows are counted one by one, so repeated ones agree.
    """

    pieces = Pieces(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordCounts(pieces)
        for batch in text_chunks(batches):
            w = split_words(text_bytes(batch["text"]), lower=False)
            sums = np.append(0, np.cumsum(seen.of(w.data, w.hash, w.start, w.end)))
            kept = batch.drop_columns(["text"])
            n_words, n_tokens = np.diff(w.first), np.diff(sums[w.first])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(n_words.astype(np.int64)), pa.array(n_tokens)], [*kept.schema.names, "n_words", "n_tokens"]
            )

    source = docs.select(*keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "text")
    return source.mapInArrow(count, f"{fields}, n_words long, n_tokens long")
