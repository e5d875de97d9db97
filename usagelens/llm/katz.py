"""Text scores of a Katz backoff model of word pairs.

Counts of pairs are discounted by Good-Turing, and what that frees goes to the
words not seen after a word, in proportion to their own probability, so that the
probabilities after every word sum to exactly one.

The model is never held in one place. Its tables are dealt out by word and by
pair: every block of texts sends its distinct words, then its distinct pairs,
and gets back their counts and the backoff weights it needs to score its tokens.
Pairs of a frequent first word are spread over several buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.blocks import block_rows, packed, packed_counts, to_blocks, unpacked, unpacked_counts
from usagelens.llm.stored import stored
from usagelens.llm.textbytes import split_words, text_bytes

#: Hashes of the marks before and after every text. The end is a token, the start is not.
START, END = np.uint64(1), np.uint64(2)
#: Counts up to this are discounted.
DISCOUNTED = 5
BUCKET_BYTES = 6 << 20
#: Occurrences of a first word whose pairs share a bucket.
SPREAD = 20_000


class Tokens(NamedTuple):
    """The tokens of a block: distinct ``keys`` (sorted), the ``word`` of each token and the one ``before`` it as places in ``keys``."""

    keys: np.ndarray
    word: np.ndarray
    before: np.ndarray
    text: np.ndarray
    first: np.ndarray
    learn: np.ndarray


def block_tokens(rows: pa.RecordBatch) -> Tokens:
    w = split_words(text_bytes(rows["text"]))
    texts = np.arange(rows.num_rows)
    first = w.first + np.arange(len(w.first))
    tokens = np.full(first[-1], END)
    text = np.repeat(texts, np.diff(first))
    tokens[np.arange(len(w.hash)) + np.repeat(texts, np.diff(w.first))] = w.hash
    keys, place = np.unique(np.append(tokens, START), return_inverse=True)
    before = np.append(place[-1:], place[:-2])
    before[first[:-1]] = place[-1]
    return Tokens(keys, place[:-1], before, text, first, rows["learn"].to_numpy(zero_copy_only=False).astype(bool)[text])


def discounts(counts: np.ndarray) -> np.ndarray:
    """Good-Turing discounts of the counts 0 to ``DISCOUNTED``, from how many pairs have each count.

    Where too few pairs make an estimate impossible, half an occurrence is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = counts[1 : DISCOUNTED + 2].astype(float)
    with np.errstate(all="ignore"):
        top = (DISCOUNTED + 1) * n[-1] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - top) / (1 - top)
    return np.append(1.0, np.where((d > 0) & (d < 1), d, 1 - 0.5 / r))


def backoff(context: np.ndarray, types: np.ndarray, large: np.ndarray, seen: np.ndarray, discount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backoff weight and scale of seen pairs for words that came ``context`` times before another.

    ``types[r - 1]`` of its pairs have the small count ``r``, ``large`` is the sum
    of the others, and ``seen`` the sum of the second words' own probabilities.
    At least one part in ``context + 1`` is left for new words.
    """
    r = np.arange(1, DISCOUNTED + 1)[:, None]
    total = ((discount[1:, None] * r * types).sum(0) + large) / context
    scale = np.minimum(1, context / (context + 1) / total)
    return (1 - total * scale) / (1 - seen), scale


def backoff_of(words: np.ndarray, context: np.ndarray, number: np.ndarray, sums: np.ndarray, discount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``backoff`` of ``words`` by the column of ``sums`` of the same ``number`` (sorted); 1 and 1 for words without one."""
    weight, scale = np.ones((2, len(words)))
    if len(number):
        at = np.minimum(np.searchsorted(number, words), len(number) - 1)
        known = np.flatnonzero(number[at] == words)
        s = sums[:, at[known]]
        weight[known], scale[known] = backoff(context[known], s[:-2], s[-2], s[-1], discount)
    return weight, scale


def score_texts(docs: DataFrame, learn: Column, keep: list[Column]) -> DataFrame:
    """``keep`` (columns of ``docs``), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``learn`` chooses the rows that the model counts. Scores are log10
    probabilities, ``base_score`` that of single words with half a count added.
    Null texts are empty and have the end as their only token. Repeated rows
    count as often as they occur. If nothing is learnt from, all words are new.
    """
    blocks = to_blocks(docs.select(*keep, F.coalesce(learn, F.lit(False)).alias("learn"), "text"))
    n_buckets = int(1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch["block"].to_pylist(), batch["rows"], strict=True):
                t = block_tokens(block_rows(rows.as_py()))
                counts = np.bincount(t.word[t.learn], minlength=len(t.keys)).astype(np.uint32)
                counts[t.keys == START] = (t.learn & (t.keys[t.word] == END)).sum()
                bucket = (t.keys % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
                own = [(int(k), order[cuts[k] : cuts[k + 1]]) for k in np.flatnonzero(np.diff(cuts))]
                found = [(k, block, t.keys[i].tobytes(), packed_counts(counts[i])) for k, i in own]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["bucket", "block", "keys", "counts"])

    def vocabulary(rows: pd.DataFrame) -> pd.DataFrame:
        """Numbers of words, small ones for frequent words, and their counts; in the first row how many words and tokens there are."""
        lists = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        keys, place = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpacked_counts(c) for c in rows["counts"]])).astype(np.int64)
        number = np.empty(len(keys), np.int64)
        number[np.argsort(-counts, kind="stable")] = np.arange(len(keys)) * n_buckets + int(rows["bucket"].iloc[0])
        cuts = np.cumsum([len(x) for x in lists])[:-1]
        real = keys != START
        out = pd.DataFrame({"block": rows["block"], "kind": 0, "bucket": rows["bucket"], "n_words": 0, "n_tokens": 0})
        out["a"] = [packed_counts(number[p]) for p in np.split(place, cuts)]
        out["b"] = [packed_counts(counts[p]) for p in np.split(place, cuts)]
        out.loc[out.index[0], ["n_words", "n_tokens"]] = (counts[real] > 0).sum(), counts[real].sum()
        return out

    answer = "block long, kind long, bucket long, a binary, b binary"
    sent = blocks.mapInArrow(words, "bucket long, block long, keys binary, counts binary")
    vocab = stored(sent.groupBy("bucket").applyInPandas(vocabulary, f"{answer}, n_words long, n_tokens long"), "katz-words")
    n_words, n_tokens = (int(x or 0) for x in vocab.agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def own_probability(counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (n_tokens + 0.5 * (n_words + 1))

    def placed(t: Tokens, answers: list[tuple], kind: type, side: int) -> np.ndarray:
        """Answers by bucket put back in the order of ``t.keys``."""
        out, bucket = np.zeros(len(t.keys), kind), t.keys % np.uint64(n_buckets)
        order = np.argsort(bucket, kind="stable")
        out[order] = np.concatenate([unpacked_counts(x[side]) if kind is np.int64 else unpacked(x[side], kind) for x in sorted(answers, key=lambda x: x[0])])
        return out

    def block_pairs(t: Tokens, number: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs by bucket: the first and second words' places, the bucket, and the pair of each token."""
        pairs, pair = np.unique(t.before * len(t.keys) + t.word, return_inverse=True)
        one, two = np.divmod(pairs, len(t.keys))
        spread = 1 + counts[one] // SPREAD
        bucket = (number[one] + number[two] % spread * 7919) % n_buckets
        order = np.lexsort((number[two], number[one], bucket))
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return one[order], two[order], bucket[order], back[pair]

    def pairs(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        t = block_tokens(block_rows(left["rows"][0].as_py()))
        answers = list(zip(*[right[c].to_pylist() for c in ("bucket", "a", "b")], strict=True))
        number, counts = placed(t, answers, np.int64, 1), placed(t, answers, np.int64, 2)
        one, two, bucket, pair = block_pairs(t, number, counts)
        learnt = np.bincount(pair[t.learn], minlength=len(one)).astype(np.uint32)
        cuts = np.searchsorted(bucket, np.arange(n_buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        columns = number[one], number[two], counts[two], learnt
        out = {"bucket": full, "block": np.full(len(full), key[0].as_py())}
        out |= {c: [packed_counts(v[cuts[k] : cuts[k + 1]]) for k in full] for c, v in zip(("one", "two", "own", "n"), columns, strict=True)}
        return pa.table(out)

    def count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Each block's pair counts (kind 1), and sums over the pairs of each first word (kind 2) with how many pairs have which count."""
        lists = {c: [unpacked_counts(x) for x in rows[c]] for c in ("one", "two", "own", "n")}
        cuts = np.cumsum([len(x) for x in lists["n"]])[:-1]
        one, two, own, n = map(np.concatenate, lists.values())
        # In the order of the blocks' lists, which sorts fast; beyond 64 bits a hash.
        keys = one.astype(np.uint64) * np.uint64(int(two.max()) + 1 | 1) + two.astype(np.uint64)
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(place, n).astype(np.int64)
        out = [(b, 1, k, packed_counts(counts[p]), None, None) for b, k, p in zip(rows["block"], rows["bucket"], np.split(place, cuts), strict=True)]
        live = counts > 0
        context, at = np.unique(one[first][live], return_inverse=True)
        small = np.minimum(counts[live], DISCOUNTED + 1)
        sums = [np.bincount(at, small == r, minlength=len(context)) for r in range(1, DISCOUNTED + 1)]
        sums.append(np.bincount(at, counts[live] * (counts[live] > DISCOUNTED), minlength=len(context)))
        sums.append(np.bincount(at, own_probability(own[first][live]), minlength=len(context)))
        histogram = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist()
        home = context % n_buckets
        for k in np.unique(home):
            chosen = home == k
            out.append((0, 2, int(k), packed_counts(context[chosen]), packed(np.stack(sums)[:, chosen].ravel()), histogram))
            histogram = None
        return pd.DataFrame(out, columns=["block", "kind", "bucket", "a", "b", "histogram"])

    dealt = blocks.groupBy("block").cogroup(vocab.groupBy("block")).applyInArrow(pairs, "bucket long, block long, one binary, two binary, own binary, n binary")
    counted = stored(dealt.groupBy("bucket").applyInPandas(count_pairs, f"{answer}, histogram array<long>"), "katz-pairs")
    histogram = counted.agg(*[F.sum(F.get("histogram", F.lit(r))) for r in range(DISCOUNTED + 2)]).first()
    discount = discounts(np.array([x or 0 for x in histogram]))

    def weights(key: tuple, asked: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        """For the words each block asked about, their backoff weights and scales."""
        number = np.concatenate([np.zeros(0, np.int64), *[unpacked_counts(x) for x in sums["a"]]])
        parts = [unpacked(x, np.float64).reshape(DISCOUNTED + 2, -1) for x in sums["b"]]
        number, place = np.unique(number, return_inverse=True)
        total = np.zeros((DISCOUNTED + 2, len(number)))
        if parts:
            np.add.at(total.T, place, np.concatenate(parts, 1).T)
        # All blocks at once: they are many, and each asks about few of the words.
        own, context = ([unpacked_counts(x) for x in asked[c]] for c in ("a", "b"))
        cuts = np.cumsum([0, *map(len, own)])
        weight, scale = backoff_of(np.concatenate(own), np.concatenate(context), number, total, discount) if own else (None, None)
        out = [(block, 3, key[0], packed(weight[a:b]), packed(scale[a:b])) for block, a, b in zip(asked["block"], cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame(out, columns=["block", "kind", "bucket", "a", "b"])

    sums = counted.where("kind = 2").select("bucket", "a", "b")
    weighed = stored(vocab.select("block", "bucket", "a", "b").groupBy("bucket").cogroup(sums.groupBy("bucket")).applyInPandas(weights, answer), "katz-weights")

    def scores(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = block_rows(left["rows"][0].as_py())
        t = block_tokens(rows)
        kinds: dict[int, list[tuple]] = {0: [], 1: [], 3: []}
        for kind, *x in zip(*[right[c].to_pylist() for c in ("kind", "bucket", "a", "b")], strict=True):
            kinds[kind].append(x)
        number, counts = placed(t, kinds[0], np.int64, 1), placed(t, kinds[0], np.int64, 2)
        weight, scale = (placed(t, kinds[3], np.float64, side) for side in (1, 2))
        pair = block_pairs(t, number, counts)[3]
        n = np.concatenate([unpacked_counts(x[1]) for x in sorted(kinds[1], key=lambda x: x[0])])[pair]
        own = own_probability(counts[t.word])
        after = discount[np.where(n <= DISCOUNTED, n, 0)] * n / np.maximum(counts[t.before], 1) * scale[t.before]
        probability = np.where(n > 0, after, weight[t.before] * own)
        sums = [np.add.reduceat(x, t.first[:-1]) for x in (np.ones(len(own), np.int64), (counts[t.word] > 0).astype(np.int64), np.log10(own), np.log10(probability))]
        sums.insert(2, np.full(rows.num_rows, n_tokens, np.int64))
        kept = rows.drop_columns(["text", "learn"])
        return pa.Table.from_arrays([*kept.columns, *[pa.array(s) for s in sums]], [*kept.schema.names, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    columns = ["block", "kind", "bucket", "a", "b"]
    answers = vocab.select(*columns).unionAll(counted.where("kind = 1").select(*columns)).unionAll(weighed.select(*columns))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scores, f"{fields}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
