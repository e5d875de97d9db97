"""Word statistics, language model, token counts and the source mix against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm.katz import DISCOUNTED, backoff, backoff_of, discounts, score_texts
from usagelens.llm.mixing import leaf_budgets, mix_sources
from usagelens.llm.quality_rules import apply_quality_rules
from usagelens.llm.token_counts import Pieces, add_token_counts, count_tokens, expected_uses, learn_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FIELDS = "doc_id long, text string, lang string, source string, score string, n_words string"


def _documents(n=120, seed=3):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        lines = [" ".join(rng.choice("the a on cat dog ran é# $& xyz |".split()) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(12))]
        texts.append("\n".join(lines + lines[:2]))
    texts += [None, "", "  ", "one two three one two three", "w " * 3000]
    return [(i, t, rng.choice(["en", None]), rng.choice(["s1", "s2", None]), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    made = _documents()
    return made + made[5:7]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3)


def _base_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(docs, rows):
    got = apply_quality_rules(docs).collect()
    assert len(got) == len(rows)
    want = {i: _base_counts(t) for i, t, *_ in rows}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want[r.doc_id], r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept is False or not r.base_failed
    assert apply_quality_rules(docs.where("doc_id < 0")).collect() == []


def test_quality_limits_follow_each_group(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):  # texts of source b are full of symbols, but one of source a is not meant to be
        words = [f"v{rng.randrange(10**6)}" for _ in range(80)]
        odd = 40 if i == 6 or i % 2 else rng.randrange(3)
        rows.append((i, " ".join(words + ["#"] * 1 + [f"#{k}$" * 5 for k in range(odd)]), "en", "b" if i % 2 else "a", "", ""))
    kept = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, FIELDS)).collect()}
    assert [i for i, k in kept.items() if not k] == [6]


@pytest.mark.parametrize("size", [40, 150, 250])
def test_quality_limits_follow_small_groups_too(spark, size):
    rng, rows = random.Random(3), []
    for i in range(600 + size):  # made-up texts: a tenth of what source b writes are symbols, source a has none
        words = [f"v{rng.randrange(10**5, 10**6)}" for _ in range(80)]
        symbols = 0 if i >= size else 400 if i == 0 else rng.randrange(58, 66)
        rows.append((i, " ".join([*words, "#" * symbols]), "en", "b" if i < size else "a", "", ""))
    kept = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, FIELDS)).collect()}
    assert [i for i, k in kept.items() if not k] == [0]


def test_katz_scores_equal_a_plain_model(docs, rows):
    learn = F.col("doc_id") % 4 != 1
    tokens = {i: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t, *_ in rows}
    learnt = [tokens[i] for i, *_ in rows if i % 4 != 1]
    single = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(["<start>", *t], t, strict=False))
    total, context = sum(single.values()), single | {"<start>": len(learnt)}
    histogram = [0] * (DISCOUNTED + 2)
    for n in pairs.values():
        if n < len(histogram):
            histogram[n] += 1
    d = discounts(np.array(histogram))

    def own(w):
        return (single[w] + 0.5) / (total + 0.5 * (len(single) + 1))

    def after(before):
        seen = {w: d[n] * n / context[before] if n <= DISCOUNTED else n / context[before] for (b, w), n in pairs.items() if b == before}
        if not seen:
            return {}, 1.0
        scale = min(1, context[before] / (context[before] + 1) / sum(seen.values()))
        seen = {w: p * scale for w, p in seen.items()}
        return seen, (1 - sum(seen.values())) / (1 - sum(map(own, seen)))

    model = {b: after(b) for b in context}
    for seen, weight in model.values():
        rest = sum(own(w) for w in single if w not in seen) + 0.5 / (total + 0.5 * (len(single) + 1))
        assert sum(seen.values()) + weight * rest == pytest.approx(1)
    got = score_texts(docs, learn, [F.col("doc_id")]).collect()
    assert len(got) == len(rows)
    for r in got:
        t, score = tokens[r.doc_id], 0.0
        for before, w in zip(["<start>", *t], t, strict=False):
            seen, weight = model.get(before, ({}, 1.0))
            score += math.log10(seen[w] if w in seen else weight * own(w))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(single[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10(own(w)) for w in t))
        assert r.score == pytest.approx(score)


def test_backoff_of_many_words_at_once():
    number, words, context = np.array([2, 5, 9]), np.array([5, 0, 9, 7, 2, 11, 5]), np.array([6, 3, 8, 1, 4, 2, 6])
    types = np.array([[1, 2, 1], [0, 1, 1], [1, 0, 0], [0, 0, 1], [0, 0, 0]])
    sums, discount = np.vstack([types, [0, 2, 1], [0.1, 0.2, 0.3]]), np.array([1, 0.4, 0.6, 0.7, 0.8, 0.9])
    weight, scale = backoff_of(words, context, number, sums, discount)
    for k, word in enumerate(words):
        s = sums[:, number == word]
        one = backoff(context[k : k + 1], s[:-2], s[-2], s[-1], discount) if s.size else (1, 1)
        assert (weight[k], scale[k]) == pytest.approx([float(np.squeeze(x)) for x in one])
    assert all(x.tolist() == [1] * 7 for x in backoff_of(words, context, number[:0], sums[:, :0], discount))


def test_katz_without_documents_to_learn_from(docs):
    got = score_texts(docs, F.lit(None).cast("boolean"), [F.col("doc_id")]).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in got)
    assert score_texts(docs.where("doc_id < 0"), F.lit(True), [F.col("doc_id")]).collect() == []


def test_token_counts_equal_a_search_word_by_word(docs, rows):
    rng = random.Random(8)
    stems = {("▁" + w)[a:b].encode() for w in "the cat dog ran xyz one two three é#".split() for a in range(5) for b in range(a + 1, 7)} - {b""}
    pieces = {p: -rng.uniform(1, 12) for p in sorted(stems)}

    def best(word):
        state = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(state[end - 1][0] - 20, state[end - 1][1] + 1)]
            options += [(state[a][0] + pieces[word[a:end]], state[a][1] + 1) for a in range(end) if word[a:end] in pieces]
            state.append(max(options, key=lambda x: x[0]))
        return state[-1][1]

    counted = {w: best(("▁" + w).encode()) for _, t, *_ in rows for w in WORD.findall(t or "")}
    want = [(i, len(ws := WORD.findall(t or "")), sum(counted[w] for w in ws)) for i, t, *_ in rows]
    assert sorted(map(tuple, add_token_counts(docs, pieces, [F.col("doc_id")]).collect())) == sorted(want)


def _segmentations(word, pieces):
    """Every way to cut ``word`` into pieces and single bytes, with its probability; ``None`` is a byte."""
    if not word:
        yield [], 1.0
    for p, q in [(None, math.exp(-20)), *pieces.items()]:
        size = len(p or b"x")
        if word and (p is None or word.startswith(p)):
            for rest, r in _segmentations(word[size:], pieces):
                yield [p, *rest], q * r


def test_expected_uses_equal_all_segmentations():
    rng = random.Random(5)
    pieces = {p: rng.uniform(0.01, 0.3) for p in (b"a", b"b", b"ab", b"ba", b"aba", b"bb", b"c")}
    words = sorted({bytes(rng.choice(b"abcd") for _ in range(rng.randrange(1, 8))) for _ in range(60)})
    times = np.array([rng.randrange(1, 9) for _ in words])
    want = Counter()
    for word, n in zip(words, times.tolist(), strict=True):
        ways = list(_segmentations(word, pieces))
        total = sum(q for _, q in ways)
        for way, q in ways:
            for p in way:
                want[p] += n * q / total
    got = expected_uses(words, times, Pieces({p: math.log(q) for p, q in pieces.items()}))
    assert got == pytest.approx([want[p] for p in pieces])
    assert expected_uses([], np.zeros(0), Pieces({b"a": -1.0})).tolist() == [0.0]


def test_learnt_scores_follow_the_texts(spark):
    texts = ["cats cat dogs", "cat cats " * 40, None, "", " \n", "dog" * 200]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    pieces = ["▁cat".encode(), b"s", "▁c".encode(), b"at", b"dog", b"zebra"]
    scores = learn_scores(docs, pieces)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert max(scores, key=scores.get) == b"dog" and scores[b"zebra"] == min(scores.values())
    assert scores["▁cat".encode()] > scores[b"s"] > scores[b"at"]
    assert learn_scores(docs.where("text = 'x'"), pieces) == pytest.approx(dict.fromkeys(pieces, -math.log(6)))


def test_shortages_go_to_siblings_first(spark):
    leaves = [("x", "x/1", 1.0, 1.0, 10.0), ("x", "x/2", 1.0, 1.0, 1000.0), ("y", "y/1", 1.0, 3.0, 500.0), ("y", "y/2", 1.0, 1.0, 500.0)]
    df = spark.createDataFrame(leaves, "p1 string, p2 string, w1 double, w2 double, tokens double")
    got = {r.leaf: r.budget for r in leaf_budgets(df, 2, 400, 1.0).collect()}
    assert got == pytest.approx({"x/1": 10, "x/2": 190, "y/1": 150, "y/2": 50})
    got = {r.leaf: r.budget for r in leaf_budgets(df, 2, 2010, 1.0).collect()}
    assert got == pytest.approx({"x/1": 10, "x/2": 1000, "y/1": 500, "y/2": 500})


def test_mix_reaches_its_weights(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 10 else None, f"s{i % 3}", "", "") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (9000, None, "en", "s0", "", ""), (9001, " ", "en", "s0", "", "")], FIELDS)
    levels, weights = {"source": F.col("source"), "lang": F.col("lang")}, {"source": {"s0": 2.0, "s1": 1.0, "s2": 0.0}}
    mixed = mix_sources(docs, levels, weights, budget_share=0.5)
    words = F.size(F.split(F.trim("text"), " "))
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * words).alias("n")).collect()}
    budget = sum(1 + i % 7 for i in range(3000)) / 2
    assert set(got) == {"s0", "s1"} and mixed.where("doc_id >= 9000").count() == 0
    assert got["s0"] == pytest.approx(budget * 2 / 3, abs=20) and got["s1"] == pytest.approx(budget / 3, abs=20)
    assert sorted(map(tuple, mixed.select("doc_id", "copies").collect())) == sorted(
        map(tuple, mix_sources(docs.repartition(7), levels, weights, budget_share=0.5).select("doc_id", "copies").collect())
    )
    assert mix_sources(docs.where("doc_id < 0"), levels, weights).collect() == []


def test_groups_of_weight_zero_leave_their_share_to_others(spark):
    rows = [("x", "x/1", 1.0, 0.0, 900.0), ("x", "x/2", 1.0, 1.0, 10.0), ("y", "y/1", 1.0, 1.0, 900.0)]
    df = spark.createDataFrame(rows, "p1 string, p2 string, w1 double, w2 double, tokens double")
    got = {r.leaf: r.budget for r in leaf_budgets(df, 2, 400, 1.0).collect()}
    assert got == pytest.approx({"x/2": 10, "y/1": 390})


def test_one_very_long_word_among_many():
    pieces = Pieces({"▁".encode(): -3.0, b"ab": -1.0, b"a": -2.0, b"abab": -1.5, b"b": -2.5})
    words = sorted([b"ab" * 100_000 + b"z", b"a" * 300, *[b"ab%d" % i for i in range(2000)]])
    tokens = dict(zip(words, count_tokens(words, pieces).tolist(), strict=True))
    assert tokens[b"ab" * 100_000 + b"z"] == 50_001
    assert tokens[b"a" * 300] == 300
    assert tokens[b"ab7"] == 2
