"""Near copies and repeated passages against plain versions that compare everything."""

import random
import re

import pytest
from pyspark.sql import functions as F

from usagelens.llm import jaccard_join
from usagelens.llm.blocks import to_blocks
from usagelens.llm.jaccard_join import link_documents
from usagelens.llm.suffix_dedup import CROWDED, deal_segments, remove_repeats

FIELDS = "doc_id long, text string, component_id string, kept int"


def _words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}é" for _ in range(n)]


def _near_copies(seed=1):
    rng, texts = random.Random(seed), []
    for _ in range(25):
        base = _words(rng, rng.choice([3, 5, 6, 40, 90, 300]))
        for _ in range(rng.choice([1, 2, 6])):
            own = list(base)
            for _ in range(rng.randrange(1 + len(own) // 30)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(9)}"
            texts.append(" \t".join(own).upper() if rng.random() < 0.3 else "\n".join(own))
    return [*texts, None, "", " \n", "one", "ONE", "a b c d", "a b c d e"]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_those_of_all_pairs(spark):
    rows = [(i * 7 % 1009, t, "own", 1) for i, t in enumerate(_near_copies())]
    rows += rows[:3]
    sets = {i: _shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if component[b] < component[a] and x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a], changed = component[b], True
    got = link_documents(spark.createDataFrame(rows, FIELDS).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), component[i]) for i, *_ in rows)


def test_texts_that_share_one_passage_are_not_sent_whole(spark, monkeypatch):
    rng, asked, whole = random.Random(4), [], jaccard_join._node_sets
    shared = _words(rng, 12)
    rows = [(i, " ".join(_words(rng, 30) + shared + _words(rng, 30)), "own", 1) for i in range(60)]

    def counted(docs, nodes):
        asked.append(nodes.count())
        return whole(docs, nodes)

    monkeypatch.setattr(jaccard_join, "_node_sets", counted)
    got = link_documents(spark.createDataFrame(rows, FIELDS)).collect()
    assert sorted(r["component_id"] for r in got) == list(range(60))
    assert asked == [0, 0]


def test_no_documents_to_link(spark):
    assert link_documents(spark.createDataFrame([], FIELDS)).collect() == []


def _plain_removal(rows, length=50):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    out, seen = {}, set()
    for i in sorted(data):
        own, gone = data[i], bytearray(len(data[i]))
        windows = [own[k : k + length] for k in range(len(own) - length + 1)]
        for k, w in enumerate(windows):
            if w in seen:
                gone[k : k + length] = b"\1" * length
        seen.update(windows)
        spans = sum(1 for k in range(len(gone)) if gone[k] and not (k and gone[k - 1]))
        out[i] = len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone, strict=True) if not g)
    return out


@pytest.mark.parametrize("crowded", [0, 20, CROWDED])
def test_removed_passages_equal_a_plain_search(spark, crowded):
    rng = random.Random(5)
    shared = [" ".join(_words(rng, 12)) for _ in range(6)] + ["ab" * 80, "z" * 49, "é" * 40]
    rows = [(i, " ".join(rng.choice([rng.choice(shared), *_words(rng, 2)]) for _ in range(rng.randrange(9)))) for i in range(0, 300, 2)]
    rows += [(1, None), (3, ""), (5, shared[0]), (999, shared[0][:49]), (1001, rows[7][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], FIELDS).repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df, crowded).collect()}
    assert got == _plain_removal(rows)
    assert sum(r[1] for r in got.values()) > 1000


def test_a_passage_of_all_documents_is_dealt_to_many_tasks(spark):
    rng = random.Random(8)
    shared = " this one sentence stands in every document of the table "
    texts = ["".join(rng.choices("abcdefghij", k=60)) + shared + "".join(rng.choices("abcdefghij", k=60)) for _ in range(6000)]
    df = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], FIELDS).repartition(4)
    sizes = [r[1] for r in deal_segments(to_blocks(df), 16).groupBy("bucket").agg(F.sum(F.length("segments"))).collect()]
    assert max(sizes) < sum(sizes) / 8


def test_rows_of_one_document_do_not_cut_each_other(spark):
    text = "a passage that is certainly longer than fifty bytes, twice in the table"
    df = spark.createDataFrame([(4, text, "", 0), (4, text, "", 0), (9, text, "", 0)], FIELDS)
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeats(df).collect()) == [(4, 0), (4, 0), (9, len(text))]
    assert remove_repeats(df.where("doc_id < 0")).collect() == []
