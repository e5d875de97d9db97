"""Classifiers on held-out texts, benchmark search, URL verdicts and the whole pipeline."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from usagelens.llm import textbytes
from usagelens.llm.decontaminate import add_leaks
from usagelens.llm.quality_classifier import score_quality
from usagelens.llm.url_trust import judge_urls, spread

DOCS = "doc_id long, text string, lang string, score string, leaks string"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: good ones are sentences, bad ones are noise; toxic ones hold one of a few invented insults."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(600):
        good, toxic = i % 2, int(i % 3 == 0)
        said = [rng.choice("the river runs slowly past old houses and quiet gardens near town".split()) for _ in range(60)]
        noise = ["".join(rng.choice("qzxjk0123") for _ in range(5)) for _ in range(60)]
        words = said if good else noise
        words[30:30] = [rng.choice(["blorfhead", "snargle", "wugface"])] * toxic
        docs.append((i, " ".join(words), "en" if i % 5 else None, "x", "y"))
        labels.append((i, good, toxic))
    docs += [(9000, None, "en", "", ""), (9001, "", None, "", ""), (9002, "river " * 50_000, "en", "", "")]
    labels.append((None, None, None))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score,label", [(score_quality, "quality")])
def test_classifiers_on_held_out_texts(labelled, score, label):
    docs, labels = labelled
    truth = {r.doc_id: r[label] for r in labels.collect()}
    got = {r.doc_id: r.score for r in score(docs, labels, F.col("doc_id") < 400, [F.col("doc_id")]).collect()}
    assert len(got) == docs.count() and all(0 <= s <= 1 for s in got.values())
    assert got[9000] == got[9001]
    assert np.mean([(got[i] >= 0.5) == truth[i] for i in range(400, 600)]) > 0.95
    nothing = score(docs, labels, F.lit(False), [F.col("doc_id")]).collect()
    assert len({round(r.score, 6) for r in nothing}) == 1
    assert score(docs.where("doc_id < 0"), labels, F.lit(True), [F.col("doc_id")]).collect() == []


def test_short_texts_need_small_tables(monkeypatch):
    monkeypatch.setattr(textbytes, "_powers", [np.ones(1, np.uint64)] * 2)
    assert len(textbytes.split_words([b"a few words"]).hash) == 3
    assert sum(p.nbytes for p in textbytes._powers) < 10_000


def test_benchmark_items_are_found_whole_only(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join(f"term{rng.randrange(3000)}" for _ in range(n))

    items = [(i, f"{prose(14)}? {prose(8)}.") for i in range(80)]
    docs = [(i, f"{prose(300)} {items[i][1].upper() if i % 2 else items[i][1]} {prose(50 * i)}") for i in range(20)]
    docs += [(100, prose(4000)), (101, items[30][1].split("?")[0] + " " + prose(90)), (102, None), (103, "")]
    given = spark.createDataFrame([(i, t, "en", "x", "y") for i, t in docs], DOCS).repartition(3)
    bench = spark.createDataFrame([*items, (500, None), (501, "")], "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in add_leaks(given.drop("leaks"), bench, [F.col("doc_id")]).collect()}
    assert got == {i: [i] if i < 20 else [] for i, _ in docs}
    assert all(r.leaks == [] for r in add_leaks(given, bench.where("item_id < 0"), [F.col("doc_id")]).collect())


def test_url_rules_and_trust(spark):
    rules = [("allow", "good.org/"), ("block", "good.org/bad/"), ("block", "evil.com/")]

    def link(*hosts):
        return " ".join(f'<a href="https://{h}/x">' for h in hosts)

    pages = [
        (1, "HTTP://WWW.Good.org/a?q#f", link("friend.net")), (2, "http://good.org/bad/x", None), (3, "http://evil.com", ""),
        (4, "http://friend.net/", ""), (5, "http://shady.net/p", link("evil.com")), (6, None, None), (7, "no scheme", ""),
        (8, "ftp://alone.info/z", ""), (4, "http://friend.net/", ""), (9, "http://notgood.org/bad/", ""),
    ]
    df = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    assert got == {
        1: ("www.good.org", "/a", "good.org/", "allow"), 2: ("good.org", "/bad/x", "good.org/bad/", "block"),
        3: ("evil.com", "", None, "block"), 4: ("friend.net", "/", None, "allow"), 5: ("shady.net", "/p", None, "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("alone.info", "/z", None, "allow"), 9: ("notgood.org", "/bad/", None, "allow"),
    }
    assert judge_urls(df.where("page_id < 0"), rules).collect() == []


def test_distrust_reaches_hosts_far_from_every_rule(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">' if i < 22 else "") for i in range(23)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.verdict for r in judge_urls(df, [("block", "h22.net/")]).collect()} == {"block"}


def test_spread_is_personalised_pagerank(spark):
    share = np.array([[0, 0.5, 0.5, 0], [0, 0, 1, 0], [0.25, 0, 0, 0.75], [0, 0, 0, 0]])
    edges = [("t", str(i), str(j), float(share[i, j])) for i, j in zip(*np.nonzero(share), strict=True)]
    seeds = np.array([0.5, 0, 0, 0.5])
    rank = seeds
    for _ in range(16):
        rank = 0.3 * seeds + 0.7 * rank @ share
    got = spread(
        spark.createDataFrame(edges, "walk string, src string, dst string, share double"),
        spark.createDataFrame([("t", "0", 0.5), ("t", "3", 0.5)], "walk string, host string, seed double"),
    )
    assert {r.host: r["rank"] for r in got.collect()} == pytest.approx({str(i): r for i, r in enumerate(rank)})


def test_pipeline_stages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_dir)
    assert mixed.columns == [*docs.columns, "copies"]
    assert 0 < mixed.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("doc_id is null"), sf_dir).collect() == []


def test_items_in_capitals_of_any_script_are_found(spark):
    item = "ΟΙ ΦΙΛΟΣΟΦΟΙ ΤΗΣ ΑΡΧΑΙΑΣ ΠΟΛΗΣ ΔΙΔΑΣΚΟΥΝ ΤΟΥΣ ΝΕΟΥΣ ΠΟΛΙΤΕΣ ΚΑΘΕ ΠΡΩΙ ΣΤΗΝ ΑΓΟΡΑ ΜΕ ΛΟΓΟΥΣ ΣΟΦΟΥΣ"
    docs = spark.createDataFrame([(1, f"x y {item} z"), (2, "x y z")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = add_leaks(docs, items, [F.col("doc_id")]).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {1: [5], 2: []}


def test_cut_texts_keep_their_replacement_characters(spark, sf_dir):
    shared = "é" * 40  # matches end within the letter after it, which starts with the same byte
    docs = spark.createDataFrame([(1, f"{shared} one"), (2, f"a � b {shared}ö two �")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, sf_dir).collect()}
    assert kept == {1: f"{shared} one", 2: "a � b  two �"}
