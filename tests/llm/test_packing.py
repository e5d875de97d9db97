"""Packed sequences against the tokenizer itself and against all choices of lengths."""

import itertools
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from usagelens.llm.packing import WordEncoder, closest_fill, pack_documents

FIELDS = "doc_id long, text string, ids string, offset int"
#: Made-up words and marks: capitals before combining marks, special tokens, contractions, odd white space.
PARTS = ["word", "WORD", "don't", "J̌", "T̈h", "İ", "é.", "…", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "12", "a1b", "###", " ", "\n\t", "\x1c", "\x00", "Ω", "中文", "x" * 60, "."]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoder(definition):
    return WordEncoder(definition)


def _ids(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=9).map("".join), max_size=4))
def test_words_encode_as_whole_texts_do(encoder, texts):
    got = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode([t.encode() for t in texts])]
    assert got == [_ids(encoder.tokenizer, t) for t in texts]


def test_a_repeated_word_is_looked_up_once(definition):
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    encoder = WordEncoder(definition)
    encoder.known = Counted()
    encoder.encode([b"one word " * 500, b"another word " * 500])
    assert encoder.known.asked <= 6


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=8), st.integers(1, 60))
def test_no_choice_of_lengths_comes_closer(lengths, room):
    counts = Counter(lengths)
    taken = closest_fill(counts, room)
    assert all(n <= counts[k] for k, n in taken.items())
    sums = (sum(c) for n in range(len(lengths) + 1) for c in itertools.combinations(lengths, n))
    assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_every_token_has_one_place(spark, definition):
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("Lo", "ri", "été") for b in ("mar", "na.", "x")]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([3, 20, 70, 600])))) for i in range(400)] + [(900, None), (901, ""), (902, " \n")]
    rows += rows[:5]
    df = spark.createDataFrame([(i, t, "own", 7) for i, t in rows], FIELDS).repartition(6)
    pieces = pack_documents(df, definition, end_id=2, capacity=256).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, len(ids)))
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
    sizes = []
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        sizes.append(sum(n for _, n in parts))
    assert sum(n < 256 for n in sizes) <= 8
    assert all(n & (n - 1) == 0 and n <= 256 for n in sizes)

    tokenizer = Tokenizer.from_str(json.dumps(json.loads(definition)))
    times = Counter(i for i, _ in rows)
    for doc_id, text in rows:
        whole = [*_ids(tokenizer, text or ""), 2]
        covered = Counter()
        for start, ids, n in documents[doc_id]:
            assert n == len(whole)
            assert ids == whole[start : start + len(ids)]
            covered.update(range(start, start + len(ids)))
        assert covered == Counter(dict.fromkeys(range(len(whole)), times[doc_id]))


def test_nothing_to_pack(spark, definition):
    assert pack_documents(spark.createDataFrame([], FIELDS), definition, end_id=2).collect() == []
