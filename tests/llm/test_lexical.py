"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from bosun.llm import lexical, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(docs, items, top):
    """Every document scored for every item."""
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(TERM.findall((text or "").translate(LOWER))) if c[t])
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made(odd_texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "naïve", "C3", "don't", "x_y"]
    docs = odd_texts + [" ".join(rng.choices(words, weights=[60 / (i + 1) for i in range(65)], k=rng.randrange(1, 60))) for _ in range(300)]
    items = ["w0 w1 w30", "W5, w5; été!", "", None, "nowhere", " ".join(words) + " " + " ".join(f"z{i}" for i in range(80)), "w1 w40 same text", "don t x y"]
    return docs, items


def test_query_equals_scoring_everything(spark, make_docs, folder, made):
    docs, items = made
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = queries.ranked_search(spark, folder(documents=make_docs(docs), benchmark=benchmark))
    assert sorted(tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in found.collect()) == plain(list(enumerate(docs)), list(enumerate(items)), 50)


def test_small_segments_and_blocks_change_nothing(spark, make_docs, made, monkeypatch):
    docs, items = made
    monkeypatch.setattr(lexical, "BLOCK", 3)
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lexical.search(lexical.index(make_docs(docs).repartition(7)), asked, top=4)
    assert sorted(tuple(r[c] for c in ("item_id", "rank", "doc_id", "score")) for r in found.collect()) == plain(list(enumerate(docs)), list(enumerate(items)), 4)


def test_more_terms_than_bits_in_a_word():
    rng = np.random.default_rng(1)
    ids = rng.permutation(500)
    postings = [np.flatnonzero(rng.random(500) < 0.1) for _ in range(150)]
    gains = [rng.integers(1, 50, len(p)) for p in postings]
    scores = np.zeros(500, np.int64)
    for p, g in zip(postings, gains, strict=True):
        scores[p] += g
    order = np.lexsort((ids, -scores))[:20]
    docs, found = lexical.best_documents(postings, gains, ids, 20)
    assert docs.tolist() == order.tolist() and found.tolist() == scores[order].tolist()


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "some word"), (3, "word"), (3, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "word"), (1, "word")], "item_id long, text string")
    assert sorted(r.doc_id for r in lexical.search(lexical.index(docs), items).collect()) == [3, 3, 3, 3]
    assert lexical.search(lexical.index(docs.limit(0)), items).count() == 0
    assert lexical.search(lexical.index(docs), items.limit(0)).count() == 0
