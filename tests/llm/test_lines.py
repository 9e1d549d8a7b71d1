"""Common lines against a plain count. All texts are made up for the tests."""

import hashlib
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bosun.llm import queries
from bosun.llm.lines import without_common_lines, without_places

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def plain(texts, enough, min_chars=1):
    held = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or held[key(line)] < enough]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(3)
    pool = ["Share this page", " share THIS page\r", "É menu", "é menu", "É MENU", "", "  ", "ok", *(f"line {i}" for i in range(40))]
    return odd_texts + ["\n".join(rng.choices(pool, weights=[9] * 8 + [1] * 40, k=rng.randrange(1, 12))) for _ in range(150)]


@pytest.mark.parametrize(("batches", "fanout", "min_chars"), [(1, 4, 1), (5, 2, 1), (3, 2, 3)])
def test_equals_a_plain_count(make_docs, texts, batches, fanout, min_chars):
    found = without_common_lines(make_docs(texts), 10, min_chars, batches, fanout)
    assert found.columns == ["doc_id", "text", "n", "n_lines", "n_dropped"]
    rows = found.orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, r.text) for r in rows] == plain(texts, 10, min_chars)


def test_query_counts_lines_of_ten_documents(spark, make_docs, folder, texts):
    rows = queries.common_lines(spark, folder(documents=make_docs(texts))).orderBy("doc_id").collect()
    want = [(i, n, gone, hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest()) for i, (n, gone, t) in enumerate(plain(texts, 10))]
    assert [tuple(r) for r in rows] == want


def test_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(None, "menu\na")] * 2 + [(7, "menu\nb"), (7, "c\nmenu"), (7, None)]
    found = without_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=4)
    assert sorted((r.text, r.n_dropped) for r in found.collect()) == [("", 0), ("a", 1), ("a", 1), ("b", 1), ("c", 1)]


def test_empty_table(make_docs, spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_without_places(spark):
    df = spark.createDataFrame([([], ["a", "b"]), ([0, 1], ["a", "b"]), ([1, 3], list("abcde")), ([4], list("abcde"))], "p array<int>, x array<string>")
    assert [r[0] for r in df.select(F.array_join(without_places(F.col("x"), F.col("p")), "")).collect()] == ["ab", "", "ace", "abcd"]
