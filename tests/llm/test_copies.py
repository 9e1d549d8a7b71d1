"""Near-duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np

from bosun.llm.decontaminate import FMIndex, benchmark_spans, suffix_order, without_benchmark
from bosun.llm.neardup import near_duplicates, one_of_each
from bosun.llm.repeats import repeats, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def shingle_set(text: str | None) -> set:
    w = WORD.findall((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_equal_brute_force(make_docs, odd_texts, prose):
    base = prose(200, 1)
    copies = [edited(base, [(7 * i + 31 * k) % 200 for k in range(i % 6)]) for i in range(40)]
    texts = [*odd_texts, *copies, prose(100, 2), prose(100, 3), "Short One", "short one", base.upper()]
    group = list(range(len(texts)))
    sets = [shingle_set(t) for t in texts]
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(make_docs(texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_one_of_each_keeps_columns_and_clean_documents(make_docs, prose):
    docs = make_docs([prose(60, 1), prose(60, 2), prose(60, 1), None, ""])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_keeps_rows_without_id_and_one_of_equal_rows(spark, prose):
    rows = [(1, prose(60, 1)), (1, prose(60, 1)), (2, prose(60, 2)), (3, prose(60, 1)), (4, None), (4, None), (None, prose(60, 3)), (None, prose(60, 1))]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame([rows[i] for i in (0, 2, 4, 6, 7)], "doc_id long, text string").collect())


def test_one_of_each_sends_no_list_of_documents_to_all_tasks(make_docs, prose):
    plan = one_of_each(make_docs([prose(60, 1), prose(60, 2)]))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeats_equal_brute_force(make_docs, odd_texts, prose):
    shared = prose(50, 9)
    texts = [*odd_texts, f"{prose(40, 1)} {shared} {prose(30, 2)}", f"{shared} {prose(10, 3)}", f"{prose(34, 4)} x {prose(34, 4)}", prose(300, 5), f"{prose(36, 6)} y {prose(36, 6)}"]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    found = {r["doc_id"]: r for r in repeats(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert {j for s in found[k]["spans"] for j in range(s["start"], s["end"])} == gone
        assert (found[k]["n_words"], found[k]["kept_sha256"]) == (len(w), hashlib.sha256(left.encode()).hexdigest())


def test_without_repeats_cuts_the_text(make_docs, prose):
    shared = prose(40, 1)
    docs = make_docs([f"first {shared} end", f"{shared} last", None, "short\n text"])
    assert [r["text"] for r in without_repeats(docs).orderBy("doc_id").collect()] == ["first end", "last", None, "short\n text"]


def test_index_finds_every_phrase():
    rng = np.random.default_rng(2)
    for n in (1, 2, 30, 400):
        text = rng.integers(0, 4, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())
        index = FMIndex(text, 4, every=3)
        phrases = rng.integers(1, 4, (20, 3))
        for phrase, low, high in zip(phrases, *index.ranges(phrases), strict=True):
            want = [i for i in range(n - 2) if (text[i : i + 3] == phrase).all()]
            assert sorted(index.locate(np.arange(low, max(low, high)))) == want


def test_benchmark_passages(spark, make_docs, odd_texts, prose):
    items = [prose(25, 1), prose(12, 2), "Tiny, item!", None, "", prose(25, 1)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    part = " ".join(items[0].split()[5:17])
    texts = [*odd_texts, f"{prose(20, 7)} {part}; {prose(5, 8)}", "a TINY item indeed", prose(200, 9), items[1]]
    docs = make_docs(texts)
    found = {r["doc_id"]: ([tuple(s) for s in r["spans"]], r["items"]) for r in benchmark_spans(docs, benchmark, shard_words=100, block_items=2).collect()}
    n = len(odd_texts)
    assert {k: v for k, v in found.items() if v != ([], [])} == {n: ([(20, 32)], [0, 5]), n + 1: ([(1, 3)], [2]), n + 3: ([(0, 12)], [1])}
    left = {r["doc_id"]: r["text"] for r in without_benchmark(docs, benchmark).collect()}
    assert left == {i: t for i, t in enumerate(texts) if i < n or i == n + 2} | {n: f"{prose(20, 7)} \n; {prose(5, 8)}", n + 1: "a \n indeed"}
    assert benchmark_spans(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0
