"""Ranked search for words: the best documents for each item, by which of its terms they hold.

An inverted index is cut into segments of documents, each with its terms' documents and counts. A search joins the terms of
the items with the index and ranks each segment by itself:

* for each item, a document gets a mask with a bit for each term that it holds, and documents with the same mask form a group;
* a mask's maximum score is the sum of its terms' best gains in the segment;
* groups are scored in descending order of that maximum, until no other group can reach the best documents found so far.

Only a segment's best documents go on to the final ranking. Items are searched in blocks, so that a task holds one segment's
terms and one block of items, however many there are of either.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.llm.store import stored
from bosun.llm.words import rows

SEGMENT_BYTES = 16 << 20  # of text
BLOCK = 512  # items searched at a time

#: Lower-cases A-Z and makes a space of every ASCII byte that is neither a letter nor a digit. Other bytes belong to words.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text with repeats: runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


class Segment:
    """Documents whose terms are gathered until they fill a segment."""

    def __init__(self) -> None:
        self.size = 0
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.found: list[np.ndarray] = []  # for each document, the numbers of its distinct terms
        self.counts: list[np.ndarray] = []  # and how often each occurs
        self.ids: list[int] = []

    def add(self, doc_id: int, text: str | None) -> None:
        seen = Counter(terms(text))
        self.found.append(np.fromiter(map(self.numbers.__getitem__, seen), np.int32, len(seen)))
        self.counts.append(np.fromiter(seen.values(), np.int32, len(seen)))
        self.ids.append(doc_id)
        self.size += len(text or "")

    def batches(self, name: int) -> Iterator[pa.RecordBatch]:
        """A row for each term: how many documents hold it, how often in all, which ones and each one's count.

        The empty term stands for the segment itself: its doc_ids and their lengths.
        """
        lengths = np.array([c.sum() for c in self.counts], np.int32)
        own = [[name], [b""], [np.count_nonzero(lengths)], [lengths.sum(dtype=np.int64)], [np.array(self.ids, np.int64).tobytes()], [lengths.tobytes()]]
        yield pa.record_batch([pa.array(x, t) for x, t in zip(own, INDEX.types, strict=True)], schema=INDEX)
        found, counts = np.concatenate(self.found), np.concatenate(self.counts)
        docs = np.repeat(np.arange(len(self.ids), dtype=np.int32), [len(f) for f in self.found])
        order = np.argsort(found, kind="stable")
        n_docs = np.bincount(found, minlength=len(self.numbers))
        n_terms = np.bincount(found, counts, len(self.numbers)).astype(np.int64)
        edges = pa.py_buffer(np.concatenate(([0], 4 * np.cumsum(n_docs))).astype(np.int32))
        cut = [pa.Array.from_buffers(pa.binary(), len(n_docs), [None, edges, pa.py_buffer(x[order])]) for x in (docs, counts)]
        yield pa.record_batch([pa.array(np.full(len(n_docs), name)), pa.array(self.numbers, pa.binary()), pa.array(n_docs), pa.array(n_terms), *cut], schema=INDEX)


INDEX = pa.schema([("segment", pa.int64()), ("term", pa.binary()), ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary())])


def index(docs: DataFrame) -> DataFrame:
    """The inverted index of `docs` (integer doc_id, text), written to the shared folder. Rows without a doc_id are left out."""

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        segment = Segment()
        for block in rows(batches):
            for r in block:
                segment.add(r["doc_id"], r["text"])
                if segment.size >= SEGMENT_BYTES:
                    yield from segment.batches(name)
                    name, segment = name + 1, Segment()
        if segment.ids:
            yield from segment.batches(name)

    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return stored(found.mapInArrow(segments, "segment long, term binary, n_docs long, n_terms long, docs binary, counts binary"), "term-index")


def item_terms(items: DataFrame) -> DataFrame:
    """(item, term) for each distinct term of the texts."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rows(batches):
            pairs = [(r["item"], t) for r in block for t in dict.fromkeys(terms(r["text"]))]
            yield pa.RecordBatch.from_pydict({"item": [i for i, _ in pairs], "term": [t for _, t in pairs]}, schema=pa.schema([("item", pa.int64()), ("term", pa.binary())]))

    return items.select("item", "text").mapInArrow(split, "item long, term binary")


def best_documents(postings: list[np.ndarray], gains: list[np.ndarray], ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the `top` documents for one item: highest score first, then smallest id; scores above 0 only.

    `postings` has for each of the item's terms the sorted documents that hold it, `gains` what it adds to each one's score.
    """
    width = -(-len(postings) // 64)
    masks = np.zeros((len(ids), width), np.uint64)
    for i, held in enumerate(postings):
        masks[held, i // 64] |= np.uint64(1 << (i % 64))
    docs = np.flatnonzero(masks.any(1))
    kinds, kind = np.unique(masks[docs, 0], return_inverse=True) if width == 1 else np.unique(masks[docs], axis=0, return_inverse=True)
    bits = np.unpackbits(np.ascontiguousarray(kinds).view(np.uint8).reshape(len(kinds), 8 * width), axis=1, bitorder="little")[:, : len(postings)]
    highest = bits @ np.array([g.max() for g in gains], np.int64)

    by_highest = np.argsort(-highest, kind="stable")
    place = np.empty_like(by_highest)
    place[by_highest] = np.arange(len(by_highest))
    docs = docs[np.argsort(place[kind.reshape(-1)], kind="stable")]
    limits = np.repeat(highest[by_highest], np.bincount(kind.reshape(-1), minlength=len(kinds))[by_highest])

    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    done, step = 0, 2 * top
    while done < len(docs) and (len(best) < top or limits[done] >= scores[-1]):
        some = np.sort(docs[done : done + step])
        score = np.zeros(len(some), np.int64)
        for held, gain in zip(postings, gains, strict=True):
            at = np.minimum(np.searchsorted(held, some), len(held) - 1)
            score += np.where(held[at] == some, gain[at], 0)
        best, scores = np.concatenate((best, some)), np.concatenate((scores, score))
        order = np.lexsort((ids[best], -scores))[:top]
        best, scores = best[order], scores[order]
        done, step = done + step, 2 * step
    return best[scores > 0], scores[scores > 0]


def search(found: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `top` documents of each item, from an `index`.

    Scores above 0 only; equal scores are ranked by doc_id. `items` has item_id and text. Each row of it is an item of its own,
    also if its id is null or repeated; one without terms finds nothing. With N documents that have a term, of which df hold
    the term, a term weighs floor(1000 * ln((2N + 2) / (2df + 1))). It adds weight * (10^9 * tf div (1000 * tf + 20 * m)) to
    the score of a document that has it tf times, where m is 50 + (50 * its number of terms * N) div all terms.
    """
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    blocks = max(1, -(-items.count() // BLOCK))
    n_docs, length = found.where(F.col("term") == b"").select(F.sum("n_docs"), F.sum("n_terms")).first()
    if not length:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)

    wanted = stored(item_terms(items), "item-terms")
    held = found.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    asked = wanted.join(held, "term").groupBy("term", block.alias("block")).agg(F.first(weight).alias("weight"), F.collect_list("item").alias("items"))
    everywhere = found.sparkSession.range(blocks).select(F.lit(b"").alias("term"), F.col("id").alias("block"), F.lit(0).cast("long").alias("weight"), F.array().cast("array<long>").alias("items"))

    def ranked(group: pa.Table) -> pa.Table:
        parts = group.to_pydict()
        own = parts["term"].index(b"")
        ids, lengths = np.frombuffer(parts["docs"][own], np.int64), np.frombuffer(parts["counts"][own], np.int32).astype(np.int64)
        m = 50 + 50 * lengths * n_docs // length
        postings, gains, by_item = [], [], defaultdict(list)
        for i, (docs, counts, weight, asking) in enumerate(zip(parts["docs"], parts["counts"], parts["weight"], parts["items"], strict=True)):
            held, tf = np.frombuffer(docs, np.int32), np.frombuffer(counts, np.int32).astype(np.int64)
            postings.append(held)
            gains.append(weight * (10**9 * tf // (1000 * tf + 20 * m[held])) if i != own else tf)
            for item in asking:
                by_item[item].append(i)
        out = {"item": [], "doc_id": [], "score": []}
        for item, its in by_item.items():
            docs, scores = best_documents([postings[i] for i in its], [gains[i] for i in its], ids, top)
            out["item"] += [item] * len(docs)
            out["doc_id"] += ids[docs].tolist()
            out["score"] += scores.tolist()
        return pa.table(out, schema=pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    parts = found.drop("n_docs", "n_terms").join(asked.union(everywhere), "term").groupBy("segment", "block")
    best = parts.applyInArrow(ranked, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = best.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(items.drop("text"), "item").select("item_id", "rank", "doc_id", "score")
