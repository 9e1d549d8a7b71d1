"""Benchmark passages in training text, found with an FM-index for each shard.

A task joins its documents to shards of a bounded number of words and indexes each: the
suffix order gives the Burrows-Wheeler text, a wavelet tree counts any word in any prefix of it, and backward
search narrows all test phrases at once to their suffix ranges. Every few positions the text position
is kept, from which hits are located. Words that no phrase has can't be in a hit: they
end a stretch of text, and stretches shorter than the shortest phrase aren't indexed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from bosun.llm.words import rows

# Lower-cases A-Z and blanks all other ASCII that is no digit or letter; bytes of other characters stay.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
WORD = re.compile(rb"[^ ]+")


def words(text: str | None) -> list[bytes]:
    """Lower-case words of digits, letters and any characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order, by doubling the sorted length; only ties are sorted again."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    size = 1
    while not first.all():
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))  # places in the order that share a rank
        at = order[tied]
        nxt = at + size
        second = np.where(nxt < n, rank[np.minimum(nxt, n - 1)] + 1, 0)
        group = rank[at]
        again = np.lexsort((second, group))
        order[tied] = at[again]
        group, second = group[again], second[again]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (second[1:] != second[:-1])))
        first[tied] = new
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        size *= 2
    return order


class WaveletTree:
    """Counts of any symbol before any place of a sequence, with one rank table for each bit of the symbols."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.bits = max(1, int(symbols - 1).bit_length())
        self.levels: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in range(self.bits - 1, -1, -1):
            bit = (text >> level) & 1
            ones = np.concatenate((np.zeros(1, np.int32), np.cumsum(bit, dtype=np.int32)))
            self.levels.append(ones)
            self.zeros.append(len(text) - int(ones[-1]))
            text = np.concatenate((text[bit == 0], text[bit == 1]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros_like(place)
        for i, (ones, zeros) in enumerate(zip(self.levels, self.zeros, strict=True)):
            one = (symbol >> (self.bits - 1 - i)) & 1 == 1
            place = np.where(one, zeros + ones[place], place - ones[place])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return place - start

    def symbol(self, place: np.ndarray) -> np.ndarray:
        """The symbols at the places."""
        out = np.zeros_like(place)
        for ones, zeros in zip(self.levels, self.zeros, strict=True):
            bit = ones[place + 1] - ones[place]
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
            out = out * 2 + bit
        return out


class FMIndex:
    """Backward search over a text of whole numbers from 0 (which no phrase has) to symbols - 1."""

    def __init__(self, text: np.ndarray, symbols: int, every: int = 8):
        text = np.append(text + 1, 0)  # one end, smaller than all
        order = suffix_order(text)
        self.size, self.every = len(text), every
        self.tree = WaveletTree(text[order - 1], symbols + 1)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols + 1))))
        self.sampled = order % every == 0
        self.positions = order[self.sampled]
        self.number = np.cumsum(self.sampled) - 1

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase, one in a row, filled up with -1 at its end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            live = np.flatnonzero((column >= 0) & (low < high))
            c = column[live] + 1
            low[live] = self.before[c] + self.tree.rank(c, low[live])
            high[live] = self.before[c] + self.tree.rank(c, high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of places in the suffix order: steps back in the text to the next kept position."""
        found, steps = np.full(len(places), -1), np.zeros(len(places), np.int64)
        open_ = np.arange(len(places))
        while len(open_):
            done = self.sampled[places[open_]]
            found[open_[done]] = self.positions[self.number[places[open_[done]]]] + steps[open_[done]]
            open_ = open_[~done]
            c = self.tree.symbol(places[open_])
            places[open_] = self.before[c] + self.tree.rank(c, places[open_])
            steps[open_] += 1
        return found


class Phrases:
    """The test phrases: every window of `size` words of each item, or the whole item if it is shorter."""

    def __init__(self, items: list[tuple[object, str | None]], size: int = 10):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for k, (_, text) in enumerate(items):
            item = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(1, len(item) - size + 1) if item else 0):
                found.setdefault(tuple(item[i : i + size]), set()).add(k)
        self.names = [name for name, _ in items]
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.table = np.full((len(found), size), -1, np.int64)
        for i, p in enumerate(found):
            self.table[i, : len(p)] = p
        self.shortest = int(self.lengths.min(initial=size))

    def stretches(self, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """Starts and ends of stretches without a foreign word that can hold a phrase."""
        edges = np.flatnonzero(np.diff(np.concatenate(([0], found > 0, [0]))))
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.shortest:
                yield start, end

    def hits(self, documents: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(document, first word, end, phrase) of every occurrence in documents of word numbers."""
        parts = [(d, start, end) for d, found in enumerate(documents) for start, end in self.stretches(found)]
        if not parts:
            return
        text = np.concatenate([np.append(documents[d][a:b], 0) for d, a, b in parts])
        begins = np.cumsum([0] + [b - a + 1 for _, a, b in parts])
        index = FMIndex(text, len(self.numbers) + 1)
        low, high = index.ranges(self.table)
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(counts)), counts)
        places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        at = index.locate(places)
        part = np.searchsorted(begins, at, "right") - 1
        for p, k, x in zip(phrase.tolist(), part.tolist(), at.tolist(), strict=True):
            d, start, _ = parts[k]
            first = int(start + x - begins[k])
            yield d, first, first + int(self.lengths[p]), p


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those joined that overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def test_phrases(benchmark: DataFrame, size: int, block_items: int) -> list[Broadcast]:
    """The test items' phrases in blocks of at most `block_items` items, sent to the executors. Test sets are small beside the text."""
    items = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").where("text is not null").toLocalIterator())
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(Phrases(block, size)) for block in iter(lambda: list(islice(items, block_items)), [])]


def searched(batches: Iterable[pa.RecordBatch], sent: list[Broadcast], shard_words: int) -> Iterator[list[tuple[dict, int, list[tuple[int, int]], set]]]:
    """Shards of rows, each row with its number of words, merged spans and items."""
    held: list[tuple[dict, int]] = []
    texts: list[list[np.ndarray]] = [[] for _ in sent]
    n = 0

    def found() -> list[tuple[dict, int, list[tuple[int, int]], set]]:
        spans: list[list[tuple[int, int]]] = [[] for _ in held]
        items: list[set] = [set() for _ in held]
        for b, numbers in zip(sent, texts, strict=True):
            for d, start, end, p in b.value.hits(numbers):
                spans[d].append((start, end))
                items[d].update(b.value.names[k] for k in b.value.items[p])
        return [(row, size, merged(s), i) for (row, size), s, i in zip(held, spans, items, strict=True)]

    for block in rows(batches):
        for r in block:
            ws = words(r["text"])
            held.append((r, len(ws)))
            for b, numbers in zip(sent, texts, strict=True):
                number = b.value.numbers.get
                numbers.append(np.fromiter((number(w, 0) for w in ws), np.int32, len(ws)))
            n += len(ws)
            if n >= shard_words:
                yield found()
                held, texts, n = [], [[] for _ in sent], 0
    if held:
        yield found()


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, size: int = 10, shard_words: int = 1_000_000, block_items: int = 20_000) -> DataFrame:
    """Where documents repeat test items: doc_id, n_words, spans (array of start, end in words), items (their item_ids, sorted as text).

    One row for each row of `docs`. Null texts have no words; items without words are never found; equal items are all named.
    """
    sent = test_phrases(benchmark, size, block_items)
    kind, item = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(to_arrow_type(item)))])

    def search(batches):
        for shard in searched(batches, sent, shard_words):
            out = [{"doc_id": r["doc_id"], "n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items, key=str)} for r, n, spans, items in shard]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind.simpleString()}, n_words long, spans array<struct<start: long, end: long>>, items array<{item.simpleString()}>"
    )


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and what stands between them; a line break takes their place."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(data.translate(PLAIN))]
    out, at = [], 0
    for start, end in spans:
        out.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*out, data[at:]]).decode("utf-8", "surrogatepass")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, shard_words: int = 1_000_000, block_items: int = 20_000) -> DataFrame:
    """The same rows and columns with all repeated test passages cut from `text`; rows of which nothing else is left go."""
    sent = test_phrases(benchmark, size, block_items)
    schema = to_arrow_schema(docs.schema)

    def clean(batches):
        for shard in searched(batches, sent, shard_words):
            out = [r | {"text": cut(r["text"], spans)} if spans else r for r, n, spans, _ in shard if not spans or sum(b - a for a, b in spans) < n]
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return docs.mapInArrow(clean, docs.schema)
