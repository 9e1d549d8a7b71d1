"""A probabilistic suffix tree over the letters of words, and a plain word count model beside it.

Texts are read as lower-case words (A-Z only), each ended by a space, and one end. The tree's states are the last
letters seen, up to `depth`. A longer state stays only if it is common enough and if what follows it
differs from what follows the next shorter one. Its distribution leans on the shorter one's, so every
text has a probability, and each letter is scored from the longest state that fits.

All counts cover all training documents: tasks count blocks of text, and the sums are shuffled, hundreds of keys to a row.
The tree grows with the text: a state needs a fixed count, not a share. It is a table, grown and searched in
subtrees: all states that end in the same three letters meet in one task. Only states of up to two letters, which
the alphabet bounds, are at hand everywhere. Probabilities of letters after common states and counts of common
words, those with a fixed share of all, are sent to the tasks that read texts; texts ask for all others in
packs, and get their sums back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bosun.llm.store import stored
from bosun.llm.words import mixed, rows, word_hashes

END = b"\n"
SHORT = 2  # letters of the longest states that are at hand everywhere
PARTS = 2039  # of the words and subtrees that texts ask for; a prime, so that both spread evenly
PACKED = "word boolean, part int, pack binary"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def letters(found: list[bytes], depth: int) -> bytes:
    """The text as the tree reads it, behind `depth` ends."""
    return END * depth + b"".join([w + b" " for w in found]) + END


def grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every letter with the `depth` before it as one number, and the text that it is in.

    The letter before comes first, then those further back, then the letter itself: grams in order are
    also in the order of their states at any depth.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    out = np.zeros(max(0, len(data) - depth), np.uint64)
    for i in [*range(1, depth + 1), 0]:
        out = (out << np.uint64(8)) | data[depth - i : len(data) - i]
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= depth
    return out[inside[depth:]], owner[inside]


def state(gram: np.ndarray, d: int, depth: int) -> np.ndarray:
    """The number of the state made of the last `d` letters before the gram's own."""
    return (gram >> np.uint64(8 * (depth - d + 1))) | np.uint64(d << 48)


@dataclass
class SuffixTree:
    """States in order with their counts and numbers of different followers, and the counts of each follower."""

    depth: int
    states: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    followers: np.ndarray  # place of the state * 256 + letter, in order
    times: np.ndarray

    def log10(self, gram: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last letter after those before it; fastest for distinct grams in order.

        Many grams share their shorter ends, so each distinct end is looked up once, from the shortest on.
        """
        ends, back = [gram], []
        for _ in range(self.depth):
            shorter, place = np.unique((ends[-1] >> np.uint64(16)) << np.uint64(8) | (ends[-1] & np.uint64(255)), return_inverse=True)
            ends.append(shorter)
            back.append(place)
        p, known = np.full(len(ends[-1]), 1 / 256), np.full(len(ends[-1]), len(self.states) > 0)
        for d in range(self.depth + 1):
            end = ends.pop()
            live = np.flatnonzero(known)  # only known states can have longer ones
            want = end[live] >> np.uint64(8) | np.uint64(d << 48)
            at = np.minimum(np.searchsorted(self.states, want), len(self.states) - 1)
            known[live] = self.states[at] == want
            live, at = live[known[live]], at[known[live]]
            want = at.astype(np.int64) * 256 + (end[live] & np.uint64(255)).astype(np.int64)
            place = np.minimum(np.searchsorted(self.followers, want), len(self.followers) - 1)
            seen = np.where(self.followers[place] == want, self.times[place], 0)
            p[live] = (seen + self.kinds[at] * p[live]) / (self.counts[at] + self.kinds[at])
            if back:
                place = back.pop()
                p, known = p[place], known[place]
        return np.log10(p)


def tree_of(keys: np.ndarray, n: np.ndarray, depth: int) -> SuffixTree:
    """The tree of the given rows: each a state * 256 + letter, in order, with its count."""
    states, first, place = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
    counts = np.add.reduceat(n, first) if len(first) else n
    return SuffixTree(depth, states, counts, np.bincount(place, minlength=len(states)), place.astype(np.int64) * 256 + (keys & np.uint64(255)).astype(np.int64), n)


def common_enough(keys: np.ndarray, n: np.ndarray, least_count: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of states seen `least_count` times, and of the empty state."""
    tree = tree_of(keys, n, 0)
    stays = ((tree.counts >= least_count) | (tree.states >> np.uint64(48) == 0))[tree.followers >> 8]
    return keys[stays], n[stays]


def grow(keys: np.ndarray, n: np.ndarray, depth: int, least_gain: float) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a subtree without states of which the followers tell less than `least_gain` nats more than the shorter state's, unless a longer one needs them.

    The rows must hold every shorter state of each state; those of up to SHORT letters always stay.
    """
    tree = tree_of(keys, n, depth)
    states, place, letter = tree.states, tree.followers >> 8, tree.followers & 255
    level = (states >> np.uint64(48)).astype(np.int64)
    shorter = np.where(level > 0, level - 1, 0).astype(np.uint64)
    parent = np.searchsorted(states, ((states & np.uint64((1 << 48) - 1)) >> np.uint64(8)) | (shorter << np.uint64(48)))
    p, q = n / tree.counts[place], n[np.searchsorted(tree.followers, parent[place] * 256 + letter)] / tree.counts[parent[place]]
    keep = (np.bincount(place, n * np.log(p / q), len(states)) >= least_gain) | (level <= SHORT)
    for d in range(depth, SHORT, -1):
        keep[parent[keep & (level == d)]] = True
    return keys[keep[place]], n[keep[place]]


def subtrees(batches: Iterable[pa.RecordBatch], size: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """`key` and `n` of rows in order of `root`, about `size` at a time, with all rows of a root together."""
    held: list[pa.RecordBatch] = []
    count, least = 0, size

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["key"].to_numpy().astype(np.uint64), table["n"].to_numpy()

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= least:
            table = pa.Table.from_batches(held)
            root = table["root"].to_numpy()
            cut = int(np.searchsorted(root, root[-1]))
            if cut:
                yield columns(table.slice(0, cut))
            held, count = table.slice(cut).to_batches(), table.num_rows - cut
            least = max(size, 2 * count)
    if count:
        yield columns(pa.Table.from_batches(held))


def added(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its numbers."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def pressed(a: np.ndarray, b: np.ndarray, cuts: list[int]) -> pa.Array:
    """The pairs of 64-bit numbers between each two cuts as one value: the first bytes of all, then the second ones and so on, compressed."""
    both = np.stack([a.view(np.int64), b.view(np.int64)], axis=1).view(np.uint8)
    press = zstandard.ZstdCompressor(level=1).compress
    return pa.array([press(both[i:j].T.tobytes()) for i, j in zip(cuts, cuts[1:], strict=False)], pa.binary())


def opened(packs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of each value made by `pressed`, as two columns of integers."""
    read = zstandard.ZstdDecompressor().decompress
    for pack in packs:
        both = np.ascontiguousarray(np.frombuffer(read(pack.as_py()), np.uint8).reshape(16, -1).T).view(np.int64)
        yield both[:, 0], both[:, 1]


def packed(word: bool | None, keys: np.ndarray, n: np.ndarray) -> dict[str, pa.Array]:
    """Columns with one row for each of up to 4,096 parts of the keys, which are distinct and in order, with their counts.

    A gram's part depends on its state's last four letters, so that the keys of a part have their first bytes in common.
    """
    part = (mixed(keys if word else keys >> np.uint64(24)) >> np.uint64(52)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(keys)] if len(keys) else [0]
    return {
        "word": pa.array([word] * (len(cuts) - 1), pa.bool_()),
        "part": pa.array(part[cuts[:-1]].astype(np.int32)),
        "pack": pressed(keys[order], n[order], cuts),
    }


def unpacked(packs: DataFrame) -> DataFrame:
    """word, key and n of packed counts: each key once, with the sum of its counts. A task holds one part's distinct keys at a time."""

    def summed(batches):
        held, size, least, now = [], 0, 1 << 20, None

        def all_held():
            return added(*(np.concatenate(x) for x in zip(*held, strict=True)))

        def done():
            keys, n = all_held()
            for i in range(0, len(keys), 1 << 20):
                k = keys[i : i + (1 << 20)]
                yield pa.RecordBatch.from_arrays([pa.array([now[0]] * len(k), pa.bool_()), pa.array(k.view(np.int64)), pa.array(n[i : i + (1 << 20)])], ["word", "key", "n"])

        for batch in batches:
            for word, part, (keys, n) in zip(batch["word"], batch["part"], opened(batch["pack"]), strict=True):
                if now != (word.as_py(), part.as_py()):
                    if held:
                        yield from done()
                    held, size, least, now = [], 0, 1 << 20, (word.as_py(), part.as_py())
                held.append((keys.view(np.uint64), n))
                size += len(keys)
                if size > least:
                    held = [all_held()]
                    size = len(held[0][0])
                    least = max(1 << 20, 2 * size)
        if held:
            yield from done()

    return packs.repartition("word", "part").sortWithinPartitions("word", "part").mapInArrow(summed, "word boolean, key long, n long")


def blocks(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[tuple[list[dict], list[list[bytes]]]]:
    for block in rows(batches, size):
        if block:
            yield block, [words(r["text"]) for r in block]


@dataclass
class LanguageModel:
    """The tree and the word counts it stands beside: all of both as tables, the common ones at hand."""

    depth: int
    short: tuple[np.ndarray, np.ndarray]  # rows of the states of up to SHORT letters
    tree: DataFrame  # root, key and n of all longer states' rows
    tokens: int
    vocabulary: int
    ends: int
    word_counts: DataFrame
    common_words: tuple[np.ndarray, np.ndarray]
    common_grams: tuple[np.ndarray, np.ndarray]


def log10_of(grams: DataFrame, tree: DataFrame, short: tuple[np.ndarray, np.ndarray], depth: int) -> DataFrame:
    """key and value: the log10 probability of the last letter of each gram in `key`; grams must be distinct."""
    sent = grams.sparkSession.sparkContext.broadcast(short)

    def searched(batches):
        keys, times = sent.value
        for key, n in subtrees(batches):
            wanted, own = np.sort(key[n == 0]), np.flatnonzero(n)
            own = own[np.argsort(key[own])]
            if len(wanted):
                found = tree_of(np.concatenate([keys, key[own]]), np.concatenate([times, n[own]]), depth).log10(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(found)], ["key", "value"])

    wanted = grams.select(F.shiftright("key", 8 * (depth - SHORT)).alias("root"), "key", F.lit(0).cast("long").alias("n"))
    return tree.union(wanted).repartition("root").sortWithinPartitions("root").mapInArrow(searched, "key long, value double")


def train(docs: DataFrame, depth: int = 6, least_count: int = 5, least_gain: float = 10.0, word_share: float = 2e-6, gram_share: float = 1e-7) -> LanguageModel:
    """Counts words and letters of all `docs` and grows the tree. Null texts are empty; no documents give a uniform model.

    `depth` is 3 to 6. The two shares say which words and grams are common enough to be at hand; they don't change any score.
    """

    def counted(batches):
        ends, held, size = 0, {True: [], False: []}, 0

        def add_up() -> int:
            """Leave one part of distinct keys for words and one for grams, and tell how many keys there are."""
            for word, parts in held.items():
                if len(parts) > 1:
                    held[word] = [added(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))]
            return sum(len(k) for parts in held.values() for k, _ in parts)

        def summed():
            add_up()
            for word, parts in held.items():
                for keys, n in parts:
                    yield pa.RecordBatch.from_pydict(packed(word, keys, n))
                held[word] = []

        for _, found in blocks(batches):
            ends += len(found)
            held[True].append(np.unique(word_hashes([w for ws in found for w in ws]), return_counts=True))
            held[False].append(np.unique(grams([letters(ws, depth) for ws in found], depth)[0], return_counts=True))
            size += len(held[True][-1][0]) + len(held[False][-1][0])
            if size > 4_000_000:
                size = add_up()
                if size > 2_500_000:  # most keys are distinct, so that holding them longer saves little
                    yield from summed()
                    size = 0
        yield from summed()
        yield pa.RecordBatch.from_pydict(packed(None, np.zeros(1, np.uint64), np.array([ends])))

    sums = stored(unpacked(docs.select("text").mapInArrow(counted, PACKED)), "counts")
    total = {r["word"]: r for r in sums.groupBy("word").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    n = {k: total[k]["n"] if k in total else 0 for k in (True, False, None)}
    grams_ = sums.where("not word").select(F.shiftright("key", 8 * (depth - SHORT)).alias("root"), "key", "n")
    found = grams_.groupBy(F.shiftright("root", 8).alias("state"), F.expr("key & 255").alias("letter")).agg(F.sum("n").alias("n")).toArrow()
    last = (found["state"].to_numpy().astype(np.uint64) << np.uint64(8)) | found["letter"].to_numpy().astype(np.uint64)
    levels = [added(state(last, d, SHORT) << np.uint64(8) | (last & np.uint64(255)), found["n"].to_numpy()) for d in range(SHORT + 1)]
    short = common_enough(np.concatenate([k for k, _ in levels]), np.concatenate([m for _, m in levels]), least_count)
    sent = docs.sparkSession.sparkContext.broadcast(short)

    def grown(batches):
        for gram, times in subtrees(batches):
            levels = [added(state(gram, d, depth) << np.uint64(8) | (gram & np.uint64(255)), times) for d in range(SHORT + 1, depth + 1)]
            keys, m = common_enough(np.concatenate([k for k, _ in levels]), np.concatenate([m for _, m in levels]), least_count)
            keys, m = grow(np.concatenate([sent.value[0], keys]), np.concatenate([sent.value[1], m]), depth, least_gain)
            keys, m = keys[len(sent.value[0]) :], m[len(sent.value[0]) :]
            level = keys >> np.uint64(56)
            root = ((keys & np.uint64((1 << 56) - 1)) >> np.uint64(8)) >> (np.uint64(8) * (level - np.uint64(SHORT + 1)))
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (root, keys, m)], ["root", "key", "n"])

    tree = stored(grams_.repartition("root").sortWithinPartitions("root").mapInArrow(grown, "root long, key long, n long"), "tree")
    common = log10_of(grams_.where(F.col("n") >= max(1, gram_share * n[False])).select("key"), tree, short, depth).toArrow().sort_by("key")
    word_counts = sums.where("word").select("key", "n")
    top = word_counts.where(F.col("n") >= max(1, word_share * n[True])).toArrow().sort_by("key")
    return LanguageModel(
        depth,
        short,
        tree,
        n[True] + n[None],
        (total[True]["kinds"] if True in total else 0) + (n[None] > 0),
        n[None],
        word_counts,
        (top["key"].to_numpy().astype(np.int64), top["n"].to_numpy().astype(np.int64)),
        (common["key"].to_numpy().astype(np.uint64), common["value"].to_numpy()),
    )


def placed(wanted: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in `keys`, which are in order, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def looked_up(key: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key, with NaN for those that aren't among `keys`, which are in order."""
    place, kinds = pd.factorize(key)
    order = np.argsort(kinds)
    at, hit = placed(kinds[order], keys)
    found = np.full(len(kinds), np.nan)
    found[order[hit]] = values[at[hit]]
    return found[place]


def asked(word: bool, keys: np.ndarray, refs: np.ndarray, depth: int) -> dict[str, pa.Array]:
    """Columns with one row for each part of the keys: a pack of them with the texts that have them, which are in order."""
    last, order = refs[-1], np.argsort(keys)
    keys, refs = keys[order], refs[order]
    part = ((keys if word else keys >> (8 * (depth - SHORT))) % PARTS).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    part = part[order].astype(np.int32)
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(keys)]
    n = len(cuts) - 1
    return {"texts": pa.array(np.full(n, last)), "word": pa.array([word] * n), "part": pa.array(part[cuts[:-1]]), "pack": pressed(keys[order], refs[order], cuts)}


def seldom_sums(packs: DataFrame, model: LanguageModel) -> DataFrame:
    """ref, n_known, words and letters: what the seldom words and letters in `packs` add to the sums of their texts.

    Part by part, words and subtrees meet the packs that ask for them. Each pack goes back with values in place of
    its keys, to where all packs of the same texts are added up, so that the work grows with the text alone.
    """
    sent = packs.sparkSession.sparkContext.broadcast(model.short)
    depth = model.depth

    def answered(batches):
        short = sent.value
        own, asks, texts = [], [], []
        n_own = n_asks = 0
        now = None

        def answer():
            """The packs held, with the values of their keys."""
            nonlocal asks, texts, n_asks
            if not asks:
                return
            keys, refs = (np.concatenate(x) for x in zip(*asks, strict=True))
            cuts = np.cumsum([0, *(len(k) for k, _ in asks)]).tolist()
            known, n = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in own)]) for i in (0, 1))
            order = np.argsort(known)
            known, n = known[order], n[order]
            if now[0]:
                value = np.nan_to_num(looked_up(keys, known, np.log10(n + 1.0)))
            else:
                place, kinds = pd.factorize(keys.view(np.uint64))
                order = np.argsort(kinds)
                each = np.empty(len(kinds))
                each[order] = tree_of(np.concatenate([short[0], known.view(np.uint64)]), np.concatenate([short[1], n]), depth).log10(kinds[order])
                value = each[place]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.int64()), pa.array([bool(now[0])] * len(texts)), pressed(refs, value, cuts)], ["texts", "word", "pack"])
            asks, texts, n_asks = [], [], 0

        for batch in batches:
            word, part, asking = (batch[c].to_numpy(zero_copy_only=False) for c in ("word", "part", "asking"))
            cuts = [*np.flatnonzero(np.diff((part.astype(np.int64) * 2 + word) * 2 + asking, prepend=-1)).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if now != (word[a], part[a]):
                    if now and (now[0] != word[a] or n_own + n_asks > 500_000):
                        yield from answer()
                        own, n_own = [], 0
                    now = (word[a], part[a])
                some = batch.slice(a, b - a)
                if not asking[a]:
                    own.append((some["key"].to_numpy(), some["n"].to_numpy()))
                    n_own += b - a
                    continue
                for of, pack in zip(some["texts"].to_pylist(), opened(some["pack"]), strict=True):
                    asks.append(pack)
                    texts.append(of)
                    n_asks += len(pack[0])
                    if n_asks > 1_000_000:
                        yield from answer()
        yield from answer()

    def added_up(batches):
        held, now = [], None

        def sums():
            refs, value = (np.concatenate(x) for x in zip(*held, strict=True))
            place, ref = pd.factorize(refs)
            total, none = np.bincount(place, value, len(ref)), np.zeros(len(ref))
            n_known = np.bincount(place[value > 0], minlength=len(ref)) if now[1] else none.astype(np.int64)  # unknown words have the value 0
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ref, n_known, total if now[1] else none, none if now[1] else total)], ["ref", "n_known", "words", "letters"])

        for batch in batches:
            for texts, word, (refs, value) in zip(batch["texts"].to_pylist(), batch["word"].to_pylist(), opened(batch["pack"]), strict=True):
                if held and now != (texts, word):
                    yield from sums()
                    held = []
                now = (texts, word)
                held.append((refs, value.view(np.float64)))
        if held:
            yield from sums()

    shape = StructType.fromDDL("texts long, word boolean, part int, asking boolean, key long, n long, pack binary")

    def known(table: DataFrame, word: bool, by: str) -> DataFrame:
        return table.select(F.lit(word).alias("word"), F.pmod(by, F.lit(PARTS)).cast("int").alias("part"), F.lit(False).alias("asking"), "key", "n").to(shape)

    wanted = packs.withColumn("asking", F.lit(True)).to(shape)
    every = known(model.word_counts, True, "key").union(known(model.tree, False, "root")).union(wanted)
    answers = every.repartition("word", "part").sortWithinPartitions("word", "part", "asking").mapInArrow(answered, "texts long, word boolean, pack binary")
    return answers.repartition("texts").sortWithinPartitions("texts", "word").mapInArrow(added_up, "ref long, n_known long, words double, letters double")


def scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, word_score and score of every document; doc_id must be unique.

    `score` is the tree's log10 probability of the text. `word_score` sums log10((c + 1) / (N + V + 1)) over the words and the end,
    with a token's count c, N tokens and V different ones in training; n_known of them have c > 0.
    """
    kind = docs.schema["doc_id"].dataType
    spec = pa.schema([("doc_id", to_arrow_type(kind)), ("ref", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("words", pa.float64()), ("letters", pa.float64())])
    pack = pa.schema([("texts", pa.int64()), ("word", pa.bool_()), ("part", pa.int32()), ("pack", pa.binary())])
    both = pa.schema([*spec, *pack])
    sent = docs.sparkSession.sparkContext.broadcast((model.common_words, model.common_grams, model.ends))
    depth = model.depth

    def scored(batches):
        (keys, times), (known, value), ends = sent.value
        at_hand = {True: (keys, np.log10(times + 1.0)), False: (known.view(np.int64), value)}
        wanted, size = {True: [], False: []}, {True: 0, False: 0}
        ref = TaskContext.get().partitionId() << 32  # numbers the texts, to name them in packs

        def packs(word: bool) -> pa.RecordBatch:
            columns = asked(word, *(np.concatenate(x) for x in zip(*wanted[word], strict=True)), depth)
            wanted[word], size[word] = [], 0
            return pa.RecordBatch.from_arrays([*(pa.nulls(len(columns["part"]), t) for t in spec.types), *columns.values()], schema=both)

        for block, found in blocks(batches, 1 << 20):
            n = np.array([len(ws) for ws in found])
            gram, owner = grams([letters(ws, depth) for ws in found], depth)
            sums = {}
            for word, key, of in ((True, word_hashes([w for ws in found for w in ws]), np.repeat(np.arange(len(n)), n)), (False, gram, owner)):
                key = key.view(np.int64)
                each = looked_up(key, *at_hand[word])
                seldom = np.isnan(each)
                sums[word] = np.bincount(of[~seldom], each[~seldom], len(n))
                if word:
                    n_known = np.bincount(of[~seldom], minlength=len(n))
                if seldom.any():
                    wanted[word].append((key[seldom], of[seldom] + ref))
                    size[word] += len(wanted[word][-1][0])
                if size[word] > 1_000_000:
                    yield packs(word)
            columns = [[r["doc_id"] for r in block], np.arange(len(n)) + ref, n + 1, n_known + (ends > 0), sums[True] + np.log10(ends + 1), sums[False]]
            ref += len(n)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, spec.types, strict=True)), *(pa.nulls(len(n), t) for t in pack.types)], schema=both)
        for word in wanted:
            if wanted[word]:
                yield packs(word)

    shape = f"doc_id {kind.simpleString()}, ref long, n_tokens long, n_known long, words double, letters double, texts long, {PACKED}"
    found = stored(docs.select("doc_id", "text").mapInArrow(scored, shape), "scored")
    each = found.where("part is null").select(spec.names)
    seldom = seldom_sums(found.where("part is not null").select(pack.names), model).join(each.select("ref", "doc_id"), "ref").groupBy("doc_id")
    whole = each.join(seldom.agg(*(F.sum(c).alias(f"seldom_{c}") for c in ("n_known", "words", "letters"))), "doc_id", "left")
    n_known, word_sum, letter_sum = (F.col(c) + F.coalesce(f"seldom_{c}", F.lit(0)) for c in ("n_known", "words", "letters"))
    return whole.select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (word_sum - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.vocabulary + 1)))).alias("word_score"),
        letter_sum.alias("score"),
    )
