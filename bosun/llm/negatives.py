"""Hard negatives: for an anchor and a row like it, rows of other labels that come close, but not too close.

Rows are dealt into trees. Each tree covers its rows level by level: a node has a centre and a radius that holds all rows below
it, and its children cover them with smaller radii. All rows get one more coordinate that makes their norms equal, so that a
row's distance from a centre bounds how far their inner products with an anchor can differ. A search opens the node with the
highest bound first, skips nodes that lie outside the wanted window of scores, and compares the rows of a leaf exactly. It ends when
no node left can beat what it has. Every tree answers for its own rows; the best of all trees are the result, with none missed.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.llm.store import stored

TREE_ROWS = 16_384
LEAF_ROWS = 512
SHRINK = 0.8  # a child's radius over its parent's, at most
ANCHORS = 4_096  # searched at a time
EXACT = 1 << 53  # doubles hold integers below this exactly


def products(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in doubles, which are faster, where these can hold them."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(to).max(initial=0)) * len(to) < EXACT:
        return (rows.astype(np.float64) @ to.astype(np.float64)).astype(np.int64)
    return rows.astype(np.int64) @ to.astype(np.int64)


class CoverTree:
    """Integer vectors below nodes that cover them. Node i has rows starts[i]:ends[i] and children first[i]:last[i] (none: a leaf)."""

    PARTS = ("ids", "labels", "vectors", "centres", "radii", "starts", "ends", "first", "last")

    def __init__(self, **parts: np.ndarray):
        self.__dict__.update(parts)

    @classmethod
    def built(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        square = (vectors.astype(np.float64) ** 2).sum(1)
        points = np.column_stack((vectors, np.sqrt(square.max() - square)))
        order = np.arange(len(ids))
        centres, radii, starts, ends, first, last = [0], [cls._far(points, order, 0).max()], [0], [len(ids)], [0], [0]
        node = 0
        while node < len(centres):
            mine = order[starts[node] : ends[node]].copy()
            if len(mine) > LEAF_ROWS and radii[node] > 0:
                first[node] = len(centres)
                groups = cls._cover(points, mine, centres[node], SHRINK * radii[node])
                at = starts[node]
                for centre, members, radius in groups:
                    order[at : at + len(members)] = members
                    for column, value in zip((centres, radii, starts, ends, first, last), (centre, radius, at, at + len(members), 0, 0), strict=True):
                        column.append(value)
                    at += len(members)
                last[node] = len(centres)
            node += 1
        numbers = {"starts": starts, "ends": ends, "first": first, "last": last}
        return cls(ids=ids[order], labels=labels[order], vectors=vectors[order], centres=vectors[centres], radii=np.array(radii), **{k: np.array(v) for k, v in numbers.items()})

    @staticmethod
    def _far(points: np.ndarray, members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[members] - points[centre]) ** 2).sum(1))

    @classmethod
    def _cover(cls, points: np.ndarray, members: np.ndarray, centre: int, radius: float) -> Iterator[tuple[int, np.ndarray, float]]:
        """Groups within `radius` of a centre each, the node's own centre first; what is few enough for a leaf stays together."""
        while len(members):
            far = cls._far(points, members, centre)
            near = far <= radius
            if len(members) <= LEAF_ROWS or near.sum() < LEAF_ROWS // 8:
                near = far <= np.partition(far, min(LEAF_ROWS, len(far)) - 1)[min(LEAF_ROWS, len(far)) - 1]
            yield centre, members[near], far[near].max()
            members, far = members[~near], far[~near]
            if len(members):
                centre = members[far.argmax()]

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{k: getattr(self, k) for k in self.PARTS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    def searcher(self, anchor: np.ndarray) -> Callable[[np.ndarray, float, float, int], tuple[np.ndarray, np.ndarray]]:
        """A search for one anchor: (wanted rows, lowest score, highest score, top) gives the best rows and their scores."""
        norm = math.sqrt(float((anchor.astype(np.float64) ** 2).sum()))
        middle = self.centres.astype(np.float64) @ anchor.astype(np.float64)
        reach = norm * self.radii * (1 + 1e-9) + 1e-9 * np.abs(middle) + 1e-6
        upper, lower = middle + reach, middle - reach
        known: dict[int, np.ndarray] = {}

        def leaf_scores(node: int) -> np.ndarray:
            if node not in known:
                known[node] = products(self.vectors[self.starts[node] : self.ends[node]], anchor)
            return known[node]

        def search(wanted: np.ndarray, low: float, high: float, top: int) -> tuple[np.ndarray, np.ndarray]:
            best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            nodes = [(-upper[0], 0)]
            while nodes:
                limit, node = heapq.heappop(nodes)
                if len(best) == top and -limit < scores[-1]:
                    break
                if self.last[node]:
                    for child in range(self.first[node], self.last[node]):
                        if upper[child] >= low and lower[child] <= high:
                            heapq.heappush(nodes, (-upper[child], child))
                    continue
                found, start = leaf_scores(node), self.starts[node]
                least = max(low, scores[-1]) if len(best) == top else low
                fits = np.flatnonzero((found >= least) & (found <= high) & wanted[start : self.ends[node]])
                if len(fits):
                    best, scores = np.concatenate((best, fits + start)), np.concatenate((scores, found[fits]))
                    order = np.lexsort((self.ids[best], -scores))[:top]
                    best, scores = best[order], scores[order]
            return best, scores

        return search


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and `vector` (floor of scale * component) of the rows that take part, one for each vec_id."""
    schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))])

    def floored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths()
            values = np.floor(scale * batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            values = np.clip(values, -(2.0**62), 2.0**62).astype(np.int64)
            offsets = pa.array(np.concatenate(([0], np.cumsum(sizes.to_numpy()))), pa.int32())
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.ListArray.from_arrays(offsets, pa.array(values))], schema=schema)

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(floored, "vec_id long, label long, vector array<long>")
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, values in zip(out, vectors.to_pylist(), strict=True):
        row[: len(values)] = values
    return out


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor and positive: anchor_id, positive_id, rank (from 1), negative_id and both scores.

    `vectors` has vec_id (an integer), label (an integer) and embedding; `anchors` is a condition on vec_id. Scores are inner products
    of floor(scale * component) with the anchor. An anchor's positives are the `positives` other rows of its label with the highest
    scores; a positive's negatives the `negatives` rows of other labels with the highest scores between `low` and `high` percent of
    its own. Ties go to the smaller vec_id. Rows with a null id, label, vector or component, or one that isn't finite, take no part. Of rows
    with the same vec_id, the one with the smallest label and vector counts. Shorter vectors are taken to end in zeros.
    """
    rows = stored(whole_numbers(vectors, scale), "vectors")
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    n_trees, n_blocks = (max(1, -(-n // size)) for n, size in ((count, TREE_ROWS), (rows.where(anchors).count(), ANCHORS)))

    def planted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches, schema=pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("vector", pa.list_(pa.int64()))]))
        if len(part):
            tree = CoverTree.built(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], width))
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "tree": [tree.to_bytes()]})

    trees = stored(rows.repartition(n_trees).mapInArrow(planted, "part long, tree binary"), "cover-trees")
    last_part = trees.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]

    def from_trees(asked: DataFrame, answer: Callable[[CoverTree, pa.Table], dict], columns: list[str]) -> DataFrame:
        """The answers of every tree to each block of anchors."""

        def one(tree: pa.Table, anchors: pa.Table) -> pa.Table:
            found = answer(CoverTree.from_bytes(tree["tree"][0].as_py()), anchors) if len(tree) and len(anchors) else {}
            return pa.table({c: pa.array(found.get(c, []), pa.int64()) for c in columns})

        left = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        right = asked.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(last_part).cast("long"))), "block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")})
        return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(one, ", ".join(f"{c} long" for c in columns))

    def like(tree: CoverTree, asked: pa.Table) -> dict:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        for anchor, label, vector in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"], width), strict=True):
            best, scores = tree.searcher(vector)((tree.labels == label) & (tree.ids != anchor), -math.inf, math.inf, positives)
            out["anchor_id"] += [anchor] * len(best)
            out["positive_id"] += tree.ids[best].tolist()
            out["positive_score"] += scores.tolist()
        return out

    def unlike(tree: CoverTree, asked: pa.Table) -> dict:
        out = {"anchor_id": [], "positive_id": [], "negative_id": [], "positive_score": [], "negative_score": []}
        for anchor, label, vector, windows in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"], width), asked["windows"].to_pylist(), strict=True):
            search, others = tree.searcher(vector), tree.labels != label
            for w in windows:
                score = w["positive_score"]
                best, scores = search(others, -(-low * score // 100), high * score // 100, negatives)
                for name, values in zip(out, ([anchor] * len(best), [w["positive_id"]] * len(best), tree.ids[best].tolist(), [score] * len(best), scores.tolist()), strict=True):
                    out[name] += values
        return out

    def best(found: DataFrame, keys: list[str], other: str, top: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(f"{other}_score"), f"{other}_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= top)

    asked = rows.where(anchors)
    close = best(from_trees(asked, like, ["anchor_id", "positive_id", "positive_score"]), ["anchor_id"], "positive", positives)
    windows = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("windows"))
    asked = stored(asked.join(windows, "vec_id"), "anchors")
    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = best(from_trees(asked, unlike, columns), ["anchor_id", "positive_id"], "negative", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
