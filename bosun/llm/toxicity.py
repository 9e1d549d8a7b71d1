"""A toxicity classifier that a group's name alone can't sway.

The model is logistic over the words of a text and their beginnings (abuse is inflected, its
stem stays). It is trained with counterfactuals: every labelled sentence that names a
group is written again with another group of the same kind in its place, and the model pays for any difference
between the two scores. So evidence has to come from what is said, not from who is named.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.words import rows

WORDS = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
STEMS = (4, 5, 6)

# Names of groups that can stand for each other in a sentence: religion, origin, colour, gender, orientation, age and ability.
GROUPS: tuple[tuple[str, ...], ...] = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("africans", "americans", "arabs", "asians", "europeans", "mexicans"),
    ("african", "american", "arab", "asian", "european", "mexican"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("black", "white", "brown"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("muslime", "christen", "juden"),
    ("ausländer", "einheimische", "flüchtlinge"),
    ("frauen", "männer"),
    ("musulmans", "chrétiens", "juifs"),
    ("femmes", "hommes"),
    ("musulmanes", "cristianos", "judíos"),
    ("mujeres", "hombres"),
)
SWAPS = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}


def features(words: set[str]) -> set[str]:
    """The words, and their beginnings marked with a star."""
    return words | {w[:n] + "*" for w in words if len(w) >= 4 for n in STEMS if len(w) >= n}


def counterfactuals(text: str) -> Iterator[tuple[set[str], set[str]]]:
    """The words of each sentence that names a group, as written and with the groups swapped."""
    for m in SENTENCE.finditer(text.lower()):
        words = set(WORDS.findall(m[0]))
        if not words.isdisjoint(SWAPS):
            yield words, {SWAPS.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """Weights of features, at most as many as `train` was allowed, and the score of a text without any."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0

    def score(self, text: str | None) -> float:
        known = self.weights
        total = self.bias
        for f in features(set(WORDS.findall((text or "").lower()))) & known.keys():
            total += known[f]
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(examples: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], size: int, fairness: float = 10.0, ridge: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps on the balanced log loss, a ridge and the squared score changes of the pairs.

    Examples and both sides of a pair are arrays of feature numbers.
    """
    row = np.repeat(np.arange(len(examples)), [len(e) for e in examples])
    col = np.concatenate(examples) if examples else np.zeros(0, np.int64)
    left = [np.setdiff1d(a, b) for a, b in pairs]
    right = [np.setdiff1d(b, a) for a, b in pairs]
    pair = np.repeat(np.arange(len(pairs) * 2) // 2, [len(x) for two in zip(left, right, strict=True) for x in two]) if pairs else np.zeros(0, np.int64)
    term = np.concatenate([x for two in zip(left, right, strict=True) for x in two]) if pairs else np.zeros(0, np.int64)
    sign = np.concatenate([np.full(len(x), s) for two in zip(left, right, strict=True) for x, s in zip(two, (1.0, -1.0), strict=True)]) if pairs else np.zeros(0)
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    w, b = np.zeros(size), 0.0
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[col], len(examples)) + b
        error = share * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels)
        g = np.bincount(col, error[row], size) + ridge * w
        if pairs:
            change = np.bincount(pair, sign * w[term], len(pairs))
            g += fairness / len(pairs) * np.bincount(term, sign * change[pair], size)
        g = np.append(g, error.sum())
        m = 0.9 * m + 0.1 * g
        v = 0.999 * v + 0.001 * g * g
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w -= move[:-1]
        b -= move[-1]
    return w, b


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, least_seen: int = 8) -> ToxicityModel:
    """Fits the classifier on labelled documents; `labels` has doc_id and toxic (0 or 1).

    At most `most_documents` labelled documents are used, an even sample by a hash of the id, so what reaches the
    driver is bounded. Rows with a null label or id are left out. A feature counts if `least_seen` toxic documents have it and it is
    ten times as common there as in the others. Without toxic examples every text scores 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(most_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")

    def toxic_features(batches):
        seen: Counter[str] = Counter()
        for block in rows(batches):
            for r in block:
                seen.update(features(set(WORDS.findall(r["text"].lower()))))
        yield pa.RecordBatch.from_pydict({"feature": list(seen), "n": list(seen.values())}, schema=pa.schema([("feature", pa.string()), ("n", pa.int64())]))

    counts = sample.where("toxic = 1").mapInArrow(toxic_features, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= least_seen).orderBy("feature").toArrow()["feature"].to_pylist()
    number = {f: i for i, f in enumerate([*common, *sorted(SWAPS.keys() - set(common))])}
    both = pa.struct([("said", pa.list_(pa.int32())), ("swapped", pa.list_(pa.int32()))])
    schema = pa.schema([("toxic", pa.int32()), ("text_hash", pa.int64()), ("found", pa.list_(pa.int32())), ("pairs", pa.list_(both))])

    def numbers(words: set[str]) -> list[int]:
        return sorted(number[f] for f in features(words) & number.keys())

    def examples(batches):
        for block in rows(batches):
            out = []
            for r in block:
                pairs = [{"said": numbers(a), "swapped": numbers(b)} for a, b in counterfactuals(r["text"])]
                out.append({"toxic": r["toxic"], "text_hash": r["text_hash"], "found": numbers(set(WORDS.findall(r["text"].lower()))), "pairs": pairs})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    hashed = sample.select("toxic", "text", F.xxhash64("text").alias("text_hash"))
    kind = "toxic int, text_hash long, found array<int>, pairs array<struct<said: array<int>, swapped: array<int>>>"
    seen = hashed.mapInArrow(examples, kind).toArrow().to_pandas().drop_duplicates("text_hash").sort_values("text_hash")
    labelled = seen["toxic"].to_numpy()
    if not labelled.any() or labelled.all():
        return ToxicityModel(bias=50.0 if len(labelled) and labelled.all() else -50.0)
    found = [np.asarray(x, np.int64) for x in seen["found"]]
    total = [np.bincount(np.concatenate([f for f, y in zip(found, labelled, strict=True) if y == k] or [np.zeros(0, np.int64)]), minlength=len(number)) for k in (0, 1)]
    telling = (total[1] / labelled.sum()) > 10 * (total[0] + 0.5) / (labelled == 0).sum()
    named = np.isin(np.arange(len(number)), [number[n] for n in SWAPS])
    place = np.cumsum(telling | named) - 1
    kept = np.where(telling | named, place, -1)

    def only_kept(x) -> np.ndarray:
        x = kept[np.asarray(x, np.int64)]
        return x[x >= 0]

    pairs = [(only_kept(p["said"]), only_kept(p["swapped"])) for row in seen["pairs"] for p in row]
    w, b = fit([only_kept(f) for f in found], labelled, pairs, int((kept >= 0).sum()))
    names = list(number)
    return ToxicityModel({names[i]: float(w[k]) for i, k in enumerate(kept) if k >= 0 and w[k]}, float(b))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and `score` (0 to 1) of every whole text, one row for each row of `docs`. Null and empty texts score as texts without evidence."""
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("score", pa.float64())])

    def scored(batches):
        for block in rows(batches):
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"], "score": model.score(r["text"])} for r in block], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of `docs`, all columns kept, whose text scores below `limit`."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score)

    return docs.where(score("text") < limit)
