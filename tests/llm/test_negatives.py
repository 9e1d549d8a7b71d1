"""Hard negatives against comparing every pair. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bosun.llm import negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int, note string"
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def plain(rows, anchors):
    """`rows` are (vec_id, label, whole numbers)."""
    rows = sorted(rows)
    out = []
    for a, label, x in rows:
        if not anchors(a):
            continue
        scored = sorted((-int(np.dot(x, y)), i, kind) for i, kind, y in rows)
        for score, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            close = [(s, i) for s, i, kind in scored if kind != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            out += [(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(close, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Clusters, copies, and norms from 0 to 3, so that trees have several levels."""
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(12, 8))
    found = middles[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 8)) * rng.choice([0, 0.1, 0.8], (1500, 1))
    found *= rng.choice([0, 0.3, 1], (1500, 1), p=[0.01, 0.29, 0.7]) / 3
    return [(i, [float(x) for x in v], int(rng.integers(0, 10))) for i, v in enumerate(found.astype(np.float32))]


def test_query_equals_comparing_every_pair(spark, folder, vectors):
    bad = [(9000, None, 1, ""), (9100, [float("nan")] * 8, 1, ""), (9200, [0.1] * 7 + [None], 1, ""), (9300, [float("inf")] * 8, 1, ""), (9400, [0.1] * 8, None, "")]
    df = spark.createDataFrame([(*v, "") for v in vectors] + bad, SCHEMA)
    found = queries.hard_negatives(spark, folder(embeddings=df))
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in vectors]
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found.collect()) == plain(rows, lambda i: i % 100 == 0)


def test_small_trees_and_blocks_change_nothing(spark, vectors, monkeypatch):
    monkeypatch.setattr(negatives, "TREE_ROWS", 400)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    df = spark.createDataFrame([(*v, "") for v in vectors], SCHEMA)
    found = negatives.hard_negatives(df, F.col("vec_id") % 100 == 50)
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in vectors]
    assert sorted(tuple(r[c] for c in COLUMNS) for r in found.collect()) == plain(rows, lambda i: i % 100 == 50)


def test_a_tree_covers_its_rows(vectors):
    rows = np.floor(256 * np.array([v for _, v, _ in vectors])).astype(int)
    tree = negatives.CoverTree.built(np.arange(len(rows)), np.zeros(len(rows), int), rows)
    assert sorted(tree.ids) == list(range(len(rows))) and len(tree.radii) > 3
    anchor = rows[5]
    for node in range(len(tree.radii)):
        scores = tree.vectors[tree.starts[node] : tree.ends[node]] @ anchor
        reach = np.linalg.norm(anchor) * tree.radii[node] + 1e-6
        assert (np.abs(scores - tree.centres[node] @ anchor) <= reach).all()


def test_empty_table_copies_and_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, F.col("vec_id") == 0).count() == 0
    rows = [(0, [3e6, 0.0], 1, ""), (0, [3e6, 0.0], 1, ""), (1, [2e6], 1, ""), (2, [1e6, 5.0], 2, ""), (3, [1e30, 0.0], 3, "")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).where("negative_id = 2").collect()
    assert [(r.positive_id, r.positive_score, r.negative_score) for r in found] == [(1, 6 * 256**2 * 10**12, 3 * 256**2 * 10**12)]
