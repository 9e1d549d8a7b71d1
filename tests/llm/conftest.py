"""Small tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """documents with the given texts, ids from 0, and an extra column of a clashing name."""

    def make(texts):
        return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")

    return make


@pytest.fixture(scope="session")
def prose():
    """`n` random words from a vocabulary of `size`."""

    def write(n: int, seed: int, size: int = 5000) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(size):x}" for _ in range(n))

    return write


ODD = [None, "", " \n\t ", "one", "x" * 50_000, "a " * 3000, "é漢 字 \x1c b", "same text here", "same text here"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD


@pytest.fixture
def folder(tmp_path):
    """Writes tables as <name>.parquet below a new folder and returns it, for the functions of `bosun.llm.queries`."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
