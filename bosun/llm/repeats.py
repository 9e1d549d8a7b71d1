"""Passages that occur more than once, anywhere, found level by level in a suffix tree.

The tree of all word suffixes is never held: only two of its depths matter. Short prefixes split the
suffixes into groups; a group of one is a leaf, and nothing below it repeats. Below the shared ones, a node at the
depth of a whole window with two or more suffixes is a repeat, and neighbouring ones join to maximal repeats.
Nodes are fingerprints of the words on their path.

The short level needs few suffixes. Every window holds one start that its own content picks, the least
fingerprint of a short prefix in it, and equal windows pick alike. So only picked suffixes are shuffled first, and whole
windows only where a picked prefix is shared. Groups are counted before they are moved and joined, never gathered: a passage
in a third of all documents costs no task more than another does.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.store import bucketed, stored
from bosun.llm.words import covered, rows, window_hashes, word_hashes

PREFIX = 16  # words of the short level


def split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def picked(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of `size` words, the place of the suffix that it picks; and the prefix fingerprints of all suffixes."""
    heads = window_hashes(hashes, PREFIX)
    width = size - PREFIX + 1
    if len(heads) < width:
        return np.zeros(0, np.int64), heads
    runs = np.lib.stride_tricks.sliding_window_view(heads, width)
    step = 1 << 16  # rows at a time, so that a long text needs no large table
    least = [runs[i : i + step].argmin(1) for i in range(0, len(runs), step)]
    return np.concatenate(least) + np.arange(len(runs)), heads


def repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """doc_id, n_words, spans and kept_sha256 of every document.

    `spans` holds the (start, end) places, in words, of all that lies in a window of `size` words which also starts
    elsewhere, in the same document or another. `kept_sha256` is the digest of the other words, joined by spaces.
    Windows are judged on the texts as given. Null texts have no words; doc_id must be unique and not null.
    """
    kind = docs.schema["doc_id"].dataType
    name = kind.simpleString()
    docs = docs.select("doc_id", "text")
    longs = pa.list_(pa.int64())
    head_schema = pa.schema([("doc_id", to_arrow_type(kind)), ("heads", longs)])

    def prefixes(batches):
        for block in rows(batches):
            out = []
            for r in block:
                places, heads = picked(word_hashes(split(r["text"])), size)
                if len(places):
                    out.append({"doc_id": r["doc_id"], "heads": heads[np.unique(places)].view(np.int64)})
            yield pa.RecordBatch.from_pylist(out, schema=head_schema)

    heads = stored(docs.mapInArrow(prefixes, f"doc_id {name}, heads array<long>"), "prefixes").select("doc_id", F.explode("heads").alias("head"))
    shared = heads.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")
    marked = heads.join(shared, "head").groupBy("doc_id").agg(F.collect_set("head").alias("heads"))

    window_schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_words", pa.int64()), ("text", pa.string()), ("kept_sha256", pa.string()), ("starts", pa.list_(pa.int32())), ("windows", longs)])

    def windows(batches):
        for block in rows(batches):
            out = []
            for r in block:
                found = split(r["text"])
                row = {"doc_id": r["doc_id"], "n_words": len(found), "text": None, "kept_sha256": None, "starts": [], "windows": []}
                if r["heads"] is None:
                    row["kept_sha256"] = hashlib.sha256(b" ".join(found)).hexdigest()
                else:
                    hashes = word_hashes(found)
                    places, heads = picked(hashes, size)
                    starts = np.flatnonzero(np.isin(heads[places], np.array(r["heads"], np.int64).view(np.uint64)))
                    row |= {"text": r["text"], "starts": starts.astype(np.int32), "windows": window_hashes(hashes, size)[starts].view(np.int64)}
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=window_schema)

    shape = f"doc_id {name}, n_words long, text string, kept_sha256 string, starts array<int>, windows array<long>"
    # The texts are shuffled here only: the hint keeps them in the partitions of their buckets on small inputs too.
    deep, table = bucketed(docs.hint("merge").join(marked, "doc_id", "left").mapInArrow(windows, shape), "windows", "doc_id")
    suffixes = deep.select("doc_id", F.inline(F.arrays_zip("starts", "windows")))
    nodes = stored(suffixes.groupBy("windows").agg(F.count("*").alias("n")).where("n > 1").select("windows"), "repeated-windows")
    again = suffixes.join(nodes, "windows").groupBy("doc_id").agg(F.collect_list("starts").alias("again"))

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    final_schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_words", pa.int64()), ("spans", pa.list_(span)), ("kept_sha256", pa.string())])

    def joined(batches):
        for block in rows(batches):
            out = []
            for r in block:
                row = {"doc_id": r["doc_id"], "n_words": r["n_words"], "spans": [], "kept_sha256": r["kept_sha256"]}
                if r["kept_sha256"] is None:
                    found = split(r["text"])
                    gone = covered(np.array(r["again"] or [], np.int64), size, len(found))
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8))).reshape(-1, 2)
                    row["spans"] = [{"start": a, "end": b} for a, b in edges.tolist()]
                    row["kept_sha256"] = hashlib.sha256(b" ".join([w for w, g in zip(found, gone.tolist(), strict=True) if not g])).hexdigest()
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=final_schema)

    whole = deep.select("doc_id", "n_words", "text", "kept_sha256").join(again, "doc_id", "left")
    found = stored(whole.mapInArrow(joined, f"doc_id {name}, n_words long, spans array<struct<start: long, end: long>>, kept_sha256 string"), "repeats")
    docs.sparkSession.sql(f"DROP TABLE {table}")
    return found


def without_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """The same rows and columns, with the words of all repeats taken out of `text` and the others joined by one space where there were any."""
    spans = repeats(docs, size).where(F.size("spans") > 0).select("doc_id", "spans")

    @F.udf("string", useArrow=True)
    def cut(text: str | None, gone: list | None) -> str | None:
        if not gone:
            return text
        found, at, out = split(text), 0, []
        for g in gone:
            out += found[at : g["start"]]
            at = g["end"]
        return b" ".join(out + found[at:]).decode("utf-8", "surrogatepass")

    both = docs.join(spans.withColumnRenamed("spans", "_spans"), "doc_id", "left")
    return both.withColumn("text", cut("text", "_spans")).select(docs.columns)
