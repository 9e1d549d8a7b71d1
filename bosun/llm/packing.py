"""Packing: all documents' tokens as one stream, cut into sequences of a fixed length.

Two passes give every document its place in the stream without sorting or
moving a token: tasks write their documents' ids with running totals, then the
sums over the tasks' totals (one row each) shift them. Fixed windows over the
stream are the sequences; a document across a border gives one piece for each
sequence. Only the last sequence can be short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.tokens import BLOCK, contents, encoder, tokenizer_text
from bosun.llm.words import slices
from bosun.session import scratch_path


def tokenized(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Each document's ids with `end_id` behind them, and its start among its task's tokens.

    Returns doc_id, part, part_start, n_tokens, ids (binary, little-endian 32-bit), read back from a
    written table, so that a lost executor can't change the order. A null text is empty and has
    the end id alone. Repeated rows stay apart; other columns are not used.
    """
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    spec = tokenizer_text(tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        known, part, at = encoder(spec), TaskContext.get().partitionId(), 0
        for block in slices(batches, BLOCK):
            ids = known.encode_column(block["text"], end)
            starts = contents(ids)[1].astype(np.int64) // 4
            columns = [block["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(at + starts[:-1]), pa.array(np.diff(starts)), ids]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            at += int(starts[-1])

    path = scratch_path(docs.sparkSession, "tokens")
    made = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind.simpleString()}, part int, part_start long, n_tokens long, ids binary")
    made.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(made.schema).parquet(path)


def with_start(table: DataFrame, size: str = "n_tokens") -> DataFrame:
    """Adds `start`, the place in the whole stream, from `part_start` and the totals of the parts before.

    The totals are one row for each task that wrote the table, so their running sum is small work.
    """
    totals = table.groupBy("part").agg(F.sum(size).alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return table.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def packed_pieces(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Each document's pieces: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    `start` counts the document's ids before the piece, `offset` the sequence's. Pieces of a
    sequence follow each other from 0 without a gap. No documents, no pieces.
    """
    placed = with_start(tokenized(docs, end_id, tokenizer)).withColumnRenamed("start", "at")
    last = F.col("at") + F.col("n_tokens")
    cut = placed.select("*", F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + n_tokens - 1) div {length}"))).alias("sequence_id"))
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(last, (F.col("sequence_id") + 1) * length)
    return cut.select(
        "doc_id",
        (begin - F.col("at")).alias("start"),
        (end - begin).alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", ((begin - F.col("at")) * 4 + 1).cast("int"), ((end - begin) * 4).cast("int")).alias("ids"),
    )


def packed_sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences from their pieces: sequence_id, n_tokens, ids (binary, padded to `length`).

    A sequence has at most `length` pieces, so no group is large. Only the last is padded,
    and not if its own length is a power of two.
    """
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    ids = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    pad = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (F.lit(length) - F.col("n_tokens")).cast("int")))
    whole = F.expr("n_tokens & (n_tokens - 1)") == 0
    return joined.select("sequence_id", "n_tokens", F.when(whole, ids).otherwise(F.concat(ids, pad)).alias("ids"))
