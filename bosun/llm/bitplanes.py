"""Token files in bit planes.

A file holds the ids of many documents in a row. The ids are cut into blocks of
a fixed size; each block is transposed into planes (all first bytes or bits, all second
ones, ...), because neighbouring high parts are alike, and each plane is compressed
by itself. Layout, all numbers little-endian:

    magic "BPL1", plane width in bits (1 or 8), ids per block, number of blocks, of documents
    documents: ids of each (u64), then for each block and plane: end of its bytes (u64)
    the compressed planes

The index at the front finds any block without reading the others. Files are
rows of a table, so that any storage Spark writes to can hold them.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.tokens import BLOCK, encoder, tokenizer_text
from bosun.llm.words import slices
from bosun.session import scratch_path

MAGIC = b"BPL1"
HEAD = struct.Struct("<4sIIII")


def planes_of(ids: np.ndarray, width: int) -> list[bytes]:
    """The planes of one block: 4 of bytes or 32 of bits, lowest first."""
    table = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width == 8:
        return [p.tobytes() for p in table.T]
    return [np.packbits(p).tobytes() for p in np.unpackbits(table, axis=1, bitorder="little").T]


def ids_of(planes: list[bytes], n: int, width: int) -> np.ndarray:
    """The ids of a block from its planes."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if width == 1:
        table = np.packbits(np.unpackbits(table, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def write_file(documents: list[bytes], block: int = 65_536, width: int = 8) -> bytes:
    """One file from the documents' ids, each as little-endian 32-bit numbers."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    packer = zstandard.ZstdCompressor(level=3)
    packed = [packer.compress(p) for i in range(0, len(ids), block) for p in planes_of(ids[i : i + block], width)]
    blocks = -(-len(ids) // block)
    counts = np.array([len(d) // 4 for d in documents], "<u8")
    ends = np.cumsum([len(p) for p in packed], dtype="<u8") if packed else np.zeros(0, "<u8")
    return HEAD.pack(MAGIC, width, block, blocks, len(documents)) + counts.tobytes() + ends.tobytes() + b"".join(packed)


class TokenFile:
    """Reads a file by document or by range of ids; only the blocks asked for are unpacked."""

    def __init__(self, data: bytes):
        magic, self.width, self.block, blocks, documents = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self.data, self.planes = data, 32 // self.width
        self.counts = np.frombuffer(data, "<u8", documents, HEAD.size).astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.size = int(self.counts.sum())
        at = HEAD.size + 8 * documents
        self.ends = np.concatenate(([0], np.frombuffer(data, "<u8", blocks * self.planes, at).astype(np.int64)))
        self.body = at + 8 * blocks * self.planes

    def read_block(self, i: int) -> np.ndarray:
        unpacker, planes = zstandard.ZstdDecompressor(), range(i * self.planes, (i + 1) * self.planes)
        parts = [unpacker.decompress(self.data[self.body + self.ends[k] : self.body + self.ends[k + 1]]) for k in planes]
        return ids_of(parts, min(self.block, self.size - i * self.block), self.width)

    def read(self, start: int, n: int) -> np.ndarray:
        """n ids from position `start` of the file."""
        if n <= 0:
            return np.zeros(0, "<u4")
        first = start // self.block
        ids = np.concatenate([self.read_block(i) for i in range(first, (start + n - 1) // self.block + 1)])
        return ids[start - first * self.block :][:n]

    def documents(self) -> Iterator[np.ndarray]:
        """Every document's ids in order; one block at a time, and whole documents, are in memory."""
        held, at = np.zeros(0, "<u4"), 0
        for n in self.counts:
            parts, have = [held], len(held)
            while have < n:
                parts.append(self.read_block(at))
                have, at = have + len(parts[-1]), at + 1
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield held[:n]
            held = held[n:]


def write_token_files(
    docs: DataFrame, end_id: int = 0, tokenizer: str | None = None, file_ids: int = 1 << 21, block: int = 65_536, width: int = 8
) -> DataFrame:
    """Writes all documents' ids in ascending doc_id order and returns the table of files, read back.

    Columns: part, part_start (the file's first id within its part), n_tokens, doc_ids, file (binary). A file is closed
    once it holds `file_ids` ids, so a very long document makes a longer file. A null text is
    empty and has the end id alone; a null doc_id comes first; repeated ids stay, in any order.
    """
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(to_arrow_type(kind))), ("file", pa.binary())])
    spec, end = tokenizer_text(tokenizer), end_id.to_bytes(4, "little")

    def encode(batches):
        known, part, at = encoder(spec), TaskContext.get().partitionId(), 0
        names: list = []
        held: list[bytes] = []
        size = 0

        def closed() -> pa.RecordBatch:
            row = {"part": part, "part_start": at, "n_tokens": size, "doc_ids": names, "file": write_file(held, block, width)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for some in slices(batches, BLOCK):
            for name, ids in zip(some["doc_id"].to_pylist(), known.encode_column(some["text"], end).to_pylist(), strict=True):
                names.append(name)
                held.append(ids)
                size += len(ids) // 4
                if size >= file_ids:
                    yield closed()
                    at, names, held, size = at + size, [], [], 0
        if names:
            yield closed()

    path = scratch_path(docs.sparkSession, "token-files")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    made = ordered.mapInArrow(encode, f"part int, part_start long, n_tokens long, doc_ids array<{kind.simpleString()}>, file binary")
    made.write.option("compression", "none").parquet(path)  # the planes are compressed already
    return docs.sparkSession.read.schema(made.schema).parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, part, part_start, n_tokens, ids (binary, little-endian 32-bit)."""
    kind = files.schema["doc_ids"].dataType.elementType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def decode(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                at, out, size = r["part_start"], [], 0
                for name, ids in zip(r["doc_ids"], TokenFile(r["file"]).documents(), strict=True):
                    out.append({"doc_id": name, "part": r["part"], "part_start": at, "n_tokens": len(ids), "ids": ids.tobytes()})
                    at, size = at + len(ids), size + len(ids)
                    if size >= 1 << 20:
                        yield pa.RecordBatch.from_pylist(out, schema=schema)
                        out, size = [], 0
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return files.mapInArrow(decode, f"doc_id {kind.simpleString()}, part int, part_start long, n_tokens long, ids binary")
