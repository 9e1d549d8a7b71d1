"""Exact token ids of whole texts at the speed of a word table.

Byte-level BPE merges only inside the pieces that its split pattern makes. That pattern always begins a new piece
at a space before a non-space, behind a letter before a sign, and behind a single line break before a letter. So texts
may be cut there, each distinct part of many texts looked up or encoded once, and the ids joined.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path
from threading import Lock, Thread
from time import monotonic, sleep

import numpy as np
import pyarrow as pa

BLOCK = 8 << 20  # bytes of texts to encode at a time
LETTER, SIGN, PRINTS, BEGINS = 1, 2, 4, 8


def kinds_of(byte: int) -> int:
    """An ASCII letter, another ASCII byte, one that isn't white space, and one that no white space begins with.

    The last leaves out some other characters too; texts aren't cut before them.
    """
    plain = byte < 0x80
    letter = plain and chr(byte).isalpha()
    return LETTER * letter | SIGN * (plain and not letter) | PRINTS * (plain and byte > 0x20) | BEGINS * (byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3))


KINDS = np.array([kinds_of(b) for b in range(256)], np.uint8)
# A Latin word, with or without a space before it, is one piece.
STARTS = frozenset(bytes([b]) for b in b" " + string.ascii_letters.encode())
LATIN = re.compile(rb" ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8][\x80-\xBF]|\xC9[\x80-\x8F])+").fullmatch


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(others)) for b in range(256)]


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's JSON, read where the job starts and sent to the tasks with the code (under 2 MB)."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The process's encoder: tasks that share a Python worker share its known parts, which go once no task needs them."""
    made = Encoder(spec)
    Thread(target=made.forget_when_idle, daemon=True).start()
    return made


def contents(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts or binaries without nulls, and where in them each value starts, with the end of the last."""
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def binaries(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The column that `contents` takes apart."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])


class Encoder:
    """Encodes texts as little-endian 32-bit ids, the same ids as the tokenizer gives for the whole text.

    Two tables of at most about `room` known parts each are kept; when the newer is full, the older
    goes, so that common words stay. Parts longer than 64 bytes are never kept.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, spec: str, room: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.room = room
        self.lock = Lock()
        self.used = monotonic()
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.letters = dict(enumerate(byte_letters()))

    def forget_when_idle(self, seconds: float = 3) -> None:
        """Frees the known parts whenever nothing was encoded for some seconds, so that later stages have the memory."""
        while True:
            sleep(seconds)
            with self.lock:
                if monotonic() - self.used > seconds:
                    self.known, self.older = {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()

    def encode_column(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text with `end` behind them, as binaries; a null text is empty."""
        if not len(texts):
            return pa.array([], pa.binary())
        data, starts = contents(texts.cast(pa.string()).fill_null(""))
        edges = self.edges(data, starts)
        parts = binaries(data, edges).dictionary_encode()
        with self.lock:
            ids = self._ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
            self.used = monotonic()
        first = np.searchsorted(edges, starts)
        order = np.insert(parts.indices.to_numpy(), first[1:], len(ids))
        out, places = contents(pa.array([*ids, end], pa.binary()).take(pa.array(order)))
        return binaries(out, places[first + np.arange(len(first))])

    @staticmethod
    def edges(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where the parts of texts that lie one behind the other start, and the end of the last."""
        kinds, cut = KINDS[data], np.zeros(len(data) + 1, bool)
        letter = (kinds & LETTER) > 0
        cut[:-2] = (data[:-1] == 0x20) & (kinds[1:] >= BEGINS)
        cut[np.maximum(starts - 1, 0)] = False  # behind the last letter comes another text
        cut[1:-1] |= letter[:-1] & ((kinds[1:] & SIGN) > 0)
        cut[2:-1] |= (data[1:-1] == 0x0A) & letter[2:] & ((kinds[:-2] & PRINTS) > 0)
        cut[starts] = True
        return np.flatnonzero(cut)

    def _ids(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each distinct part; Latin words go straight to the merges."""
        if len(self.known) > self.room:
            self.older, self.known = self.known, {}
        merge, letters, known, older = self.tokenizer.model.tokenize, self.letters, self.known, self.older
        space = letters[0x20]
        out = list(map(known.get, parts))
        rest = []
        for i in [i for i, ids in enumerate(out) if ids is None]:
            part = parts[i]
            if (ids := older.get(part)) is None:
                if len(part) > 64 or not (part[1:].isalpha() and part[:1] in STARTS or LATIN(part)):
                    rest.append(i)
                    continue
                spelled = part.decode().replace(" ", space) if part.isascii() else part.decode("latin-1").translate(letters)
                ids = array("I", [t.id for t in merge(spelled)]).tobytes()
            out[i] = known[part] = ids
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([parts[i].decode() for i in rest], add_special_tokens=False), strict=True):
            out[i] = array("I", e.ids).tobytes()
            if len(parts[i]) <= 64:
                known[parts[i]] = out[i]
        return out
