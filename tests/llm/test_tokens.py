"""Token ids, packing and token files against the tokenizer's own ids of whole texts."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bosun.llm.bitplanes import TokenFile, read_token_files, write_file, write_token_files
from bosun.llm.packing import packed_pieces, packed_sequences, with_start
from bosun.llm.tokens import Encoder, encoder, tokenizer_text


def ids(text: str | None) -> list[int]:
    return encoder(tokenizer_text()).tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\u0085", " ", "a", "The", "straße", "'s", "!", ".", ",", "12", "漢", "<|endoftext|>"]), max_size=20).map("".join))
def test_parts_give_the_ids_of_the_whole(text):
    assert encoder(tokenizer_text()).encode([text]) == [array("I", ids(text)).tobytes()]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from([" ", "\n", "\n\n", "\u3000", "«", "“", "a", "The", "é.", "x'", "'re", ".", "12", "漢"]), max_size=9).map("".join)), max_size=6))
def test_texts_of_a_column_stay_apart(texts):
    column = pa.array(["before", *texts], pa.string()).slice(1)
    assert encoder(tokenizer_text()).encode_column(column, b"last").to_pylist() == [array("I", ids(t)).tobytes() + b"last" for t in texts]


def test_a_part_of_many_texts_is_encoded_once():
    known = Encoder(tokenizer_text())
    known.encode(["Some words.\nSome, words"] * 50)
    assert set(known.known) == {b"Some", b" words", b".\n", b","}


def test_pieces_hold_every_id_once(spark, make_docs, odd_texts, prose):
    texts = [*odd_texts, prose(3000, 1), prose(50, 2)]
    pieces = packed_pieces(make_docs(texts).repartition(3)).orderBy("sequence_id", "offset").collect()
    seen: dict[int, dict[int, bytes]] = {}
    at = 0
    for p in pieces:
        assert p["sequence_id"] * 2048 + p["offset"] == at
        at += p["length"]
        seen.setdefault(p["doc_id"], {})[p["start"]] = bytes(p["ids"])
    for i, text in enumerate(texts):
        assert b"".join(seen[i][k] for k in sorted(seen[i])) == array("I", [*ids(text), 1]).tobytes()


def test_sequences_are_whole_and_only_the_last_is_padded(make_docs, prose):
    rows = packed_sequences(packed_pieces(make_docs([prose(900, 3), prose(700, 4)]))).orderBy("sequence_id").collect()
    assert all(r["n_tokens"] == 2048 for r in rows[:-1])
    assert {len(r["ids"]) for r in rows} == {2048 * 4}


def test_no_documents(make_docs):
    assert packed_pieces(make_docs(["x"]).limit(0)).count() == 0
    assert read_token_files(write_token_files(make_docs(["x"]).limit(0))).count() == 0


@pytest.mark.parametrize("width", [1, 8])
def test_file_round_trip(width):
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 50_000, n).astype("<u4").tobytes() for n in (0, 1, 7, 300, 0, 15)]
    file = TokenFile(write_file(docs, block=8, width=width))
    assert [d.tobytes() for d in file.documents()] == docs
    assert file.read(5, 100).tobytes() == b"".join(docs)[20:420]
    assert list(TokenFile(write_file([], width=width)).documents()) == []


def test_files_hold_documents_in_order(make_docs, odd_texts, prose):
    texts = [*odd_texts, prose(500, 5)]
    files = write_token_files(make_docs(texts).repartition(4), file_ids=1000)
    at = 0
    for r in with_start(read_token_files(files)).orderBy("doc_id").collect():
        want = array("I", [*ids(texts[r["doc_id"]]), 0]).tobytes()
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (at, len(want) // 4, zlib.crc32(want))
        at += r["n_tokens"]
