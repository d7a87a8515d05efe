"""Packed sequences: whole round trips, the placing rule step by step, and how full they are."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthlens.llm.batch_encoder import BatchEncoder, text_segments
from hearthlens.llm.sequence_packing import OpenSequences, packed_pieces, packed_sequences


@pytest.fixture()
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def _texts(seed, n):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(900)}" for _ in range(draw.choice([0, 1, 5, 20, 60]))) for _ in range(n)]


def test_pieces_give_back_every_document_and_fill_sequences_without_gaps(spark, documents, tokenizer_file):
    rows = [*enumerate(_texts(1, 200)), (500, None), (501, "a  b\n\n" * 300), (7, "a second row of this id"), (None, "no id")]
    found = packed_pieces(spark, documents(rows), tokenizer_file, capacity=64, group_documents=100)
    pieces = found.collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encoded(text):
        return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()

    expected = {doc_id: encoded(text) for doc_id, text in rows if doc_id != 7}
    held = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert len(p.ids) == 4 * p.length and (p.length == 64 or p.piece == 0)
        if p.doc_id != 7:
            assert p.start * 4 == len(held.get(p.doc_id, b""))
            held[p.doc_id] = held.get(p.doc_id, b"") + bytes(p.ids)
    assert held == expected

    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset * 4 == len(sequences.get(p.sequence_id, b""))
        sequences[p.sequence_id] = sequences.get(p.sequence_id, b"") + bytes(p.ids)
    assert max(map(len, sequences.values())) <= 4 * 64
    assert {r.sequence_id: bytes(r.ids) for r in packed_sequences(found).collect()} == sequences


def test_each_piece_goes_where_the_sum_of_squares_is_least():
    draw, capacity = random.Random(2), 20
    sequences, room = OpenSequences(capacity), {}
    for _ in range(400):
        length = draw.randrange(1, capacity + 1)

        def squares(sequence):
            rooms = list({**room, sequence: room.get(sequence, capacity) - length}.values())
            return sum(rooms.count(gap) ** 2 for gap in range(1, capacity))

        options = {s: squares(s) for s in [*(s for s, gap in room.items() if gap >= length), len(room)]}
        sequence, offset = sequences.place(length)
        assert options[sequence] == min(options.values())
        assert offset == capacity - room.get(sequence, capacity)
        room[sequence] = capacity - offset - length


def test_sequences_are_almost_full(spark, documents, tokenizer_file):
    draw = random.Random(3)
    rows = [(k, "a " * draw.randrange(200)) for k in range(3000)]
    pieces = packed_pieces(spark, documents(rows), tokenizer_file, capacity=256)
    total, used = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
    assert used <= 1.01 * total / 256 + 1


def test_no_documents_give_no_pieces(spark, documents, tokenizer_file):
    assert packed_pieces(spark, documents([]), tokenizer_file).count() == 0


def test_segments_encode_like_the_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    text = "It's  one, two \n three é日本 x. \t y 12 " * 40 + " "
    parts = list(text_segments(text, 25))
    assert len(parts) > 20 and "".join(parts) == text
    ids = [k for part in parts for k in tokenizer.encode(part, add_special_tokens=False).ids]
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_batches_encode_like_the_tokenizer(tokenizer_file):
    tokenizer, draw = Tokenizer.from_file(tokenizer_file), random.Random(4)
    bits = [*" \n aB1é²',.…“日-\0ß_٣😀́", "'s", "'re", "  ", "\t", "\x85", "<|endoftext|>", " word", " 12"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(25))) for _ in range(4000)] + [None, "long text, " * 500_000]
    with open(tokenizer_file, encoding="utf-8") as file:
        got = list(BatchEncoder(file.read(), most=300).encode(pa.array(texts)))
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
