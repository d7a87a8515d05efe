"""Token files: exact round trips, random access and damage."""

from __future__ import annotations

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearthlens.llm.token_frames import TokenFile, TokenFileWriter
from hearthlens.llm.token_output import tokenized_index
from hearthlens.llm.word_cache import CachedEncoder


@pytest.fixture()
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_cached_ids_equal_the_tokenizers(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = CachedEncoder(file.read(), most=50)
    texts = ["", " ", "a  b", "It's we'll\n\nx.\ny", "é日本 \t12,5.", "a<|endoftext|>b", "end \n", "no\0pe x", "Wait!! (now), 'quoted' ab."]
    for text in [*texts, " ".join(texts), *texts]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_index_reads_back_every_document_in_order(spark, documents, tokenizer_file):
    rows = [(5, "the end"), (1, None), (3, "word " * 3000), (3, "again"), (None, "no id"), (9, "")]
    got = tokenized_index(spark, documents(rows), tokenizer_file).orderBy("start", "n_tokens").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents_give_an_empty_index(spark, documents, tokenizer_file):
    assert tokenized_index(spark, documents([]), tokenizer_file).count() == 0


def test_a_damaged_frame_is_noticed_and_others_still_read():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream)
    contents = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 700)]
    for doc_id, ids in zip((4, None, 6), contents, strict=True):
        writer.add(doc_id, ids)
    writer.finish()
    file = TokenFile(stream, len(stream.getvalue()))
    assert list(file) == list(zip((4, None, 6), contents, strict=True))
    damaged = bytearray(stream.getvalue())
    damaged[12] ^= 0xFF
    file = TokenFile(io.BytesIO(bytes(damaged)), len(damaged))
    assert file.ids(2) == contents[2]
    with pytest.raises(Exception):
        file.ids(0)
