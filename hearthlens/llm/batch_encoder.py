"""Byte-level BPE encoding of whole Arrow columns: every distinct word is encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthlens.llm.words import text_slices

PART_BYTES = 4 << 20

# White space other than single blanks and line feeds between visible characters.
_UNUSUAL_SPACE = (
    r"[\t\x0b-\x0d\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    r"|[ \n][ \n]|\A[ \n]|[ \n]\z"
)

# Bytes by kind: letters, digits and marks of ASCII are told apart, apostrophes and other scripts are not.
_BLANK, _LINE_FEED, _LETTER, _DIGIT, _MARK, _OPEN = range(6)


def _kind(byte: int) -> int:
    if byte in b" \n":
        return _BLANK if byte == 0x20 else _LINE_FEED
    if byte >= 128 or byte == ord("'"):
        return _OPEN
    return _LETTER if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else _MARK


_KINDS = np.array([_kind(byte) for byte in range(256)], np.uint8)


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def text_segments(text: str, most: int = 1 << 20) -> Iterator[str]:
    """``text`` in segments of about ``most`` characters whose ids, one after the other, are those of the text.

    Cuts lie before single blanks between visible characters, where every token ends.
    """
    start = 0
    while len(text) - start > most:
        cut = text.find(" ", start + most)
        while cut > 0 and (text[cut - 1].isspace() or text[cut + 1 : cut + 2].isspace() or cut + 1 == len(text)):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class BatchEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does.

    A byte-level tokenizer splits a text before single blanks and where
    letters, digits and marks meet, and encodes each piece alone.  Texts with
    unusual white space or the text of a special token are encoded whole.  The
    ids of pieces are kept, up to ``most`` of them.
    """

    def __init__(self, definition: str, most: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._model, self._letters, self._most = self._tokenizer.model, _byte_letters(), most
        self._known: dict[bytes, bytes] = {}
        specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = "|".join([_UNUSUAL_SPACE, *("\\Q" + text + "\\E" for text in specials)])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; null texts have none."""
        for _, part in text_slices(texts, PART_BYTES):
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
            if offsets[-1] - offsets[0] > PART_BYTES:
                segments = text_segments(part[0].as_py().decode("utf-8", "replace"), PART_BYTES // 4)
                yield b"".join(ids for segment in segments for ids in self._part(pa.array([segment.encode()], pa.large_binary())))
            else:
                yield from self._part(part)

    def _part(self, part: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(part.cast(pa.large_string()), self._whole).to_numpy(zero_copy_only=False)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        kinds = _KINDS[data]
        before, after = kinds[:-1], kinds[1:]
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = (after == _BLANK) | (after == _LINE_FEED) | (before == _LINE_FEED)
        cuts[1:-1] |= (before != after) & (before != _BLANK) & (before != _OPEN) & (after != _OPEN)
        cuts[offsets] = True
        borders = np.flatnonzero(cuts)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids = pa.array(map(self._ids, pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        held = memoryview(ids.buffers()[2]) if ends[-1] else memoryview(b"")
        rows = ends[np.searchsorted(borders, offsets)]
        for row, alone in enumerate(whole):
            if alone:
                yield self._encoded(part[row].as_py().decode("utf-8", "replace"))
            else:
                yield bytes(held[rows[row] : rows[row + 1]])

    def _ids(self, piece: bytes) -> bytes:
        found = self._known.get(piece)
        if found is None:
            text = piece.decode("utf-8", "replace")
            if text.removeprefix(" ").isalpha():
                spelled = text.replace(" ", "Ġ") if text.isascii() else piece.decode("latin-1").translate(self._letters)
                found = array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()
            else:
                found = self._encoded(text)
            if len(self._known) >= self._most:
                self._known.clear()
            self._known[piece] = found
        return found

    def _encoded(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
