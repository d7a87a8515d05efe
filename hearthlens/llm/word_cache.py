"""Byte-level BPE encoding that looks every repeated word up instead of encoding it again."""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

# A single line feed between visible characters is a token of its own.
_LINE_FEED = re.compile(r"(?<=\S)\n(?=\S)")

# Marks that a byte-level pattern always cuts off when they follow a letter.
_CLOSING = frozenset(".,;:!?")


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of every byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Pieces(dict):
    """Ids of the pieces met so far; a new piece is encoded when it is asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer, self._model, self._letters = tokenizer, tokenizer.model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            word = piece.encode().decode("latin-1").translate(self._letters) if not piece.isascii() else piece.replace(" ", "\u0120")
            found = array("I", [token.id for token in self._model.tokenize(word)]).tobytes()
        elif piece[-1:] in _CLOSING and piece[-2:-1].isalpha():
            found = self[piece[:-1]] + self[piece[-1]]
        elif len(parts := _LINE_FEED.split(piece, maxsplit=1)) == 2:
            found = self[parts[0]] + self["\n"] + self[parts[1]]
        else:
            found = self.whole(piece)
        self[piece] = found
        return found

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class CachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does.

    Byte-level BPE splits a text before every single blank and encodes each
    piece alone, so a piece's ids can be kept.  Texts with white space other
    than single blanks and line feeds between words, or with the text of a
    special token, are encoded whole.  The cache is emptied when it has
    ``most`` pieces.
    """

    def __init__(self, definition: str, most: int = 500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._most = most
        self._pieces = _Pieces(self._tokenizer)

    def encode(self, text: str) -> bytes:
        single = len(text.split()) - 1 == text.count(" ") + text.count("\n")
        if not single or "\0" in text or any(s in text for s in self._specials):
            return self._pieces.whole(text)
        if len(self._pieces) > self._most:
            self._pieces = _Pieces(self._tokenizer)
        return b"".join(map(self._pieces.__getitem__, text.replace(" ", "\0 ").split("\0")))
