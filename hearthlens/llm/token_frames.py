"""Token files: one zstandard frame a document, with a seek table at the end.

A file is a sequence of independent zstandard frames, each holding the token
ids of one document as little-endian unsigned 32-bit integers.  Two skippable
frames follow, which plain zstandard readers pass over: the documents' ids
(signed 64-bit; the smallest value stands for null), and the seek table of the
public "zstandard seekable format", with each frame's sizes and the low 32
bits of the XXH64 checksum of its content.  A reader loads the tables at the
end and then decompresses only the documents it is asked for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import xxhash
import zstandard

# Values of the zstandard and zstandard-seekable formats.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

NULL_ID = -(2**63)
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")


class TokenFileWriter:
    """Writes documents' token ids, one frame each, to an open binary stream."""

    def __init__(self, stream, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self._compressor.compress(ids)
        self._stream.write(frame)
        self._entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._ids.append(NULL_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        names = np.array(self._ids, "<i8").tobytes()
        self._stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(names)) + names)
        self._entries.append((len(names) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self._entries, _ENTRY).tobytes() + _FOOTER.pack(
            len(self._entries), HAS_CHECKSUMS, SEEKABLE_FOOTER_MAGIC
        )
        self._stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Random access to a token file through a seekable binary stream."""

    def __init__(self, stream, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        count, _, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE_FOOTER_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        length = count * _ENTRY.itemsize
        self._entries = np.frombuffer(self._read(size - _FOOTER.size - length, length), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._entries["packed"], dtype=np.int64)])
        names = self._read(int(self._starts[-2]) + 8, int(self._entries["packed"][-1]) - 8)
        self.doc_ids = np.frombuffer(names, "<i8")
        self.n_tokens = self._entries["plain"][:-1].astype(np.int64) // 4

    def _read(self, at: int, length: int) -> bytes:
        self._stream.seek(at)
        return self._stream.read(length)

    def ids(self, k: int) -> bytes:
        """The token ids of the ``k``-th document; its frame alone is read and checked."""
        packed, plain, checksum = (int(x) for x in self._entries[k])
        found = self._decompressor.decompress(self._read(int(self._starts[k]), packed), max_output_size=plain)
        if xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} does not match its checksum")
        return found

    def __iter__(self) -> Iterator[tuple[int | None, bytes]]:
        for k, doc_id in enumerate(self.doc_ids.tolist()):
            yield None if doc_id == NULL_ID else doc_id, self.ids(k)
