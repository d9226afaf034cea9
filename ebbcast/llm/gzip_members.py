"""Find member boundaries in a multi-member gzip file, starting from an arbitrary offset.

Matching the magic bytes is not enough: deflate stores incompressible data verbatim, so a crawled
gzip file can appear as complete, valid members nested inside an outer member. However, a stored
block holds at most 65,535 bytes. A run of valid members that is longer than that, or that reaches
the end of the file, must therefore be top-level.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

MAGIC = b"\x1f\x8b\x08"

_MAX_STORED_BLOCK = 65_535
_CHUNK_BYTES = 1 << 16


def _find_magic_offsets(stream: BinaryIO, start: int, end: int) -> Iterator[int]:
    for offset in range(start, end, _CHUNK_BYTES):
        stream.seek(offset)
        chunk = stream.read(min(_CHUNK_BYTES, end - offset) + len(MAGIC) - 1)
        yield from (offset + match.start() for match in re.finditer(MAGIC, chunk))


def _find_member_end(stream: BinaryIO, start: int) -> int | None:
    """Return the end offset of the member at ``start``, or None if no valid member starts there."""
    stream.seek(start)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        while not decompressor.eof:
            if not (data := decompressor.unconsumed_tail or stream.read(_CHUNK_BYTES)):
                return None
            decompressor.decompress(data, _CHUNK_BYTES)
    except zlib.error:
        return None
    return stream.tell() - len(decompressor.unused_data)


def _is_top_level_member(stream: BinaryIO, start: int, file_size: int) -> bool:
    offset = start
    while offset is not None and offset < min(start + _MAX_STORED_BLOCK + 1, file_size):
        offset = _find_member_end(stream, offset)
    return offset is not None


def find_first_member(
    stream: BinaryIO, start: int, end: int, file_size: int, prefix: bytes
) -> int:
    """Find the offset of the first member in [start, end) whose content begins with ``prefix``.

    Returns ``end`` if there is none.
    """
    for offset in _find_magic_offsets(stream, start, end):
        if _is_top_level_member(stream, offset, file_size):
            stream.seek(offset)
            if gzip.GzipFile(fileobj=stream).read(len(prefix)) == prefix:
                return offset
    return end
