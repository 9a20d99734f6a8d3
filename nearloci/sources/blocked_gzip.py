"""Read byte ranges of BGZF files, the gzip variant written by ``bgzip`` (SAM format specification, section 4.1).

A BGZF file is a series of small gzip members, each with a recognisable header, so a task can start at any member
without an index. A member belongs to the byte range in which its header starts.
"""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

READ_BYTES = 1 << 16

# Gzip magic bytes with only the FEXTRA flag set; then MTIME, XFL and OS; then the single extra subfield, "BC".
_HEADER = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
_HEADER_BYTES = 16
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def is_bgzf(stream: pa.NativeFile) -> bool:
    return _HEADER.match(stream.read_at(_HEADER_BYTES, 0)) is not None


def find_next_member(stream: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first member header starting in ``[start, end)``, or ``end`` if there is none."""
    for offset in range(start, end, READ_BYTES):
        if match := _HEADER.search(
            stream.read_at(READ_BYTES + _HEADER_BYTES - 1, offset)
        ):
            return min(offset + match.start(), end)
    return end


def decompress_members(stream: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decompress the members from ``start`` to ``end``, raising an error on truncation or a checksum mismatch.

    The range may also contain plain gzip members, for example if BGZF and gzip files were concatenated.
    """
    decompressor = None
    for offset in range(start, end, READ_BYTES):
        compressed = stream.read_at(min(READ_BYTES, end - offset), offset)
        while compressed:
            decompressor = decompressor or zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(compressed)
            compressed = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise OSError(f"The compressed block before byte {end} is cut short.")
