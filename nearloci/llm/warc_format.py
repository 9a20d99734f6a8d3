"""Serialize and parse WARC 1.1 records in Zstandard frames, per the IIPC's "Zstandard compression for WARC files".

An archive may start with a skippable frame containing a raw or compressed dictionary. Each record follows in its own
frame, so that any record can be decoded from its offset. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_BYTES = 64 << 10
MAX_DICTIONARY_BYTES = 8 << 20
MAX_RECORD_BYTES = (1 << 31) - (1 << 20)
READ_BYTES = 1 << 20

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
# Required header fields and the patterns their values must match.
MANDATORY_FIELDS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed record, with header ``fields`` keyed by lowercase name and a ``payload`` without any HTTP header.

    ``digest`` is the SHA-1 of the payload or, for a revisit, its declared digest, if any.
    """

    fields: dict[str, str]
    payload: bytes
    digest: bytes | None


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def parse_record(content: bytes) -> Record:
    """Parse a decompressed frame, validating the version, mandatory fields, content length and digests."""
    header, separator, body = content.partition(b"\r\n\r\n")
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    if version not in VERSIONS or not separator:
        raise ArchiveError(f"no WARC header at {content[:20]!r}")

    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        name = name.lower()
        if not colon or not name or (name in fields and name in MANDATORY_FIELDS):
            raise ArchiveError(f"malformed or repeated header line {line[:60]!r}")
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    for name, pattern in MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise ArchiveError(f"missing or malformed {name}")

    length = int(fields["content-length"])
    if body[length:] != b"\r\n\r\n":
        raise ArchiveError(
            f"content-length is {length}, but the frame has room for {len(body) - 4} bytes"
        )
    block = body[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] == "revisit":
        declared_digest = fields.get("warc-payload-digest")
        return Record(
            fields,
            payload,
            _parse_digest(declared_digest)[1] if declared_digest else None,
        )
    if "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, hashlib.sha1(payload).digest())


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, declared_digest = _parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != declared_digest:
            raise ArchiveError(f"{name} doesn't match")


def _parse_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest field into its algorithm name and raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise ArchiveError(f"unreadable digest {labelled_digest!r}") from error


def init_archive_compression(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the archive's leading dictionary frame and record compressor.

    Training needs more than a few samples, so small sample sets are repeated.
    """
    training_samples = list(samples) * (1 + 16 // len(samples))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, training_samples, k=512, d=8, steps=1, level=level
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return (
        struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict,
        compressor,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record | ArchiveError]]:
    """Yield the offset, compressed length and record of each frame, keeping one frame in memory at a time.

    A corrupt record yields its error, and reading continues with the next frame. If the framing or the dictionary is
    corrupt or truncated, that error is the last item yielded.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            frame = _read_frame(stream, magic_bytes)
            if magic == DICTIONARY_MAGIC:
                decompressor = _dictionary_decompressor(frame[8:], offset)
            elif magic not in SKIPPABLE_MAGICS:
                try:
                    record = parse_record(
                        _decompress_frame(decompressor, frame, MAX_RECORD_BYTES)
                    )
                except ArchiveError as error:
                    record = error
                yield offset, len(frame), record
            offset += len(frame)
    except ArchiveError as error:
        yield offset, 0, error


def _read_frame(stream: BinaryIO, magic_bytes: bytes) -> bytes:
    """Read one frame, using only its headers to find the end, so that a corrupt record doesn't affect the next."""
    frame = bytearray(magic_bytes)

    def consume(n_bytes: int) -> int:
        """Read ``n_bytes`` into the frame and return up to the first four as a little-endian integer."""
        start = len(frame)
        while (remaining := start + n_bytes - len(frame)) > 0:
            if not (chunk := stream.read(min(remaining, READ_BYTES))):
                raise ArchiveError("the archive ends inside a frame")
            frame.extend(chunk)
        return int.from_bytes(frame[start : start + 4], "little")

    if int.from_bytes(magic_bytes, "little") in SKIPPABLE_MAGICS:
        consume(consume(4))
    elif magic_bytes == zstandard.FRAME_HEADER:
        has_checksum = consume(1) & 4
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = consume(3)
            is_last = block_header & 1
            is_rle_block = (block_header >> 1 & 3) == 1
            consume(1 if is_rle_block else block_header >> 3)
        consume(4 if has_checksum else 0)
    else:
        raise ArchiveError(f"no Zstandard frame at {magic_bytes!r}")
    return bytes(frame)


def _dictionary_decompressor(content: bytes, offset: int) -> zstandard.ZstdDecompressor:
    if offset:
        raise ArchiveError("a dictionary may stand only at the start of the archive")
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress_frame(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))
    except zstandard.ZstdError as error:
        raise ArchiveError(f"unusable dictionary: {error}") from error


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame, validating its declared size and checksum and rejecting content over ``max_bytes``."""
    try:
        declared_size = zstandard.frame_content_size(frame)
        if 0 <= declared_size <= max_bytes:
            return decompressor.decompress(frame)
        content = bytearray()
        for chunk in decompressor.read_to_iter(frame):
            content += chunk
            if max(declared_size, len(content)) > max_bytes:
                raise ArchiveError(f"a frame holds more than {max_bytes} bytes")
        return bytes(content)
    except zstandard.ZstdError as error:
        raise ArchiveError(f"undecodable frame: {error}") from error
