import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from nearloci.llm import warc
from nearloci.llm.warc import (
    resolve_revisits,
    list_archives,
    read_archives,
    write_archives,
)
from nearloci.llm.warc_format import ArchiveError, read_records
from tests.llm.corpus import make_prose, with_clashing_columns
from tests.support import to_multiset, make_df

PAGE_SCHEMA = "page_id long, url string, html string"

# Hand-written synthetic record that the tests deliberately corrupt.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
    b"Note: one\r\n\ttwo\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % hashlib.sha1(b"hello").hexdigest().encode()


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_payloads_or_errors(archive):
    records = (record for *_, record in read_records(io.BytesIO(archive)))
    return [
        str(record) if isinstance(record, ArchiveError) else record.payload
        for record in records
    ]


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(
        2048, [RECORD + make_prose(random.Random(n), 40).encode() for n in range(200)]
    )


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_raw_or_compressed_dictionary(dictionary, pack):
    compressed = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dict_frame = make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
    extension_frame = make_skippable_frame(0x184D2A50, b"ignored")
    first, second = read_records(
        io.BytesIO(dict_frame + compressed + extension_frame + compressed)
    )
    assert (first[0], second[0]) == (
        len(dict_frame),
        len(dict_frame + compressed + extension_frame),
    )
    assert (second[1], second[2].payload, second[2].fields["note"]) == (
        len(compressed),
        b"hello",
        "one two",
    )
    assert "undecodable" in read_payloads_or_errors(compressed)[0]
    assert (
        "only at the start"
        in read_payloads_or_errors(extension_frame + dict_frame + compressed)[0]
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC header"),
        (b"Length: 5", b"Length: 4", "content-length is 4"),
        (b"Length: 5", b"Length: 50", "content-length is 50"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"Note:", b"Content-Length:", "repeated header"),
        (b"Note:", b"Note", "malformed"),
        (b"WARC-Date", b"Date", "missing or malformed warc-date"),
        (b"hello", b"jello", "warc-block-digest"),
        (b"sha1:", b"sha0:", "unreadable digest"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length is 5"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, complaint):
    error, payload = read_payloads_or_errors(
        zstandard.compress(RECORD.replace(old, new)) + zstandard.compress(RECORD)
    )
    assert complaint in error and payload == b"hello"


def test_detects_corrupt_and_truncated_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    assert read_payloads_or_errors(b"") == []
    for offset in range(1, len(frame)):
        first, second = read_payloads_or_errors(frame + frame[:offset])
        assert first == b"hello" and isinstance(second, str)
        assert isinstance(
            read_payloads_or_errors(
                frame[:offset] + bytes([frame[offset] ^ 0x49]) + frame[offset + 1 :]
            )[0],
            str,
        )


def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 4000)
    rng = random.Random(1)
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\x00😀" * 80
    rows = [
        (n, f"http://example.org/{n}", make_prose(rng, 200)) for n in range(100, 160)
    ]
    rows += [
        (n, "http://example.org/a b\r\nX: ü", large_html)
        for n in (1, 9, 9, 10, 10, None)
    ]
    rows += [(2, None, small_html), (3, "", small_html), (4, "u", None), (5, "u", "")]
    rows += [(6, "u", warc_like_html), (7, "u", "a" * 3_000_000)]
    folder = tmp_path / "with space+ü"
    archives = write_archives(
        with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA)),
        str(folder),
        archive_bytes=2000,
    )

    files = list(folder.iterdir())
    assert archives.count() == len(files) > 4 and all(
        file.read_bytes()[:4] == b"\x5d\x2a\x4d\x18" for file in files
    )
    pages = resolve_revisits(read_archives(list_archives(spark, str(folder)))).drop(
        "target_uri"
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 10
        record_type = "revisit" if is_revisit else "response"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                record_type,
                digest,
                len(payload),
                payload,
                10 if is_revisit else None,
            )
        )
    assert to_multiset(pages) == to_multiset(expected)
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, rows, PAGE_SCHEMA), str(folder))


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-3])
    archives = list_archives(spark, str(tmp_path))
    permissive_df = read_archives(archives, strict=False).select("payload", "error")
    assert to_multiset(permissive_df) == to_multiset(
        [(b"hello", None), (None, "the archive ends inside a frame")]
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        read_archives(archives).collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_input_and_all_null_page(spark, tmp_path, rows):
    archives = write_archives(
        make_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert (
        resolve_revisits(read_archives(archives)).count()
        == archives.count()
        == len(rows)
    )
