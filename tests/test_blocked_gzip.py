"""BGZF reads must match the uncompressed text for any byte-range split. All data and corruption are synthetic."""

import gzip
import random
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from nearloci.session import temporary_conf
from nearloci.sources import blocked_gzip, fasta, opening
from nearloci.sources.files import FolderFiles
from nearloci.sources.listing import list_files
from tests.support import to_multiset, make_delivered_files, random_text


def make_bgzf_member(text):
    body = zlib.compress(text, wbits=-zlib.MAX_WBITS)
    header = b"\x1f\x8b\x08\x04" + struct.pack(
        "<IBBH2sHH", 0, 0, 255, 6, b"BC", 2, len(body) + 25
    )
    return header + body + struct.pack("<II", zlib.crc32(text), len(text))


def bgzip(text, block_bytes):
    return b"".join(
        make_bgzf_member(text[offset : offset + block_bytes])
        for offset in range(0, len(text), block_bytes)
    ) + make_bgzf_member(b"")


def read_sections(file, separator, range_bytes):
    starts = range(0, file.stat().st_size + 1, range_bytes)
    ranges = (
        opening._read_gzip_sections(
            LocalFileSystem(), str(file), separator, start, range_bytes
        )
        for start in starts
    )
    return [section for groups in ranges for sections in groups for section in sections]


@settings(deadline=None, max_examples=300)
@given(
    blocks=st.lists(
        st.tuples(st.text("A>\n", max_size=9).map(str.encode), st.booleans()),
        min_size=1,
    ),
    separator=st.sampled_from([b"\n", b"\n>", b"\n>>"]),
    range_bytes=st.integers(1, 150),
    read_bytes=st.integers(1, 90),
)
def test_range_reads_of_mixed_gzip_members_return_each_section_once(
    tmp_path_factory, blocks, separator, range_bytes, read_bytes
):
    file = tmp_path_factory.getbasetemp() / "members.gz"
    file.write_bytes(
        b"".join(
            gzip.compress(text) if is_plain_gzip else make_bgzf_member(text)
            for text, is_plain_gzip in blocks
        )
    )
    expected = b"".join([b"\n", *(text for text, _ in blocks)]).split(separator)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocked_gzip, "READ_BYTES", read_bytes)
        assert read_sections(file, separator, range_bytes) == expected


def test_single_genome_is_decompressed_by_multiple_tasks(spark, tmp_path):
    rng = random.Random(1)
    text = "".join(
        f">s{n % 70} é\r\n{random_text(rng, 'ACGT', rng.choice([0, 90, 9000]))}\n"
        for n in range(80)
    )
    (tmp_path / "g.fna.gz").write_bytes(bgzip(text.encode("utf-8-sig"), 700))
    expected = to_multiset(
        fasta.scaffolds(fasta.dna_records(make_delivered_files(spark, {"g.fna": text})))
    )
    for max_partition_bytes in (1500, 1 << 27):
        with temporary_conf(
            spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
        ):
            assert (
                to_multiset(
                    fasta.scaffolds(
                        fasta.dna_records(FolderFiles(spark, str(tmp_path)))
                    )
                )
                == expected
            )
    sections_df = opening.read_in_ranges(
        list_files(spark, [str(tmp_path)]), ">", 1500, 4
    )
    assert sections_df.select(F.spark_partition_id()).distinct().count() == 4


@pytest.mark.parametrize("harm", ["cut short", "header", "checksum"])
def test_corrupt_block_raises_instead_of_being_skipped(tmp_path, harm):
    block = make_bgzf_member(b">s\nACGT\n")
    file = tmp_path / "g.fna.gz"
    content = bytearray(block * 5)
    if harm == "cut short":
        del content[-3:]
    else:
        content[2 * len(block) - (0 if harm == "header" else 6)] ^= 1
    file.write_bytes(content)
    with pytest.raises((OSError, zlib.error)):
        read_sections(file, b"\n>", 20)
