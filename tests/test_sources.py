"""Files on storage must parse the same as files delivered in a table. All file contents are synthetic."""

import gzip
import os
from itertools import chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions import names, sequences
from nearloci.queries.formats import tsv_scan
from nearloci.schemas import DELIVERED_FILES
from nearloci.session import temporary_conf
from nearloci.sources import fasta, hit_tables, opening, tsv
from nearloci.sources.files import DeliveredFiles, FolderFiles
from nearloci.sources.profiles import (
    parse_profiles,
    position_scores,
    read_profiles,
    rejected_profiles,
)
from nearloci.sources.tables import Collection
from tests.support import to_multiset, make_delivered_files, make_df

LISTING_COLUMNS = ["file_path", "arrived_at", "n_bytes"]
READERS = {
    "genome_files": lambda files: fasta.scaffolds(
        fasta.dna_records(fasta.filter_latest_fasta(files))
    ),
    "protein_files": lambda files: fasta.parse_gene_calls(
        fasta.parse_fasta_records(fasta.filter_latest_fasta(files))
    ),
    "hit_files": lambda files: hit_tables.parse_hits(
        hit_tables.result_lines(hit_tables.filter_latest_results(files))
    ),
    "tsv_files": tsv.read_hit_tables,
    "profile_files": lambda files: position_scores(read_profiles(files)),
}


def unpack_to_files(files_df: DataFrame, folder: Path) -> str:
    for row in files_df.toArrow().to_pylist():
        path = folder / row["file_path"]
        content = (row["file_text"] or "").encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
        if row["arrived_at"]:
            os.utime(path, (row["arrived_at"].timestamp(),) * 2)
    return str(folder)


def check_against_table(spark, collection_path, folder, table_name):
    files_df = Collection(spark, collection_path).read(table_name)
    expected = to_multiset(READERS[table_name](DeliveredFiles(files_df)))
    folder_files = FolderFiles(spark, unpack_to_files(files_df, folder))
    with (
        temporary_conf(spark, "spark.sql.files.maxPartitionBytes", 1500),
        temporary_conf(spark, "spark.sql.files.openCostInBytes", 1),
    ):
        assert to_multiset(READERS[table_name](folder_files)) == expected


@pytest.mark.parametrize("table", READERS)
def test_files_match_table_when_records_span_splits(
    spark, awkward_folder, tmp_path, table
):
    check_against_table(spark, awkward_folder, tmp_path, table)


def test_files_match_table_without_broadcast(
    spark, awkward_folder, tmp_path, tiny_limits
):
    check_against_table(spark, awkward_folder, tmp_path, "genome_files")


def test_reads_small_files_in_place_and_skips_filtered_out_files(spark, tmp_path):
    (tmp_path / "a [1]*.fna").write_text("\ufeff>s\nAC")
    # Deliberately not gzipped, so reading this file would fail.
    (tmp_path / "b.fna.gz").write_text(">s\nGT")
    records = fasta.parse_fasta_records(
        FolderFiles(spark, str(tmp_path)).where(F.col("file_path").endswith(".fna"))
    )
    assert to_multiset(records.drop("file_path")) == to_multiset(
        [("a [1]*", 1, "s", "AC")]
    )
    assert {
        column
        for path in records.inputFiles()
        for column in spark.read.parquet(path).columns
    } == set(LISTING_COLUMNS)


def test_file_paths_are_not_collected_to_driver(spark, tmp_path, monkeypatch):
    for i in range(120):
        (tmp_path / f"{i % 7}/{i % 2}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"{i % 7}/{i % 2}/g{i}.fna").write_text(f">s\n{'A' * i}")
    collected, df_class = [], type(spark.range(0))
    for action in ("collect", "toArrow", "inputFiles"):
        original = getattr(df_class, action)
        monkeypatch.setattr(
            df_class,
            action,
            lambda df, original=original: collected.append(result := original(df))
            or result,
        )
    records = fasta.parse_fasta_records(
        fasta.filter_latest_fasta(FolderFiles(spark, str(tmp_path)))
    )
    assert records.selectExpr("count(*)", "sum(length(sequence))").first() == (
        120,
        sum(range(120)),
    )
    assert collected and ".fna" not in str(collected)


def test_listing_accepts_globs_and_dataframes_and_skips_hidden_paths(spark, tmp_path):
    for name in (
        "a/1.fna",
        "a/2.fa",
        "a/empty.fna",
        "a/_3.fna",
        "b/deep/é:4.fna",
        "_retired/5.fna",
        ".6.fna",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "empty" in name else ">s")

    def list_names(paths):
        return sorted(
            Path(path).name for path, _ in FolderFiles(spark, paths).listing.collect()
        )

    assert list_names([str(tmp_path), f"{tmp_path}/a"]) == [
        "1.fna",
        "2.fa",
        "empty.fna",
        "é:4.fna",
    ]
    assert list_names([f"{tmp_path}/*/[0-9].{{fa,fna}}", f"{tmp_path}/?/de*"]) == [
        "1.fna",
        "2.fa",
        "é:4.fna",
    ]
    assert list_names(
        make_df(spark, [(f"{tmp_path}/a/2.fa",)], "file_path string")
    ) == ["2.fa"]
    with pytest.raises(FileNotFoundError, match="Nothing matches"):
        list_names(f"{tmp_path}/a/*.faa")
    with pytest.raises(PythonException, match="There is no file or folder"):
        list_names(f"{tmp_path}/c")


@settings(deadline=None)
@given(
    text=st.text("\n>a\ufeff", max_size=24),
    marker=st.sampled_from(["", ">"]),
    width=st.integers(4, 9),
)
def test_byte_ranges_of_any_width_yield_each_section_once(
    tmp_path_factory, text, marker, width
):
    path = tmp_path_factory.mktemp("ranges") / "file"
    separator = f"\n{marker}".encode()
    path.write_bytes(text.encode())
    offsets = range(0, path.stat().st_size + 1, width)
    ranges = [
        opening._read_range_sections(
            LocalFileSystem(), str(path), separator, offset, width
        )
        for offset in offsets
    ]
    streamed = opening._read_all_sections(LocalFileSystem(), str(path), separator)
    expected = ("\n" + text.removeprefix("\ufeff")).encode().split(separator)
    assert list(chain(*ranges)) == list(chain(*streamed)) == expected


def test_tsv_scan_preserves_all_values(spark, tmp_path):
    orf = {"strand": -1, "end": 99, "genome": "007", "start": 4, "protein": "s_1"}
    string_columns = [
        "target_name",
        "target_accession",
        "query_name",
        "query_accession",
    ]
    float_columns = [
        "full_E-value",
        "full_score",
        "full_bias",
        "dom_E-value",
        "dom_score",
        "dom_bias",
        "exp",
    ]
    hit = dict(zip(string_columns, ["s_1", "-", "NA", "PF1.2"])) | dict(
        zip(float_columns, [1e-300, 88.5, 0.1, 2e-9, 80.0, 0.2, 1.5])
    )
    hit |= dict(zip(["reg", "clu", "ov", "env", "dom", "rep", "inc"], range(7))) | {
        "description": "two words"
    }
    text_by_path = {
        path: "\t".join(sorted(row))
        + "\n"
        + "\t".join(str(row[column]) for column in sorted(row))
        for path, row in (("o.tsv", orf), ("h.tsv", hit))
    }
    files_df = make_df(
        spark,
        [(path, None, text) for path, text in text_by_path.items()],
        DELIVERED_FILES,
    )
    files_df.write.parquet(f"{tmp_path}/tsv_files.parquet")
    assert to_multiset(tsv_scan(spark, str(tmp_path))) == to_multiset(
        [
            ("o.tsv", "007", "s_1", 4, 99, -1, *[None] * 19),
            ("h.tsv", *[None] * 5, *hit.values()),
        ]
    )


def test_parses_records_with_millions_of_bases(spark, tmp_path):
    content = b">a\n" + b"ACGTACGTAC\n" * 300_000 + b">b\n" + b"T" * 2_000_000
    (tmp_path / "long.fna.gz").write_bytes(gzip.compress(content))
    records = fasta.parse_fasta_records(FolderFiles(spark, str(tmp_path)))
    assert to_multiset(
        records.selectExpr("genome", "record_no", "length(sequence)")
    ) == to_multiset([("long", 1, 3_000_000), ("long", 2, 2_000_000)])


def test_extracts_genome_name_from_path(spark):
    expected = {
        "x/GCF_1.2_genomic.fna": "GCF_1.2",
        "a_genomic_b_genomic.fna": "a",
        "a b+c.fna": "a b+c",
        "x_genomic/007.fna.gz": "007",
        "v1.0/plain": "plain",
    }
    paths_df = make_df(spark, zip(expected), "path string")
    assert (
        dict(paths_df.select("path", names.genome_from_path("path")).collect())
        == expected
    )


def test_wrap_sequence_uses_fixed_line_width(spark):
    sequences_df = make_df(
        spark, [(None,), ("",), ("A" * 75,), ("A-" * 38,), ("A" * 150,)], "text string"
    )
    wrapped = sequences_df.select(sequences.wrap_sequence("text")).collect()
    assert [[len(line) for line in lines] for (lines,) in wrapped] == [
        [],
        [],
        [75],
        [75, 1],
        [75, 75],
    ]


def test_metadata_resolves_columns_by_name_and_keeps_literal_na(spark):
    files = make_delivered_files(
        spark, {"m.tsv": "gene\tnote\thmm_name\tcolor\r\nNA\tx\t007\t\r\n"}
    )
    assert to_multiset(tsv.read_metadata(files)) == to_multiset(
        [("007", "NA", None, None)]
    )


def test_unnamed_and_duplicate_scaffolds_are_reported(spark):
    records = fasta.dna_records(
        make_delivered_files(spark, {"g.fna": ">a\nA\n> b\nC\n>a again\nG\n>A\nT"})
    )
    rejected_df = fasta.rejected_scaffolds(records).select("record_no", "reason")
    assert to_multiset(rejected_df) == to_multiset([(2, "unnamed"), (3, "repeated")])


def test_rejected_profiles_are_reported(spark, awkward_folder):
    rejected_df = rejected_profiles(
        parse_profiles(Collection(spark, awkward_folder).profile_files)
    )
    malformed_rows = [
        (name, "bad_positions") for name in ("P9", "short", "comma", "huge")
    ]
    assert to_multiset(rejected_df.select("query_name", "reason")) == to_multiset(
        [
            ("P0", "repeated"),
            (None, "nameless"),
            ("unclosed", "unclosed"),
            *malformed_rows,
        ]
    )
