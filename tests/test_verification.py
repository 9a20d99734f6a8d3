"""Tests for detecting corruption in an output folder. The genomes are synthetic and all corruption is simulated."""

import os
import shutil
import zlib

import pytest
from pyspark.sql import functions as F

from nearloci import cli
from nearloci.plans.exports import export_proteins, verify_exchange_files
from nearloci.plans.gene_calls import catalog_orfs
from nearloci.plans.hit_search import search_proteins
from nearloci.plans.verification import record_result_checksums, verify_output
from nearloci.schemas import PROTEINS
from nearloci.session import temporary_conf
from nearloci.sinks import manifests
from nearloci.sinks.manifests import verify_files
from nearloci.sinks.tables import write_table
from nearloci.sinks.tsv import write_tsv, write_tsv_files
from nearloci.sources.named_files import with_checksums
from tests.support import to_multiset, make_delivered_files, read_folder_files, make_df
from tests.test_redeliveries import make_gene_call_fasta, results
from tests.test_reruns import library, get_file_mtimes


def corrupt_byte(path, offset, keep_time=False):
    original_stat = path.stat()
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)
    os.utime(
        path,
        ns=(
            original_stat.st_atime_ns,
            original_stat.st_mtime_ns + (0 if keep_time else 10**9),
        ),
    )


def collect_statuses(report_df):
    return dict(report_df.select("file_name", "status").collect())


def test_rerun_in_copied_folder_reprocesses_only_modified_file(spark, tmp_path):
    files = make_delivered_files(
        spark,
        {
            f"{name}.faa": make_gene_call_fasta("c_1", "c_2")
            for name in ("edited", "sound")
        },
    )
    copied_dir = tmp_path / "b"
    catalog_orfs(files, f"{tmp_path}/a")
    shutil.copytree(tmp_path / "a", copied_dir, copy_function=shutil.copy)
    mtimes_before = get_file_mtimes(copied_dir, "*/sound_*")
    corrupt_byte(copied_dir / "proteins/edited_cleaned.faa", 6)
    catalog_orfs(files, str(copied_dir))
    assert read_folder_files(copied_dir / "proteins") == read_folder_files(
        tmp_path / "a/proteins"
    )
    assert (
        get_file_mtimes(copied_dir, "*/sound_*") == mtimes_before
        and len(mtimes_before) == 2
    )


def test_verifies_large_file_in_parallel_and_reports_corruption_offset(
    spark, tmp_path, tiny_limits
):
    df = spark.range(900, numPartitions=3).selectExpr("'f' AS file_name", "id")
    output = tmp_path / "out"
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        manifest = write_tsv_files(df, str(output), ["id"], ["id"], keep_former=True)
    content = (output / "f").read_bytes()
    byte_ranges = manifest.first().stretches
    chunks = [content[start : start + length] for start, length, _ in byte_ranges]
    assert b"".join(chunks) == content and [*map(zlib.crc32, chunks)] == [
        byte_range.checksum for byte_range in byte_ranges
    ]
    checksums_df = with_checksums(
        manifest.select("file_name", F.inline("stretches")), str(output)
    )
    assert checksums_df.select(F.spark_partition_id()).distinct().count() > 1

    def verify(manifest_df, read_all):
        return tuple(
            verify_files(manifest_df, str(output), read_all)
            .select("status", "damaged_from")
            .first()
        )

    assert verify(manifest, True) == ("sound", None)
    corrupt_byte(output / "f", -2, keep_time=True)
    assert verify(manifest, True) == ("changed", byte_ranges[-1].start)
    assert (
        verify(manifest, False)
        == verify(manifest.select("file_name", "n_bytes"), True)
        == ("sound", None)
    )
    corrupt_byte(output / "f", 0)
    assert verify(manifest, False) == ("changed", 0)


def test_reports_every_failure_status_without_modifying_files(spark, tmp_path):
    output = tmp_path / "résultats [1]"
    proteins = make_delivered_files(
        spark,
        {
            "g.faa": make_gene_call_fasta("c_1"),
            "é +.faa": make_gene_call_fasta("c_1"),
            "empty.faa": "",
        },
    )
    search_proteins(proteins, *library(spark)[:2], str(output))
    hits = make_delivered_files(spark, {"g_cleaned_x.hmmtbl": results(c_1="A")})
    statuses_before = collect_statuses(
        verify_exchange_files(proteins, hits, str(output))
    )
    assert len(statuses_before) == 10 and set(statuses_before.values()) == {"sound"}

    corrupt_byte(output / "proteins/é +_cleaned.faa", 1, keep_time=True)
    (output / "orf_tables/g_orf_summary.tsv").write_text("genome")
    (output / "cleaned_hit_tables/g_cleaned_x.cleaned.tsv").unlink()
    (output / "orf_tables/theirs.tsv").write_text("keep")
    mtimes_before = get_file_mtimes(output, "**/*")
    assert collect_statuses(verify_output(spark, str(output))) == statuses_before | {
        "proteins/é +_cleaned.faa": "changed",
        "orf_tables/g_orf_summary.tsv": "resized",
        "cleaned_hit_tables/g_cleaned_x.cleaned.tsv": "missing",
        "orf_tables/theirs.tsv": "unrecorded",
    }
    assert get_file_mtimes(output, "**/*") == mtimes_before


def test_verify_command_fails_and_reports_corrupted_export(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for genomes in (["former"], ["g", "h"]):
        export_proteins(
            make_df(spark, [(genome, "p_1", "MK") for genome in genomes], PROTEINS),
            f"{tmp_path}/out",
        )
    cli.main(["verify", f"--output={tmp_path}/out"])
    corrupt_byte(tmp_path / "out/proteins/h.faa", 5)
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "verify",
                f"--output={tmp_path}/out",
                "--quick",
                f"--report={tmp_path}/report.tsv",
            ]
        )
    assert capsys.readouterr().out.splitlines() == ["2 sound", "1 changed, 1 sound"]
    assert (tmp_path / "report.tsv").read_text().splitlines()[1:] == [
        "proteins/h.faa\tproteins\tchanged\t8\t8\t0"
    ]


def test_rejects_folder_without_manifest_but_accepts_empty_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no manifest"):
        verify_output(spark, str(tmp_path))
    export_proteins(make_df(spark, [], PROTEINS), str(tmp_path))
    assert verify_output(spark, str(tmp_path)).isEmpty()


def test_checksummed_results_are_verified_until_overwritten(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifests, "STRETCH_BYTES", 100)
    df = spark.range(200, numPartitions=2)
    output = str(tmp_path)
    write_tsv(df, f"{output}/one.tsv", ["id"], single_file=True)
    write_tsv(df, f"{output}/parts.tsv")
    for name in ("table", "unfinished"):
        write_table(df, f"{output}/{name}")
    (tmp_path / "unfinished/_SUCCESS").unlink()
    (tmp_path / "theirs.tsv").write_text("keep")
    assert record_result_checksums(spark, output) == ["one.tsv", "parts.tsv", "table"]
    assert to_multiset(verify_output(spark, output).select("status")) == {("sound",): 6}

    corrupt_byte(tmp_path / "one.tsv", 250, keep_time=True)
    max(tmp_path.glob("parts.tsv/part-*")).unlink()
    assert record_result_checksums(spark, output) == []
    failures_df = (
        verify_output(spark, output)
        .where("status != 'sound'")
        .select("owner", "status", "damaged_from")
    )
    assert to_multiset(failures_df) == to_multiset(
        [("one.tsv", "changed", 200), ("parts.tsv", "missing", None)]
    )

    write_tsv(spark.range(3), f"{output}/one.tsv", single_file=True)
    write_tsv(spark.range(3), f"{output}/parts.tsv")
    assert to_multiset(verify_output(spark, output).select("owner", "status")) == {
        ("table", "sound"): 2
    }
    assert record_result_checksums(spark, output) == ["one.tsv", "parts.tsv"]
