"""A redelivered genome must have exactly one set of output files, regardless of earlier runs. Genomes are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from nearloci.plans.exchange import ORF_TABLES
from nearloci.plans.exports import export_exchange_files, export_run_files
from nearloci.plans.gene_calls import catalog_orfs
from nearloci.plans.genome_search import search_genomes
from nearloci.plans.hit_search import convert_hit_tables
from nearloci.plans.operons import (
    OperonSettings,
    find_operons_from_merged,
    find_operons_from_tsv,
)
from nearloci.sinks.named_files import concatenate_files
from nearloci.sources.files import FolderFiles
from tests.support import (
    to_multiset,
    make_delivered_files,
    read_folder_files,
    profile_text,
)
from tests.test_reruns import (
    MOTIFS,
    SETTINGS,
    genome,
    library,
    crash_before_commit,
    get_file_mtimes,
)

ORF_HEADER = "genome\tprotein\tstart\tend\tstrand"


def make_gene_call_fasta(*names):
    return "".join(f">{name} # 1 # 9 # 1 # x\nMK*\n" for name in names)


def results(**profiles):
    return "".join(
        "{} - {} - 1e-9 50 0 1e-9 50 0 1 1 0 0 1 1 1 1 -\n".format(*hit)
        for hit in profiles.items()
    )


def list_file_names(output_dir, *folders):
    return sorted(
        name for folder in folders for name in read_folder_files(output_dir / folder)
    )


def test_redelivered_hit_does_not_cluster_with_its_stale_copy(spark, tmp_path):
    for stem in ("g_genomic", "g_genomic_v2"):
        proteins = {f"{stem}.faa": make_gene_call_fasta("c_1")}
        hits = {f"{stem}_cleaned_lib.hmmtbl": results(c_1="A")}
        export_exchange_files(
            make_delivered_files(spark, proteins),
            make_delivered_files(spark, hits),
            f"{tmp_path}/out",
        )
    tables = FolderFiles(spark, f"{tmp_path}/out")
    assert find_operons_from_tsv(
        tables, library(spark)[2], f"{tmp_path}/again", SETTINGS
    ).isEmpty()
    assert len(list(tmp_path.glob("out/_retired/*/*/g_genomic_[co]*"))) == 3


def test_search_tables_reproduce_summary_after_redelivery(spark, tmp_path):
    (_, cutoffs, metadata), output_dir = library(spark), tmp_path / "out"

    def run_search(profile_name, genome_files):
        profiles = make_delivered_files(
            spark, {"library.hmm": profile_text(profile_name, MOTIFS[profile_name])}
        )
        inputs = make_delivered_files(spark, genome_files), profiles, cutoffs, metadata
        return to_multiset(
            search_genomes(*inputs, str(output_dir), OperonSettings(profile_name))
        )

    original = {"g_genomic.fna": genome("A", "A", "B")}
    redelivered = {"g_genomic_v2.fna": genome("B", "B", "A", "A", "A")}
    assert run_search("A", original).total() == 2
    summary = run_search("B", redelivered)
    assert list_file_names(output_dir, "proteins", "orf_tables", "hit_tables") == [
        f"g_genomic_v2_{suffix}"
        for suffix in ("cleaned.faa", "cleaned_B.cleaned.tsv", "orf_summary.tsv")
    ]
    assert (
        to_multiset(
            find_operons_from_tsv(
                FolderFiles(spark, str(output_dir)), metadata, f"{tmp_path}/2", SETTINGS
            )
        )
        == summary
    )
    assert summary.total() == 2 and run_search("A", redelivered).total() == 3


def test_each_genome_has_one_file_pair_after_crashes_and_redeliveries(
    spark, tmp_path, monkeypatch
):
    def run_catalog(*stems):
        catalog_orfs(
            make_delivered_files(
                spark,
                {f"{stem}.faa": make_gene_call_fasta(f"{stem}_1") for stem in stems},
            ),
            str(tmp_path),
        )
        return list_file_names(tmp_path, "proteins", "orf_tables")

    def expected_files(*stems):
        return sorted(
            f"{stem}_{suffix}"
            for stem in stems
            for suffix in ("cleaned.faa", "orf_summary.tsv")
        )

    crash_before_commit(monkeypatch, lambda: run_catalog("g_genomic_0"))
    assert run_catalog("g_genomic_1", "h") == expected_files("g_genomic_1", "h")
    crash_before_commit(monkeypatch, lambda: run_catalog("g_genomic_2", "h"))
    assert run_catalog("h", "i") == expected_files("h", "i")
    assert run_catalog("g_genomic_1", "h") == expected_files("g_genomic_1", "h", "i")


def test_truncated_or_missing_files_are_detected_and_rewritten(spark, tmp_path):
    files = make_delivered_files(
        spark,
        {
            f"{name}.faa": make_gene_call_fasta("c_1", "c_2")
            for name in ("cut", "lost", "sound")
        },
    )
    stage = catalog_orfs(files, str(tmp_path))
    original_tables = read_folder_files(tmp_path / "orf_tables")
    intact_mtimes = get_file_mtimes(tmp_path, "*/sound_*")
    assert {
        name: size
        for name, size in stage.files(ORF_TABLES)
        .select("file_name", "n_bytes")
        .collect()
    } == {f"orf_tables/{name}": len(text) for name, text in original_tables.items()}
    (tmp_path / "orf_tables/cut_orf_summary.tsv").write_text(f"{ORF_HEADER}\n")
    (tmp_path / "proteins/lost_cleaned.faa").unlink()
    with pytest.raises(PythonException, match="has changed since"):
        concatenate_files(
            stage.files(ORF_TABLES), str(tmp_path), f"{tmp_path}/all.tsv", ORF_HEADER
        )
    catalog_orfs(files, str(tmp_path))
    assert (
        read_folder_files(tmp_path / "orf_tables") == original_tables
        and len(read_folder_files(tmp_path / "proteins")) == 3
    )
    assert (
        get_file_mtimes(tmp_path, "*/sound_*") == intact_mtimes
        and not (tmp_path / "all.tsv").exists()
    )


def test_new_hit_tables_replace_only_those_from_same_library(spark, tmp_path):
    hit_tables = {
        f"g_genomic_cleaned_{name}.hmmtbl": results(c_1="A")
        for name in ("one", "other")
    }
    convert_hit_tables(make_delivered_files(spark, hit_tables), str(tmp_path))
    (tmp_path / "cleaned_hit_tables/theirs.tsv").write_text("keep")
    other_mtimes = get_file_mtimes(tmp_path, "*/*_other.*")
    convert_hit_tables(
        make_delivered_files(
            spark, {"g_genomic_v2_cleaned_one.hmmtbl": results(c_2="B")}
        ),
        str(tmp_path),
    )
    expected = [
        "g_genomic_cleaned_other.cleaned.tsv",
        "g_genomic_v2_cleaned_one.cleaned.tsv",
        "theirs.tsv",
    ]
    assert (
        list_file_names(tmp_path, "cleaned_hit_tables") == expected
        and get_file_mtimes(tmp_path, "*/*_other.*") == other_mtimes
    )


def test_run_files_include_only_current_genomes_and_reproduce_summary(spark, tmp_path):
    profiles, _, metadata = library(spark)

    def run_export(*genomes):
        proteins = {
            f"{name}.faa": make_gene_call_fasta(f"{name}_1", f"{name}_2")
            for name in genomes
        }
        hits = {
            f"{name}_cleaned_x.hmmtbl": results(**{f"{name}_1": "A", f"{name}_2": "B"})
            for name in genomes
        }
        inputs = (
            make_delivered_files(spark, proteins),
            make_delivered_files(spark, hits),
            profiles,
            metadata,
        )
        return export_run_files(*inputs, str(tmp_path), SETTINGS)

    run_export("gone", "kept")
    _, orfs, hits, _ = run_export("kept")
    assert (
        tmp_path / "orf_summary.tsv"
    ).read_text() == f"{ORF_HEADER}\nkept\tkept_1\t1\t9\t1\nkept\tkept_2\t1\t9\t1\n"
    recomputed_df = find_operons_from_merged(
        hits, orfs, metadata, f"{tmp_path}/again", SETTINGS
    )
    assert (
        to_multiset(recomputed_df)
        == to_multiset(spark.read.parquet(f"{tmp_path}/demo_filtered_summary"))
        and recomputed_df.count() == 2
    )


def test_search_with_single_files_writes_merged_tables_that_reproduce_summary(
    spark, tmp_path
):
    genomes = make_delivered_files(
        spark, {"g.fna": genome("A", "B", "A"), "007.fna": genome("B", "A")}
    )
    summary = to_multiset(
        search_genomes(
            genomes,
            *library(spark),
            str(tmp_path),
            replace(SETTINGS, single_files=True),
        )
    )
    assert (tmp_path / "demo.hmm").read_text() == "".join(
        profile_text(*item) for item in MOTIFS.items()
    )
    assert (
        (tmp_path / "demo_filtered_summary.tsv").read_text().count("\n")
        == summary.total() + 1
        == 6
    )
    merged_paths = tmp_path / "demo_summary.tsv", tmp_path / "orf_summary.tsv"
    assert all(path.is_file() for path in merged_paths)
    assert (
        to_multiset(
            find_operons_from_merged(
                *map(str, merged_paths),
                library(spark)[2],
                f"{tmp_path}/again",
                SETTINGS,
            )
        )
        == summary
    )
