"""Job reruns: after a crash, with new input files and with changed settings. The genomes are synthetic."""

import random

import pytest

from nearloci import cli
from nearloci.plans import gene_calls, genome_search, hit_search
from nearloci.plans.archive import HitArchive, OrfArchive, StoredSummary
from nearloci.plans.operons import (
    OperonSettings,
    find_operons_from_merged,
    find_operons_from_tsv,
)
from nearloci.schemas import CUTOFFS, PROFILE_METADATA
from nearloci.sinks.store import Transaction
from nearloci.sources.files import FolderFiles
from nearloci.sources.tables import Collection
from tests.support import (
    to_multiset,
    make_delivered_files,
    file_text,
    read_folder_files,
    make_df,
    back_translate_gene,
    profile_text,
    run_statement,
)

MOTIFS = {"A": "WCHYFKDENQRWMCPHYGTIWCFKDYENHQ", "B": "HHWYCFPDKENMQRWCYTGHFWICDKYEPN"}
SETTINGS = OperonSettings("demo", "geneA")


class SimulatedCrash(Exception):
    """Simulates the application being killed."""


def crash_before_commit(monkeypatch, job):
    def failing_commit(transaction):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "commit", failing_commit)
        job()


def genome(*motifs):
    rng = random.Random(0)
    return (
        ">c\n"
        + "".join(
            "TAATAATAA" + back_translate_gene(rng, MOTIFS[name] + "LKAE" * 60)
            for name in motifs
        )
        + "TAATAA\n"
    )


def library(spark, min_score=40.0):
    return (
        make_delivered_files(
            spark,
            {
                f"{name}.hmm": profile_text(name, motif)
                for name, motif in MOTIFS.items()
            },
        ),
        make_df(spark, [("A", min_score), ("B", 40.0)], CUTOFFS),
        make_df(
            spark,
            [("A", "geneA", None, None), ("B", "geneB", None, None)],
            PROFILE_METADATA,
        ),
    )


def get_file_mtimes(folder, pattern):
    """Return the name and modification time of each matching file, to detect rewrites."""
    return {
        (file.name, file.stat().st_mtime_ns)
        for file in folder.glob(pattern)
        if file.is_file()
    }


def test_search_reprocesses_only_new_or_changed_inputs(spark, tmp_path):
    def run(texts, min_score=40.0):
        inputs = make_delivered_files(spark, texts), *library(spark, min_score)
        summary = genome_search.search_genomes(*inputs, str(tmp_path), SETTINGS)
        return sorted(row.genome for row in summary.collect())

    texts = {
        "1/kept.fna": genome("A", "B"),
        "1/emptied.fna": genome("B", "A"),
        "1/bare.fna": ">c\nACGT",
    }
    assert run(texts) == ["emptied", "emptied", "kept", "kept"]
    unchanged_mtimes = get_file_mtimes(tmp_path, "*/kept_*") | get_file_mtimes(
        tmp_path, "*/bare_*"
    )
    assert len(unchanged_mtimes) == 6

    texts |= {"2/emptied.fna": None, "2/new.fna": genome("A", "A")}
    assert run(texts) == ["kept", "kept", "new", "new"]
    assert unchanged_mtimes <= get_file_mtimes(tmp_path, "*/*")
    assert (tmp_path / "proteins/emptied_cleaned.faa").read_text() == ""
    assert (
        tmp_path / "orf_tables/emptied_orf_summary.tsv"
    ).read_text() == "genome\tprotein\tstart\tend\tstrand\n"
    assert (tmp_path / "hit_tables/emptied_cleaned_demo.cleaned.tsv").read_text().count(
        "\n"
    ) == 1
    assert file_text(tmp_path / "demo_summary.tsv").count("\n") == 5

    protein_mtimes = get_file_mtimes(tmp_path, "proteins/*")
    assert run(texts, min_score=None) == []
    assert get_file_mtimes(tmp_path, "proteins/*") == protein_mtimes
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine/demo_profiles_without_cutoff")
    ) == to_multiset([("A",)])


def test_search_output_tables_reproduce_summary(spark, tmp_path, tiny_limits):
    genomes = make_delivered_files(
        spark,
        {"a b+é_genomic.v2.fna.gz": genome("A", "B", "A"), "007.fna": genome("B", "A")},
    )
    output = f"{tmp_path}/first"
    metadata = library(spark)[2]
    summary = to_multiset(
        genome_search.search_genomes(genomes, *library(spark), output, SETTINGS)
    )
    assert (
        summary.total() == 5
        and (tmp_path / "first/proteins/a b+é_genomic.v2_cleaned.faa").exists()
    )
    assert (
        to_multiset(
            find_operons_from_tsv(
                FolderFiles(spark, output), metadata, f"{tmp_path}/second", SETTINGS
            )
        )
        == summary
    )
    merged_paths = f"{output}/demo_summary.tsv", f"{output}/orf_summary.tsv"
    assert (
        to_multiset(
            find_operons_from_merged(
                *merged_paths, metadata, f"{tmp_path}/third", SETTINGS
            )
        )
        == summary
    )
    with pytest.raises(FileNotFoundError, match="No file is named"):
        find_operons_from_tsv(
            FolderFiles(spark, f"{output}/proteins"),
            metadata,
            f"{tmp_path}/fourth",
            SETTINGS,
        )


def test_merged_hits_without_a_genome_are_resolved_or_quarantined(spark, tmp_path):
    orfs = [
        "protein\tgenome\tstart",
        "s_1\t007\t1",
        "s_2\t007\t9",
        "s_3\t007\t20",
        "s_2\tNA\t5",
    ]
    hits = [
        "query_name\ttarget_name",
        "A\ts_1",
        "A\ts_2",
        "B\ts_3",
        "B\ts_4",
        "query_name\ttarget_name",
    ]
    (tmp_path / "orf_summary.tsv").write_text("\n".join(orfs))
    (tmp_path / "demo_summary.tsv").write_text("\r\n".join([*hits, ""]))
    merged_paths = f"{tmp_path}/demo_summary.tsv", f"{tmp_path}/orf_summary.tsv"
    summary = find_operons_from_merged(
        *merged_paths, library(spark)[2], f"{tmp_path}/out", SETTINGS
    )
    assert to_multiset(
        summary.select("genome", "protein", "downstream_dist")
    ) == to_multiset([("007", "s_1", 2), ("007", "s_3", 21)])
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine/demo_hits").select(
        "target_name", "status"
    )
    assert to_multiset(quarantined) == to_multiset(
        [("s_2", "ambiguous"), ("s_4", "missing")]
    )


def test_operons_share_output_folder_and_reuse_gene_calls(spark, tmp_path, monkeypatch):
    genomes, (_, cutoffs, metadata) = make_delivered_files(
        spark, {"g.fna": genome("A", "A", "B", "B", "B")}
    ), library(spark)

    def run(name):
        profiles = make_delivered_files(
            spark, {"library.hmm": profile_text(name, MOTIFS[name])}
        )
        return genome_search.search_genomes(
            genomes, profiles, cutoffs, metadata, str(tmp_path), OperonSettings(name)
        )

    assert run("A").count() == 2
    protein_mtimes = get_file_mtimes(tmp_path, "proteins/*")
    assert run("B").count() == 3
    monkeypatch.delattr(hit_search.Searcher, "hits")
    assert run("A").count() == 2
    assert get_file_mtimes(tmp_path, "proteins/*") == protein_mtimes
    line_counts = {
        name: text.count("\n")
        for name, text in read_folder_files(tmp_path / "hit_tables").items()
    }
    assert line_counts == {"g_cleaned_A.cleaned.tsv": 3, "g_cleaned_B.cleaned.tsv": 4}
    assert [
        file_text(tmp_path / f"{name}_summary.tsv").count("\n") for name in "AB"
    ] == [3, 4]


def test_rerun_overwrites_files_from_crashed_run(spark, tmp_path, monkeypatch):
    def run(path, text):
        return gene_calls.catalog_orfs(
            make_delivered_files(spark, {path: text}), str(tmp_path)
        )

    original_file = "1/g.faa", ">c_1 # 1 # 6 # 1 # x\nM*\n>broken\n"
    run(*original_file)
    crash_before_commit(monkeypatch, lambda: run("2/g.faa", ">c_9 # 1 # 9 # 1\nMK*"))
    stage = run(*original_file)
    assert to_multiset(stage.table("genes")) == to_multiset(
        [("g", 1, "c_1", 1, 6, 1, "M*")]
    )
    assert to_multiset(stage.table("quarantine")) == to_multiset(
        [("1/g.faa", "g", 2, "broken")]
    )
    assert (tmp_path / "proteins/g_cleaned.faa").read_text() == ">c_1\nM*\n"


def test_converted_result_files_are_skipped(spark, awkward_folder, tmp_path):
    files = Collection(spark, awkward_folder).hit_files
    hit_search.convert_hit_tables(files, str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path, "**/*")
    stage = hit_search.convert_hit_tables(files, str(tmp_path))
    assert get_file_mtimes(tmp_path, "**/*") == initial_mtimes
    assert to_multiset(stage.table("hits")) == to_multiset(
        run_statement(awkward_folder, "hit_table_scan")
    )
    assert not stage.table("quarantine").where("line = 'warning: stray text'").isEmpty()


def test_resumed_search_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    files = make_delivered_files(
        spark, {"a.fna": genome("A", "B"), "b.fna": genome("A"), "c.fna": None}
    )

    def run(settings=SETTINGS, n_waves=1):
        report = genome_search.resume_search(
            files, *library(spark), str(tmp_path), settings, n_waves=n_waves
        )
        return to_multiset(report.drop("n_orfs"))

    expected_report = to_multiset(
        [("a", "searched", 2, 2), ("b", "searched", 1, 0), ("c", "searched", 0, 0)]
    )
    crash_before_commit(monkeypatch, run)
    assert run(n_waves=2) == expected_report
    assert run() == to_multiset((name, "skipped", None, None) for name in "abc")
    assert run(OperonSettings("demo", "geneA", threshold=30)) == expected_report
    assert genome_search.get_run_store(spark, str(tmp_path)).read("hits").count() == 3


def test_merging_gene_calls_is_atomic_and_idempotent(
    spark, awkward_folder, tmp_path, monkeypatch
):
    data = Collection(spark, awkward_folder)
    archive = OrfArchive(spark, str(tmp_path))
    archive.load(data.orfs)
    crash_before_commit(monkeypatch, lambda: archive.merge(data.protein_files))
    assert to_multiset(archive.read()) == to_multiset(data.orfs)
    archive.merge(data.protein_files)
    archive.merge(data.protein_files)
    assert to_multiset(archive.read()) == to_multiset(
        run_statement(awkward_folder, "upsert_orfs").drop_columns("origin")
    )


def test_hit_upserts_are_order_independent_and_idempotent(
    spark, awkward_folder, tmp_path
):
    hits = Collection(spark, awkward_folder).raw_hits
    archive = HitArchive(spark, str(tmp_path))
    for batch_id in (2, 0, 1, 0):
        archive.merge(hits.where(f"dayofyear(loaded_at) % 3 = {batch_id}"))
    assert to_multiset(archive.read()) == to_multiset(
        run_statement(awkward_folder, "upsert_hits")
    )


def test_summary_refresh_matches_full_recompute_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    data = Collection(spark, awkward_folder)
    summary = StoredSummary(str(tmp_path), data.orfs, data.profile_metadata, SETTINGS)
    initial_hits, late_hits = (
        data.raw_hits.where(f"(query_name = 'P3') = {is_late}")
        for is_late in (False, True)
    )
    summary.refresh(initial_hits, initial_hits)
    assert not summary.refresh(data.raw_hits, late_hits).isEmpty()
    assert summary.refresh(data.raw_hits, late_hits).isEmpty()
    assert to_multiset(summary.read()) == to_multiset(
        run_statement(awkward_folder, "find_operons")
    )


def test_cli_runs_end_to_end_from_files(spark, tmp_path, capsys):
    texts = {
        "a b+c_genomic.fna": genome("A", "B"),
        "library.hmm": "".join(
            profile_text(name, motif) for name, motif in MOTIFS.items()
        ),
        "metadata.tsv": "gene\thmm_name\tcolor\ngeneA\tA\tred\nNA\tB\t\n",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    paths = {"genomes": "*.fna", "profiles": "library.hmm", "metadata": "metadata.tsv"}
    input_args = [f"--{option}={tmp_path}/{path}" for option, path in paths.items()]
    cli.main(
        [
            "from-genomes",
            *input_args,
            f"--output={tmp_path}/out",
            "--name=demo",
            "--anchor=geneA",
            "--threshold=1",
        ]
    )
    assert capsys.readouterr().out.startswith("2 hits kept")
    assert list(read_folder_files(tmp_path / "out/hit_tables")) == [
        "a b+c_genomic_cleaned_library.cleaned.tsv"
    ]
    rows = [
        line.split("\t")
        for line in file_text(tmp_path / "out/demo_filtered_summary.tsv").splitlines()[
            1:
        ]
    ]
    assert [(row[0], row[3], row[8]) for row in rows] == [
        ("a b+c", "c_1", "geneA"),
        ("a b+c", "c_2", "NA"),
    ]
