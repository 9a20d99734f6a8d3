"""Tests for withdrawing genomes from an output folder while preserving unmanaged files. The genomes are synthetic."""

import pytest

from nearloci import cli
from nearloci.plans.exports import export_proteins
from nearloci.plans.gene_calls import catalog_orfs, predict_genes
from nearloci.plans.genome_search import search_genomes
from nearloci.plans.hit_search import convert_hit_tables
from nearloci.plans.operons import find_operons_from_tsv
from nearloci.plans.verification import verify_output
from nearloci.plans.withdrawals import withdraw_absent, withdraw_genomes
from nearloci.schemas import PROTEINS
from nearloci.sources.files import FolderFiles
from tests.support import (
    to_multiset,
    make_delivered_files,
    read_folder_files,
    make_df,
    profile_text,
)
from tests.test_redeliveries import make_gene_call_fasta, list_file_names, results
from tests.test_reruns import (
    MOTIFS,
    SETTINGS,
    genome,
    library,
    crash_before_commit,
    get_file_mtimes,
)


def make_genomes_df(spark, *genome_names):
    return make_df(spark, [(name,) for name in genome_names], "genome string")


def run_catalog(spark, output, *genome_names):
    return catalog_orfs(
        make_delivered_files(
            spark, {f"{name}.faa": make_gene_call_fasta("c_1") for name in genome_names}
        ),
        str(output),
    )


def test_summary_covers_only_remaining_genomes_after_withdraw_absent(spark, tmp_path):
    genomes = make_delivered_files(
        spark, {"kept.fna": genome("A", "B"), "gone.fna": genome("B", "A")}
    )
    output = tmp_path / "out"
    summary = search_genomes(genomes, *library(spark), str(output), SETTINGS)
    mtimes_before = get_file_mtimes(output, "*/kept_*")
    withdrawn_df = withdraw_absent(
        make_genomes_df(spark, "kept", None), str(output)
    ).select("genome", "owner")
    assert to_multiset(withdrawn_df) == {
        ("gone", "stages/genes"): 2,
        ("gone", "stages/hits/demo"): 1,
    }
    recomputed_summary = find_operons_from_tsv(
        FolderFiles(spark, str(output)),
        library(spark)[2],
        f"{tmp_path}/again",
        SETTINGS,
    )
    assert (
        to_multiset(recomputed_summary)
        == to_multiset(summary.where("genome = 'kept'"))
        != to_multiset(summary)
    )
    assert (
        get_file_mtimes(output, "*/kept_*") == mtimes_before
        and len(list(output.glob("_retired/*/*/gone_*"))) == 3
    )
    with pytest.raises(ValueError, match="all would be withdrawn"):
        withdraw_absent(make_genomes_df(spark, None), str(output))


def test_withdraw_command_covers_all_libraries_and_allows_reingestion(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    run_catalog(spark, tmp_path, "g", "h")
    convert_hit_tables(
        make_delivered_files(
            spark,
            {
                f"g_cleaned_{library_name}.hmmtbl": results(c_1="A")
                for library_name in "xy"
            },
        ),
        str(tmp_path),
    )
    cli.main(["withdraw", f"--output={tmp_path}", "g", "unknown", "g"])
    assert capsys.readouterr().out.splitlines() == [
        "g: 4 files retired",
        "unknown: 0 files retired",
    ]
    assert list_file_names(
        tmp_path, "proteins", "orf_tables", "cleaned_hit_tables"
    ) == ["h_cleaned.faa", "h_orf_summary.tsv"]
    assert to_multiset(
        run_catalog(spark, tmp_path, "g", "h").table("genes").select("genome")
    ) == to_multiset([("g",), ("h",)])
    assert list_file_names(tmp_path, "proteins") == ["g_cleaned.faa", "h_cleaned.faa"]


def test_from_genomes_command_withdraws_absent_genomes_and_records_checksums(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    inputs = {
        "genomes": ("g.fna", genome("A", "A")),
        "profiles": ("A.hmm", profile_text("A", MOTIFS["A"])),
        "cutoffs": ("cutoffs.tsv", "query_name\tmin_score\nA\t40\n"),
        "metadata": ("genes.tsv", "hmm_name\tgene\tcolor\nA\tgeneA\tred\n"),
    }
    cli_args = [
        "from-genomes",
        f"--output={tmp_path}/out",
        "--name=demo",
        "--caller=six_frame",
        "--no-drawings",
    ]
    for option, (name, text) in inputs.items():
        (tmp_path / name).write_text(text)
        cli_args.append(f"--{option}={tmp_path}/{name}")
    run_catalog(spark, tmp_path / "out", "gone")
    cli.main([*cli_args, "--withdraw-absent", "--seal"])
    report_rows = verify_output(spark, f"{tmp_path}/out").collect()
    assert {row.status for row in report_rows} == {"sound"} and list_file_names(
        tmp_path / "out", "proteins"
    ) == ["g_cleaned.faa"]
    assert {"demo_filtered_summary.tsv", "demo_gene_maps", "orf_summary.tsv"} < {
        row.owner for row in report_rows
    }


def test_withdrawal_recovers_from_interrupted_run_and_interrupted_withdrawal(
    spark, tmp_path, monkeypatch
):
    def withdraw():
        return withdraw_genomes(make_genomes_df(spark, "g"), str(tmp_path)).count()

    crash_before_commit(monkeypatch, lambda: run_catalog(spark, tmp_path, "g"))
    assert withdraw() == 0 and list_file_names(tmp_path, "proteins", "orf_tables") == []
    store = run_catalog(spark, tmp_path, "g", "h").store
    crash_before_commit(monkeypatch, withdraw)
    assert (withdraw(), withdraw()) == (2, 0)
    assert to_multiset(store.read("genes").select("genome")) == to_multiset([("h",)])
    assert list_file_names(tmp_path, "proteins") == ["h_cleaned.faa"]


@pytest.mark.parametrize("name", ["g.faa", "g_cleaned.faa"], ids=["export", "stage"])
def test_conflicting_unmanaged_file_fails_run_and_is_preserved(spark, tmp_path, name):
    def write_genomes(*genome_names):
        if name == "g.faa":
            return export_proteins(
                make_df(
                    spark,
                    [(genome_name, "p_1", "MK") for genome_name in genome_names],
                    PROTEINS,
                ),
                str(tmp_path),
            )
        return run_catalog(spark, tmp_path, *genome_names)

    write_genomes("h")
    (tmp_path / "proteins" / name).write_text("keep")
    files_before = read_folder_files(tmp_path / "proteins")
    with pytest.raises(FileExistsError, match=f"proteins/{name}"):
        write_genomes("g", "h", "i")
    write_genomes("h")
    assert read_folder_files(tmp_path / "proteins") == files_before


def test_gene_prediction_does_not_overwrite_external_gene_calls(spark, tmp_path):
    run_catalog(spark, tmp_path, "g")
    with pytest.raises(FileExistsError, match="did not write 2"):
        predict_genes(
            make_delivered_files(spark, {"g.fna": genome("A")}), str(tmp_path)
        )


def test_manually_edited_file_is_archived_before_rewrite(spark, tmp_path):
    run_catalog(spark, tmp_path, "g")
    files_before = read_folder_files(tmp_path / "proteins")
    (tmp_path / "proteins/g_cleaned.faa").write_text("curated by hand")
    run_catalog(spark, tmp_path, "g")
    assert read_folder_files(tmp_path / "proteins") == files_before
    assert [file.read_text() for file in tmp_path.glob("_retired/*/*/*")] == [
        "curated by hand"
    ]
