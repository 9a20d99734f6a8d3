"""Pipelines that build hit tables by searching proteins against profile libraries or converting external results."""

from collections.abc import Callable, Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nearloci.functions.names import encode_file_name, escape_name_part
from nearloci.operators import gapped, search
from nearloci.operators.annotate import project_hits
from nearloci.operators.library import ProfileLibrary
from nearloci.plans.exchange import CONVERTED_HITS, hit_tables_for_library
from nearloci.plans.stages import FinishedStage, Stage, settings_hash
from nearloci.schemas import HIT_FIELDS
from nearloci.session import run_concurrently
from nearloci.sinks.profiles import write_profiles
from nearloci.sinks.store import Transaction
from nearloci.sinks.tables import write_table
from nearloci.sinks.tsv import write_tsv_files
from nearloci.sources import fasta, hit_tables
from nearloci.sources.files import TextFiles
from nearloci.sources.profiles import (
    accepted_profiles,
    parse_profiles,
    read_profiles,
    rejected_profiles,
)
from nearloci.workspace import SharedPath, materialize


class Searcher:
    """Searches proteins against a profile library that is loaded once.

    If a ``cutoffs`` table is given, the search is ungapped. Otherwise it is gapped and uses the trusted
    cutoffs in the profile files. ``profiles`` may be files or an already parsed DataFrame. Hits are stored
    separately for each library name.
    """

    def __init__(
        self,
        profiles: TextFiles | DataFrame,
        cutoffs: DataFrame | None,
        name: str = "library",
    ):
        self.name, self.is_gapped = name, cutoffs is None
        profiles = (
            read_profiles(profiles) if isinstance(profiles, TextFiles) else profiles
        )
        self.library = (
            gapped.build_gapped_library(profiles)
            if self.is_gapped
            else ProfileLibrary.ungapped(profiles, cutoffs)
        )

    def hits(self, proteins: DataFrame) -> DataFrame:
        """Return the hits above the cutoffs, with ``genome`` and the 19 hit fields."""
        if self.is_gapped:
            return gapped.gapped_search(proteins, self.library)
        return search.as_hit_table(search.profile_search(proteins, self.library))

    def report_faults(self, output: str) -> None:
        """Quarantine the profiles skipped because of a missing cutoff or malformed transitions."""
        prefix = f"{output}/quarantine/{escape_name_part(self.name)}"
        skipped = self.library.skipped
        if self.is_gapped:
            write_table(
                gapped.find_malformed_transitions(self.library),
                f"{prefix}_unreadable_transitions",
            )
            skipped = skipped.where("size(unreadable) = 0")
        write_table(skipped.select("query_name"), f"{prefix}_profiles_without_cutoff")


def run_search_stage(
    inputs: DataFrame,
    load_proteins: Callable[[DataFrame], DataFrame],
    searcher: Searcher,
    output: str,
) -> FinishedStage:
    """Search the proteins of each pending genome and write its ``STEM_cleaned_LIBRARY.cleaned.tsv``."""
    spark = inputs.sparkSession
    file_spec = hit_tables_for_library(searcher.name)

    def process_pending(pending: DataFrame, txn: Transaction) -> list[DataFrame]:
        file_names = file_spec.names(pending)
        sort_cols = ["query_name", "target_name"]
        hits = txn.write("hits", searcher.hits(load_proteins(pending))).join(
            file_names, "genome"
        )
        return [
            write_tsv_files(
                hits,
                f"{output}/{file_spec.folder}",
                HIT_FIELDS.names,
                sort_cols,
                file_names,
                keep_former=True,
            )
        ]

    config_hash, _ = run_concurrently(
        spark,
        lambda: settings_hash(
            {"is_gapped": searcher.is_gapped}, library=searcher.library.profiles
        ),
        lambda: searcher.report_faults(output),
    )
    return _get_library_stage(spark, searcher.name, output).run(
        inputs, config_hash, process_pending
    )


def withdraw_outdated_hits(
    inputs: DataFrame, output: str, but_not: Collection[str]
) -> None:
    """Invalidate hits from previous deliveries of the genomes in ``inputs``, except for libraries in ``but_not``.

    Rerunning gene calling reuses gene names, so stale hits would join to the wrong genes. The next search with an
    affected library treats these genomes as pending.
    """
    stages = list_search_stages(inputs.sparkSession, output, but_not)
    run_concurrently(
        inputs.sparkSession,
        *(partial(stage.withdraw_outdated, inputs) for stage in stages),
    )


def list_search_stages(
    spark: SparkSession, output: str, but_not: Collection[str] = ()
) -> list[Stage]:
    """Return the search stage of each library used in the output directory, excluding those in ``but_not``."""
    libraries = {
        unquote(name.removesuffix("%"))
        for name in SharedPath(spark, f"{output}/stages/hits").children()
    }
    return [
        _get_library_stage(spark, library, output)
        for library in sorted(libraries - set(but_not))
    ]


def conversion_stage(spark: SparkSession, output: str) -> Stage:
    return Stage(spark, output, "converted_hits", ["genome", "library"], CONVERTED_HITS)


def _get_library_stage(spark: SparkSession, library: str, output: str) -> Stage:
    return Stage(
        spark,
        output,
        f"hits/{escape_name_part(library)}",
        ["genome"],
        hit_tables_for_library(library),
    )


def search_proteins(
    protein_files: TextFiles,
    profile_files: TextFiles,
    cutoffs: DataFrame | None,
    output: str,
) -> FinishedStage:
    """Search each genome's latest protein FASTA file. The stage writes the ``hits`` table."""
    return run_search_stage(
        fasta.latest_per_genome(protein_files),
        lambda pending: fasta.parse_gene_calls(
            fasta.parse_fasta_records(protein_files.only(pending))
        ),
        Searcher(profile_files, cutoffs),
        output,
    )


def search_stored_proteins(
    proteins: DataFrame, searcher: Searcher, output: str
) -> DataFrame:
    """Search a protein table and write the ``hits`` table and one ``GENOME.tsv`` per input genome."""
    file_name_col = encode_file_name("genome", ".tsv").alias("file_name")
    hits, _ = run_concurrently(
        proteins.sparkSession,
        lambda: write_table(searcher.hits(proteins), f"{output}/hits"),
        lambda: searcher.report_faults(output),
    )
    output_dir = f"{output}/hits_by_genome"
    sort_cols = ["query_name", "target_name"]
    write_tsv_files(
        hits.select("*", file_name_col),
        output_dir,
        HIT_FIELDS.names,
        sort_cols,
        also=proteins.select(file_name_col).distinct(),
    )
    return hits


def convert_hit_tables(hit_files: TextFiles, output: str) -> FinishedStage:
    """Convert each of the latest external search result files to TSV, preserving field values verbatim.

    The stage writes the ``hits`` table and a ``quarantine`` table with the file, number and text of each invalid line.
    """
    output_dir = f"{output}/{CONVERTED_HITS.folder}"

    def process_pending(pending: DataFrame, txn: Transaction) -> list[DataFrame]:
        lines = materialize(hit_tables.result_lines(hit_files.only(pending)))
        raw_hits = hit_tables.parse_raw_hit_fields(lines).select(
            "*", CONVERTED_HITS.name()
        )
        file_names = CONVERTED_HITS.names(pending)
        manifest, _, _ = run_concurrently(
            pending.sparkSession,
            lambda: write_tsv_files(
                raw_hits,
                output_dir,
                HIT_FIELDS.names,
                ["line_no"],
                file_names,
                keep_former=True,
            ),
            lambda: txn.write("hits", hit_tables.parse_hits(lines)),
            lambda: txn.write("quarantine", hit_tables.invalid_lines(lines)),
        )
        return [manifest]

    stage = conversion_stage(hit_files.spark, output)
    return stage.run(
        hit_tables.latest_per_library(hit_files), settings_hash({}), process_pending
    )


def merge_library(profile_files: TextFiles, output: str) -> DataFrame:
    """Merge profile files into ``library.hmm`` and the ``library`` table, and quarantine rejected profiles."""
    parsed = materialize(parse_profiles(profile_files))
    accepted = accepted_profiles(parsed)
    library, _, _ = run_concurrently(
        parsed.sparkSession,
        lambda: write_table(accepted.drop("text"), f"{output}/library"),
        lambda: write_profiles(accepted, f"{output}/library.hmm"),
        lambda: write_table(rejected_profiles(parsed), f"{output}/quarantine/profiles"),
    )
    return library


def apply_trusted_cutoffs(
    hits: DataFrame, profile_files: TextFiles, output: str
) -> DataFrame:
    """Return the imported hits that meet the library's trusted cutoffs, and quarantine hits that have no cutoff."""
    hits = project_hits(hits)
    profiles = materialize(read_profiles(profile_files).select("query_name", "tc_seq"))
    write_table(
        search.hits_without_cutoff(hits, profiles),
        f"{output}/quarantine/hits_without_cutoff",
    )
    return search.apply_cutoffs(hits, profiles)
