"""End-to-end pipeline from genome files to co-located genes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.operators.audits import sum_counts_by_key
from nearloci.operators.deliveries import find_pending_genomes
from nearloci.plans.gene_calls import predict_genes, store_genes
from nearloci.plans.hit_search import Searcher, run_search_stage, withdraw_outdated_hits
from nearloci.plans.operons import (
    OperonSettings,
    find_operons,
    gather_hits,
    gather_orfs,
    load_metadata,
)
from nearloci.plans.stages import FinishedStage, settings_hash
from nearloci.schemas import RUN_MANIFEST
from nearloci.session import run_concurrently
from nearloci.sinks.profiles import concatenate_profile_files
from nearloci.sinks.store import Transaction, KeyedStore
from nearloci.sources import fasta
from nearloci.sources.files import TextFiles
from nearloci.sources.profiles import read_profiles
from nearloci.workspace import materialize

MAX_CONCURRENT_OPERONS = 4


def search_genomes(
    genome_files: TextFiles,
    profile_files: TextFiles,
    cutoffs: DataFrame | None,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
    caller: str = "six_frame",
    library_name: str | None = None,
) -> DataFrame:
    """Call genes, search them against the library, and return the co-located hits.

    Writes each genome's proteins, ORF table and hit table, plus the merged tables, the summary and the gene
    maps. Gene calling and search each skip genomes already processed with the same file and settings, so a
    rerun with a different threshold only recomputes the summary. Multiple operons can share an output directory
    and its genes: hits are stored under ``library_name`` (default: the operon name), and other results under the
    operon name.

    When a genome is redelivered, the files derived from its previous delivery are invalidated, including those of
    other libraries. If ``settings.single_files`` is set, the profile files are also concatenated into ``NAME.hmm``.
    """
    gene_stage, searcher = run_concurrently(
        genome_files.spark,
        lambda: predict_genes(genome_files, output, caller),
        lambda: Searcher(profile_files, cutoffs, library_name or settings.name),
    )
    withdraw_outdated_hits(
        _get_search_inputs(gene_stage), output, but_not=[searcher.name]
    )
    summary, *_ = run_concurrently(
        genome_files.spark,
        lambda: _search_and_summarize(gene_stage, searcher, metadata, output, settings),
        lambda: gather_orfs(gene_stage.table("genes"), output, settings.single_files),
        *(
            [
                partial(
                    concatenate_profile_files,
                    profile_files,
                    settings.library_path(output),
                )
            ]
            if settings.single_files
            else []
        ),
    )
    return summary


def search_operon_series(
    genome_files: TextFiles,
    profile_files: TextFiles,
    cutoffs: DataFrame | None,
    metadata: DataFrame | TextFiles,
    output: str,
    operons: Sequence[OperonSettings],
    caller: str = "six_frame",
) -> None:
    """Run the :func:`search_genomes` analysis for several distinct operons in one output directory, calling genes once.

    Each operon uses the metadata rows matching its ``operon_name`` and a library of the profiles listed in those rows.
    """
    spark, metadata = genome_files.spark, load_metadata(metadata)
    gene_stage, profiles = run_concurrently(
        spark,
        lambda: predict_genes(genome_files, output, caller),
        lambda: materialize(read_profiles(profile_files)),
    )

    def search_operon(settings: OperonSettings) -> None:
        operon_metadata = metadata.where(F.col("operon_name") == settings.name)
        library = profiles.join(
            operon_metadata.selectExpr("hmm_name AS query_name"),
            "query_name",
            "left_semi",
        )
        _search_and_summarize(
            gene_stage,
            Searcher(library, cutoffs, settings.name),
            operon_metadata,
            output,
            settings,
        )

    withdraw_outdated_hits(
        _get_search_inputs(gene_stage),
        output,
        but_not=[settings.name for settings in operons],
    )
    gather_orfs(
        gene_stage.table("genes"),
        output,
        any(settings.single_files for settings in operons),
    )
    for start in range(0, len(operons), MAX_CONCURRENT_OPERONS):
        run_concurrently(
            spark,
            *(
                partial(search_operon, settings)
                for settings in operons[start : start + MAX_CONCURRENT_OPERONS]
            ),
        )


def _get_search_inputs(gene_stage: FinishedStage) -> DataFrame:
    """Return the search stage inputs: each genome's delivery and the hash of its gene-calling settings."""
    return gene_stage.inputs().withColumnRenamed("config_hash", "genes_hash")


def _search_and_summarize(
    gene_stage: FinishedStage,
    searcher: Searcher,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    hits = run_search_stage(
        _get_search_inputs(gene_stage),
        lambda pending: gene_stage.store.read("genes", pending),
        searcher,
        output,
    ).table("hits")
    summary, _ = run_concurrently(
        hits.sparkSession,
        lambda: find_operons(
            hits, gene_stage.table("genes"), metadata, output, settings
        ),
        lambda: gather_hits(hits, output, settings),
    )
    return summary


def store_genes_and_hits(
    genome_files: TextFiles,
    searcher: Searcher,
    txn: Transaction,
    caller: str = "six_frame",
) -> tuple[DataFrame, DataFrame]:
    """Write the ``genes``, ``hits`` and ``quarantine`` tables in a transaction and return the genes and hits."""
    genes = store_genes(genome_files, txn, caller)
    return genes, txn.write("hits", searcher.hits(genes))


def get_run_store(spark: SparkSession, output: str) -> KeyedStore:
    """Return the store for :func:`resume_search` results. Its entries form the run manifest."""
    return KeyedStore(spark, f"{output}/runs", ["genome"])


def resume_search(
    genome_files: TextFiles,
    profile_files: TextFiles,
    cutoffs: DataFrame | None,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
    previous_runs: DataFrame | None = None,
    config_hash: str | None = None,
    caller: str = "six_frame",
    n_waves: int = 1,
) -> DataFrame:
    """Process the genomes that are not marked complete in ``previous_runs`` or in this output directory.

    A genome's ``genes``, ``hits`` and ``summary`` are written to the run store (see :func:`get_run_store`) and
    committed atomically with its manifest entry. Genomes are processed in ``n_waves`` batches, so an interruption
    loses at most one batch.

    ``previous_runs`` is an external manifest, and ``config_hash`` identifies the current settings in it. The hash
    defaults to a digest of the parameters, library and metadata, so changing any of them reprocesses all genomes.

    Returns each genome's ``outcome`` and, if it was searched, its counts.
    """
    spark = genome_files.spark
    store = get_run_store(spark, output)
    metadata = load_metadata(metadata)
    searcher, latest_files = run_concurrently(
        spark,
        lambda: Searcher(profile_files, cutoffs),
        lambda: materialize(fasta.latest_per_genome(genome_files)),
    )
    parameters = {
        "threshold": settings.threshold,
        "best_per": settings.best_per,
        "caller": caller,
    }
    config_hash = config_hash or settings_hash(
        parameters, library=searcher.library.profiles, metadata=metadata
    )

    manifest = (
        spark.createDataFrame([], RUN_MANIFEST)
        if previous_runs is None
        else previous_runs
    )
    if not store.is_empty():
        current_entries = store.entries().join(
            latest_files, latest_files.columns, "left_semi"
        )
        manifest = manifest.select(*RUN_MANIFEST.names).union(
            current_entries.select(*RUN_MANIFEST.names)
        )
    pending = materialize(
        find_pending_genomes(latest_files, manifest, config_hash).drop("reason")
    )

    for batch_id in range(n_waves):
        batch = pending.where(F.pmod(F.xxhash64("genome"), n_waves) == batch_id)
        if store.is_empty() or not batch.isEmpty():
            txn = store.begin()
            genes, hits = store_genes_and_hits(
                genome_files.only(batch), searcher, txn, caller
            )
            summary = txn.write("summary", settings.summarize(hits, genes, metadata))
            txn.write_entries(
                _manifest_entries(
                    batch, config_hash, n_orfs=genes, n_hits=hits, n_kept=summary
                )
            )
            txn.commit()

    return latest_files.join(store.entries(pending), "genome", "left").selectExpr(
        "genome",
        "IF(n_orfs IS NULL, 'skipped', 'searched') AS outcome",
        "n_orfs",
        "n_hits",
        "n_kept",
    )


def _manifest_entries(
    batch: DataFrame, config_hash: str, **tables: DataFrame
) -> DataFrame:
    unit_counts = (
        df.select("genome", F.lit(1).alias(count_col))
        for count_col, df in tables.items()
    )
    # Allow for clock skew: a delivery with a future timestamp must still count as complete.
    finished_at = F.greatest(F.current_timestamp(), "arrived_at")
    with_counts = batch.join(
        sum_counts_by_key("genome", batch.select("genome"), *unit_counts), "genome"
    )
    return with_counts.withColumns(
        {"config_hash": F.lit(config_hash), "finished_at": finished_at}
    )
