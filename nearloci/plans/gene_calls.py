"""Pipelines that convert FASTA files to sequence tables, protein files and ORF tables."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import genes
from nearloci.operators.self_training import call_self_trained
from nearloci.plans.exchange import ORF_TABLES, PROTEIN_FILES
from nearloci.plans.stages import FinishedStage, Stage, settings_hash
from nearloci.schemas import ORFS
from nearloci.session import run_concurrently
from nearloci.sinks.fasta import format_record
from nearloci.sinks.named_files import write_files
from nearloci.sinks.store import Transaction
from nearloci.sinks.tables import write_table
from nearloci.sinks.tsv import write_tsv_files
from nearloci.sources import fasta
from nearloci.sources.files import TextFiles
from nearloci.workspace import materialize

GENE_CALLERS = {"six_frame": genes.call_six_frames, "self_trained": call_self_trained}


def calling_stage(spark: SparkSession, output: str) -> Stage:
    return Stage(spark, output, "genes", ["genome"], PROTEIN_FILES, ORF_TABLES)


def catalog_stage(spark: SparkSession, output: str) -> Stage:
    return Stage(spark, output, "catalog", ["genome"], PROTEIN_FILES, ORF_TABLES)


def load_sequences(genome_files: TextFiles, output: str) -> DataFrame:
    """Write the records from each genome's latest file to the ``sequences`` table."""
    records = fasta.parse_fasta_records(fasta.filter_latest_fasta(genome_files))
    columns = [
        "genome",
        "record_no",
        "header",
        "bigint(length(sequence)) AS n_bases",
        "sequence AS bases",
    ]
    return write_table(records.selectExpr(*columns), f"{output}/sequences")


def store_genes(
    genome_files: TextFiles,
    txn: Transaction,
    caller: str = "six_frame",
    min_bases: int = genes.MIN_ORF_BASES,
) -> DataFrame:
    """Call genes, write them to the transaction's ``genes`` table, and return them.

    Expects one file per genome and reads each file once. Unnamed and duplicate scaffolds go to the ``quarantine`` table.
    """
    gene_calls = GENE_CALLERS[caller](fasta.dna_records(genome_files), min_bases)
    stored_genes, _ = run_concurrently(
        genome_files.spark,
        lambda: txn.write("genes", gene_calls.genes),
        lambda: txn.write("quarantine", fasta.rejected_scaffolds(gene_calls.rejected)),
    )
    return stored_genes


def predict_genes(
    genome_files: TextFiles,
    output: str,
    caller: str = "six_frame",
    min_bases: int = genes.MIN_ORF_BASES,
) -> FinishedStage:
    """Call genes for each pending genome and write its ``STEM_cleaned.faa`` and ``STEM_orf_summary.tsv``.

    See :func:`store_genes` for the tables this stage writes.
    """

    def process_pending(pending: DataFrame, txn: Transaction) -> list[DataFrame]:
        stored_genes = store_genes(genome_files.only(pending), txn, caller, min_bases)
        return _export_gene_files(
            pending, stored_genes, stored_genes, ["scaffold", "protein_id"], output
        )

    stage = calling_stage(genome_files.spark, output)
    config_hash = settings_hash({"caller": caller, "min_bases": min_bases})
    return stage.run(
        fasta.latest_per_genome(genome_files), config_hash, process_pending
    )


def catalog_orfs(protein_files: TextFiles, output: str) -> FinishedStage:
    """Split each genome's protein FASTA from an external gene caller into a FASTA with ID-only headers and an ORF table.

    The stage writes the ``genes`` table and a ``quarantine`` table with the file and header of each invalid record.
    """

    def process_pending(pending: DataFrame, txn: Transaction) -> list[DataFrame]:
        records = fasta.parse_fasta_records(protein_files.only(pending))
        gene_calls, headers = run_concurrently(
            pending.sparkSession,
            lambda: txn.write("genes", fasta.parse_gene_calls(records)),
            lambda: materialize(records.drop("sequence")),
        )
        txn.write("quarantine", fasta.invalid_gene_calls(headers))
        return _export_gene_files(
            pending,
            gene_calls,
            fasta.parse_raw_gene_calls(headers),
            ["record_no"],
            output,
        )

    stage = catalog_stage(protein_files.spark, output)
    return stage.run(
        fasta.latest_per_genome(protein_files), settings_hash({}), process_pending
    )


def _export_gene_files(
    inputs: DataFrame,
    proteins: DataFrame,
    orfs: DataFrame,
    sort_cols: list[str],
    output: str,
) -> list[DataFrame]:
    """Write a protein file and an ORF table for each input genome, including genomes with no genes."""
    fasta_names = PROTEIN_FILES.names(inputs)
    table_names = ORF_TABLES.names(inputs)
    proteins, orfs = proteins.join(fasta_names, "genome"), orfs.join(
        table_names, "genome"
    )
    record_text = format_record("protein", "residues")
    fasta_dir = f"{output}/{PROTEIN_FILES.folder}"
    table_dir = f"{output}/{ORF_TABLES.folder}"
    return run_concurrently(
        inputs.sparkSession,
        lambda: write_files(
            proteins,
            record_text,
            fasta_dir,
            sort_cols,
            also=fasta_names,
            keep_former=True,
        ),
        lambda: write_tsv_files(
            orfs, table_dir, ORFS.names, sort_cols, also=table_names, keep_former=True
        ),
    )
