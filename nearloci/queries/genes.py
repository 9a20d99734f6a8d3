"""Queries for gene prediction and analyses based on gene calls alone."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import genes
from nearloci.operators import orf_index as index
from nearloci.plans import archive, gene_calls
from nearloci.queries.standard import Analysis
from nearloci.schemas import COORDINATE_COLUMNS, ORFS, PROTEIN_KEY, SITE_KEY
from nearloci.sources.files import DeliveredFiles
from nearloci.workspace import materialize


def find_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the open reading frames of every scaffold, in all six frames."""
    return genes.find_orfs(Analysis(spark, folder).scaffolds)


def translate_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the DNA of each external gene call located on a known scaffold."""
    data = Analysis(spark, folder)
    translated = genes.translate_orfs(
        materialize(data.outside_calls.drop("residues")), data.scaffolds
    )
    return translated.where("gene_bases IS NOT NULL").selectExpr(
        *PROTEIN_KEY, "record_no", "translation AS residues"
    )


def predict_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict genes from the genome files, writing a protein FASTA file and an ORF table per genome."""
    data = Analysis(spark, folder)
    return (
        gene_calls.predict_genes(data.genome_files, data.output)
        .table("genes")
        .select(*ORFS.names, "residues")
    )


def self_trained_gene_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Call genes with a model trained per genome or isolate: select starts, limit overlaps and allow partial genes."""
    data = Analysis(spark, folder)
    files = DeliveredFiles(data.read_with_supplement("genome_files"))
    predicted = gene_calls.predict_genes(files, data.output, "self_trained").table(
        "genes"
    )
    return predicted.select(
        *SITE_KEY,
        "protein",
        *COORDINATE_COLUMNS,
        "partial_left",
        "partial_right",
        "residues"
    )


def verify_gene_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the DNA of each external gene call translates to the supplied protein."""
    data = Analysis(spark, folder)
    return genes.verify_gene_calls(data.outside_calls, data.scaffolds, data.dna_records)


def compare_gene_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-genome agreement between the six-frame ORFs and the external gene calls."""
    data = Analysis(spark, folder)
    return genes.compare_gene_calls(
        genes.find_orfs(data.scaffolds), data.outside_calls, data.dna_records
    )


def orf_index(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the ORF archive to one valid row per gene position, numbered in genomic order."""
    data = Analysis(spark, folder)
    return archive.index_orfs(data.orfs, data.output)


def overlapping_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Find gene calls that overlap by at least 60 bases and therefore inflate distances measured in genes."""
    return index.overlapping_orfs(Analysis(spark, folder).orfs)


def predict_operons_by_strand(spark: SparkSession, folder: str) -> DataFrame:
    """Predict operons as runs of closely spaced genes on the same strand, without using profiles."""
    return index.strand_runs(Analysis(spark, folder).orfs)
