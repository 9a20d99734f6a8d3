"""Queries on candidate operons: extent, genomic context, and comparison with the named operons."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import clusters, named_operons, neighborhoods
from nearloci.operators.sites import matched_sites
from nearloci.plans import exports, operons
from nearloci.queries.standard import OPERON_GENES, SETTINGS, Analysis
from nearloci.workspace import materialize

SWEPT_THRESHOLDS = [0, 1, 2, 3, 5, 10, 20, 50]


def assign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each annotated hit the number of its cluster of nearby hits."""
    return clusters.assign_clusters(Analysis(spark, folder).annotated)


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per candidate operon, with its span, size and gene order."""
    data = Analysis(spark, folder)
    return operons.report_clusters(data.sites, data.output)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare results across a range of distance thresholds."""
    return clusters.threshold_sweep(Analysis(spark, folder).sites, SWEPT_THRESHOLDS)


def basepair_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster matched genes by base-pair distance, which is independent of the gene caller's numbering."""
    data = Analysis(spark, folder)
    return clusters.basepair_clusters(data.sites, data.orfs)


def tandem_duplications(spark: SparkSession, folder: str) -> DataFrame:
    """Find tandem gene duplications, which pass the distance filter but are not operons."""
    return clusters.tandem_duplications(Analysis(spark, folder).sites)


def edge_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the clusters at either end of their scaffold."""
    data = Analysis(spark, folder)
    return neighborhoods.edge_clusters(data.clusters, data.orfs)


def anchor_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genes flanking each copy of the anchor gene, including unannotated genes."""
    data = Analysis(spark, folder)
    sites = materialize(data.sites)
    return neighborhoods.anchor_neighborhood(sites, data.orfs, SETTINGS.anchor)


def cluster_gap_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Find unannotated genes inside clusters: insertions, or operon members missing from the profile library."""
    data = Analysis(spark, folder)
    sites = materialize(data.sites)
    return neighborhoods.cluster_gap_genes(
        clusters.find_clusters(sites), sites, data.orfs, data.raw_hits
    )


def operon_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """List the present and missing genes for each copy of each named operon."""
    data = Analysis(spark, folder)
    return named_operons.operon_completeness(*data.archive)


def operon_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each named operon in each genome as intact, scattered, split or partial."""
    data = Analysis(spark, folder)
    return named_operons.operon_calls(*data.archive)


def gene_presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the co-located copies of each gene of the standard operon, per genome."""
    data = Analysis(spark, folder)
    columns = {gene: f"{gene[:-1]}_{gene[-1].lower()}" for gene in OPERON_GENES}
    return named_operons.gene_presence_matrix(data.kept_proteins, data.orfs, columns)


def similar_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Rank clusters by gene-order similarity to the standard operon."""
    return named_operons.similar_clusters(
        Analysis(spark, folder).clusters, OPERON_GENES
    )


def cluster_protein_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored proteins of co-located genes as one FASTA file per gene name."""
    data = Analysis(spark, folder)
    return exports.export_cluster_proteins(
        data.kept_proteins, data.proteins, data.output
    )


def cluster_dna_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the DNA and flanking regions of the clusters in external tool output, oriented by the anchor gene."""
    data = Analysis(spark, folder)
    sites = matched_sites(
        data.outside_hits,
        data.outside_calls,
        data.profile_metadata,
        anchor=SETTINGS.anchor,
    )
    return exports.export_cluster_dna(
        clusters.find_clusters(sites), data.scaffolds, data.output
    )


def operon_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align all copies of each named operon in external tool output, gene by gene, for phylogenetic analysis."""
    data = Analysis(spark, folder)
    inputs = (
        data.protein_files,
        data.hit_files,
        data.profile_files,
        data.profile_metadata,
    )
    return exports.export_operon_alignments(*inputs, data.output, SETTINGS.threshold)
