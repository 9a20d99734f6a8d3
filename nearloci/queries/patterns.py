"""Queries for patterns conserved across genomes: gene pairs, gene orders, gene sets and families."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import families, gene_pairs, itemsets
from nearloci.operators.clusters import find_clusters
from nearloci.operators.multiple_alignment import explode_profile_scores
from nearloci.operators.neighborhoods import unmatched_genes_in_clusters
from nearloci.operators.ranking import annotate_best_hits
from nearloci.plans.exports import export_family_profiles
from nearloci.queries.standard import Analysis
from nearloci.schemas import CLUSTER_KEY
from nearloci.session import run_concurrently
from nearloci.workspace import materialize


def gene_order_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each gene order, regardless of scaffold orientation."""
    return gene_pairs.gene_order_patterns(Analysis(spark, folder).clusters)


def gene_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Find conserved pairs of directly adjacent genes, with their orientation and spacing."""
    data = Analysis(spark, folder)
    return gene_pairs.gene_adjacency(
        annotate_best_hits(*data.archive, "orf"), data.orfs
    )


def gene_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Identify genes that co-occur in clusters more often than expected by chance."""
    return gene_pairs.gene_cooccurrence(
        gene_pairs.distinct_gene_sets(Analysis(spark, folder).clusters)
    )


def gene_colocation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each gene pair's co-location rate among the genomes that contain both genes."""
    return gene_pairs.gene_colocation_rate(Analysis(spark, folder).sites)


def shared_orf_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find profiles that match the same proteins, which suggests redundant models or gene fusions."""
    return gene_pairs.shared_orf_profiles(Analysis(spark, folder).raw_hits)


def frequent_gene_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find conserved cluster cores by mining closed frequent gene sets of any size."""
    return itemsets.frequent_gene_sets(
        gene_pairs.distinct_gene_sets(Analysis(spark, folder).clusters)
    )


def gene_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Discover operon gene sets from the data alone."""
    return families.gene_modules(
        gene_pairs.distinct_gene_sets(Analysis(spark, folder).clusters)
    )


def cluster_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group clusters from all genomes by gene-content similarity."""
    return families.cluster_families(Analysis(spark, folder).clusters)


def protein_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group proteins with no profile match by sequence similarity, as candidates for new profiles."""
    data = Analysis(spark, folder)
    return families.protein_families(data.proteins, data.raw_hits)


def build_family_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a profile and cutoff per family of at least five unmatched proteins, scored by position and residue."""
    data = Analysis(spark, folder)
    scores = explode_profile_scores(
        export_family_profiles(data.proteins, data.raw_hits, data.output)
    )
    return scores.select(
        *families.FAMILY_KEYS, "family_size", "min_score", "pos", "residue", "score"
    )


def conserved_gap_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate operon members: unannotated protein families that recur inside known clusters."""
    data = Analysis(spark, folder)

    def find_clusters_and_gaps() -> tuple[DataFrame, DataFrame]:
        sites = materialize(data.sites)
        clusters = materialize(
            find_clusters(sites).select(*CLUSTER_KEY, "first_id", "last_id", "gene_set")
        )
        return clusters, materialize(
            unmatched_genes_in_clusters(clusters, sites, data.orfs)
        )

    members, (clusters, gaps) = run_concurrently(
        spark, lambda: protein_families(spark, folder), find_clusters_and_gaps
    )
    return families.conserved_gap_families(members, gaps, clusters)


def approx_nearest_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each genome's approximate nearest neighbor by similarity of their clustered gene sets."""
    return families.nearest_genomes(Analysis(spark, folder).clusters)
