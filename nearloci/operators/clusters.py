"""Group nearby :mod:`~nearloci.operators.sites` into chains and identify candidate operons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.operators.joins import join_ranges
from nearloci.operators.ordered import (
    merge_chains,
    concat_in_order,
    add_running_aggregate,
)
from nearloci.operators.orf_index import lookup_genes
from nearloci.operators.proximity import (
    DEFAULT_THRESHOLD,
    NO_THRESHOLD,
    check_threshold,
)
from nearloci.operators.sites import hit_sites, site_aggregates
from nearloci.schemas import CLUSTER_KEY, SCAFFOLD_KEY, SITE_KEY
from nearloci.workspace import materialize

_BASES_PER_GENE = 1000


def chain_sites(
    sites: DataFrame,
    threshold: int | Column = DEFAULT_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal chain of sites at most ``threshold`` genes apart, including singletons.

    ``cluster_id`` numbers a scaffold's chains from 1. ``gene_list`` holds the gene names in chain order and
    ``gene_set`` the distinct names. Spark prunes any columns that the caller does not use.
    """
    if isinstance(threshold, int):
        check_threshold(threshold)
        threshold = F.lit(2**63 - 1 if threshold == NO_THRESHOLD else threshold)
    chains = merge_chains(
        sites.selectExpr("*", "1L AS n_orfs", "gene_set AS gene_list"),
        [*within, *SCAFFOLD_KEY],
        "protein_id",
        linked=lambda previous: F.col("first_at") - previous("last_at") <= threshold,
        merge=[
            *site_aggregates(),
            F.expr("sum(n_orfs) AS n_orfs"),
            concat_in_order("gene_list"),
        ],
    )
    return chains.withColumnsRenamed(
        {"first_at": "first_id", "last_at": "last_id", "chain_no": "cluster_id"}
    )


def find_clusters(sites: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Return candidate operons: chains of at least two genes, with the same schema as :func:`chain_sites`."""
    return chain_sites(sites, threshold).where("n_orfs >= 2")


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Return a flat table of each cluster's span, size and gene order."""
    bounds = ["first_id", "last_id", "start_pos", "end_pos"]
    return clusters.selectExpr(
        *CLUSTER_KEY,
        *bounds,
        "n_hits",
        "n_orfs",
        "array_join(gene_list, ',') AS gene_order",
    )


def assign_clusters(
    annotated: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assign each hit the ``cluster_id`` of its chain. With ``NO_THRESHOLD``, each scaffold is a single chain."""
    check_threshold(threshold)
    if threshold == NO_THRESHOLD:
        return annotated.selectExpr("*", "1L AS cluster_id")
    annotated = materialize(annotated)
    spans = chain_sites(hit_sites(annotated), threshold).select(
        *CLUSTER_KEY, "first_id", "last_id"
    )
    return join_ranges(annotated, spans, SCAFFOLD_KEY, 4 * (threshold + 1)).select(
        *annotated.columns, "cluster_id"
    )


def threshold_sweep(sites: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the retained hits and resulting clusters for each threshold in a single pass."""
    if any(threshold < 0 for threshold in thresholds):
        raise ValueError(f"Thresholds must be at least 0: {thresholds}")
    threshold_col = F.explode(F.lit(sorted(set(thresholds)))).alias("threshold")
    chains = chain_sites(
        sites.select("*", threshold_col), F.col("threshold"), ["threshold"]
    )
    totals = (
        chains.where("n_hits >= 2")
        .groupBy("threshold")
        .agg(
            F.expr("sum(n_hits) AS n_kept"),
            F.expr("count_if(n_orfs >= 2) AS n_clusters"),
            F.expr("count(DISTINCT IF(n_orfs >= 2, genome, NULL)) AS n_genomes"),
            F.expr("max(IF(n_orfs >= 2, n_orfs, 0)) AS max_orfs"),
        )
    )
    return (
        sites.sparkSession.range(1)
        .select(threshold_col)
        .join(totals, "threshold", "left")
        .fillna(0)
    )


def tandem_duplications(sites: DataFrame) -> DataFrame:
    """Find runs of at least two consecutive genes with the same name."""
    runs = merge_chains(
        sites.selectExpr(*SITE_KEY, "explode(gene_set) AS gene_name"),
        [*SCAFFOLD_KEY, "gene_name"],
        "protein_id",
        linked=lambda previous: F.col("first_at") - previous("last_at") == 1,
        merge=[],
    )
    return runs.where("last_at > first_at").selectExpr(
        *SCAFFOLD_KEY,
        "gene_name",
        "first_at AS first_id",
        "last_at AS last_id",
        "last_at - first_at + 1 AS n_copies",
    )


def basepair_clusters(
    sites: DataFrame, orfs: DataFrame, max_gap: int = 5000
) -> DataFrame:
    """Cluster matched genes separated by at most ``max_gap`` bases, regardless of their ordinals.

    Each gap is measured from the maximum end position of all genes that start earlier, so a long gene can link
    to genes beyond those nested in it.
    """
    genes = lookup_genes(sites, orfs)
    aggregates = [
        F.expr("max(end_pos) AS end_pos"),
        F.expr("sum(n_orfs) AS n_orfs"),
        F.expr("min(first_id) AS first_id"),
        F.expr("max(last_id) AS last_id"),
    ]
    intervals = materialize(
        genes.selectExpr(
            "*", "1L AS n_orfs", "protein_id AS first_id", "protein_id AS last_id"
        )
        .groupBy(*SCAFFOLD_KEY, "start_pos")
        .agg(*aggregates)
    )
    chains = merge_chains(
        add_running_aggregate(
            intervals,
            SCAFFOLD_KEY,
            "start_pos",
            "max",
            "end_pos",
            "covered_to",
            _BASES_PER_GENE,
        ),
        SCAFFOLD_KEY,
        "start_pos",
        linked=lambda previous: F.expr("first_at - covered_to - 1") <= max_gap,
        merge=[*aggregates, F.expr("min_by(covered_to, first_at) AS covered_to")],
        scale=_BASES_PER_GENE,
    )
    return chains.where("n_orfs >= 2").selectExpr(
        *SCAFFOLD_KEY,
        "first_at AS start_pos",
        "end_pos",
        "n_orfs",
        "first_id",
        "last_id",
    )
