"""Find the genes in and around clusters, including genes without a profile match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.sequences import reverse_complement, strip_stop_symbol
from nearloci.operators.annotate import project_hits
from nearloci.operators.joins import join_aggregate, join_ranges, prefilter_by_ranges
from nearloci.operators.ordered import add_running_aggregate
from nearloci.operators.orf_index import deduplicate_by_site, filter_valid_orfs
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.ranking import first_per_group
from nearloci.operators.regions import extract_regions
from nearloci.schemas import (
    CLUSTER_KEY,
    COORDINATE_COLUMNS,
    PROTEIN_KEY,
    SCAFFOLD_KEY,
    SITE_KEY,
)
from nearloci.workspace import materialize


def anchor_neighborhood(
    sites: DataFrame, orfs: DataFrame, anchor: str, radius: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all genes within ``radius`` ordinals of each copy of ``anchor``, oriented to the anchor's strand.

    The matched ``sites`` are read twice, so pass a materialized DataFrame.
    """
    spans = sites.where(F.array_contains("gene_set", anchor)).selectExpr(
        *SCAFFOLD_KEY,
        "protein_id AS anchor_id",
        f"protein_id - {radius} AS first_id",
        f"protein_id + {radius} AS last_id",
    )
    neighbors = materialize(
        deduplicate_by_site(
            join_ranges(filter_valid_orfs(orfs), spans, SCAFFOLD_KEY), "anchor_id"
        )
    )
    anchors = neighbors.where("protein_id = anchor_id").selectExpr(
        *SCAFFOLD_KEY, "anchor_id", "strand AS anchor_strand"
    )
    return (
        neighbors.join(anchors, [*SCAFFOLD_KEY, "anchor_id"])
        .join(sites.select(*SITE_KEY, "gene_set"), SITE_KEY, "left")
        .selectExpr(
            *SCAFFOLD_KEY,
            "anchor_id",
            "protein_id",
            "(protein_id - anchor_id) * anchor_strand AS rel_pos",
            "strand * anchor_strand AS rel_strand",
            "concat_ws(',', gene_set) AS gene_names",
        )
    )


def unmatched_genes_in_clusters(
    clusters: DataFrame, sites: DataFrame, orfs: DataFrame
) -> DataFrame:
    """Return the genes within each cluster's span that are not among the matched ``sites``."""
    spans = materialize(clusters.select(*CLUSTER_KEY, "first_id", "last_id"))
    cluster_orfs = join_ranges(
        prefilter_by_ranges(filter_valid_orfs(orfs), spans, SCAFFOLD_KEY),
        spans,
        SCAFFOLD_KEY,
    )
    return (
        deduplicate_by_site(cluster_orfs)
        .join(sites, SITE_KEY, "left_anti")
        .select(*CLUSTER_KEY, "protein_id", "protein", *COORDINATE_COLUMNS)
    )


def cluster_gap_genes(
    clusters: DataFrame, sites: DataFrame, orfs: DataFrame, hits: DataFrame
) -> DataFrame:
    """Annotate :func:`unmatched_genes_in_clusters` with ``unlisted_profiles``: matching profiles without metadata."""
    profiles = (
        project_hits(hits)
        .groupBy(*PROTEIN_KEY)
        .agg(F.expr("sort_array(collect_set(query_name)) AS profiles"))
    )
    unmatched = unmatched_genes_in_clusters(clusters, sites, orfs)
    return unmatched.join(profiles, PROTEIN_KEY, "left").selectExpr(
        *unmatched.columns, "concat_ws(',', profiles) AS unlisted_profiles"
    )


def edge_clusters(clusters: DataFrame, orfs: DataFrame) -> DataFrame:
    """Count the genes before and after each cluster. Zero on either side means the assembly may have truncated it.

    Gene positions are packed into 64-bit bitmaps before the shuffle. This deduplicates them, shrinks the ORF table
    up to 64-fold, and reduces counting to a running total plus a bit count.
    """
    spans = materialize(clusters.select(*CLUSTER_KEY, "first_id", "last_id"))
    genes = filter_valid_orfs(orfs).selectExpr(
        *SCAFFOLD_KEY,
        "protein_id div 64 AS word",
        "shiftleft(1L, protein_id % 64) AS mask",
    )
    endpoints = spans.selectExpr(
        *SCAFFOLD_KEY,
        "explode(array(first_id div 64, last_id div 64)) AS word",
        "0L AS mask",
    )
    bitmaps = materialize(
        genes.union(endpoints)
        .groupBy(*SCAFFOLD_KEY, "word")
        .agg(F.expr("bit_or(mask) AS mask"))
    )
    bitmaps = bitmaps.withColumn("n_genes", F.bit_count("mask"))
    running_counts = add_running_aggregate(
        bitmaps, SCAFFOLD_KEY, "word", "sum", "n_genes", "n_earlier"
    ).fillna({"n_earlier": 0})
    totals = bitmaps.groupBy(*SCAFFOLD_KEY).agg(F.sum("n_genes").alias("n_total"))

    exclusive_count = "n_earlier + bit_count(mask & ~shiftleft(-1L, end_id % 64))"
    inclusive_count = "n_earlier + bit_count(shiftleft(mask, 63 - end_id % 64))"
    boundary_counts = (
        spans.selectExpr(*CLUSTER_KEY, "explode(array(first_id, last_id)) AS end_id")
        .withColumn("word", F.expr("end_id div 64"))
        .join(running_counts, [*SCAFFOLD_KEY, "word"])
        .groupBy(*CLUSTER_KEY)
        .agg(
            F.expr(f"min({exclusive_count}) AS n_before"),
            F.expr(f"max({inclusive_count}) AS n_up_to"),
        )
    )
    open_side = """
        CASE WHEN n_before + n_after = 0 THEN 'both' WHEN n_before = 0 THEN 'left'
             WHEN n_after = 0 THEN 'right' ELSE 'none' END"""
    return (
        join_aggregate(boundary_counts, totals, SCAFFOLD_KEY)
        .selectExpr(*CLUSTER_KEY, "n_before", "n_total - n_up_to AS n_after")
        .withColumn("open_side", F.expr(open_side))
    )


def cluster_proteins(colocated: DataFrame, proteins: DataFrame) -> DataFrame:
    """Return the longest sequence for each gene name and co-located protein, with a header unique to the protein."""
    members = colocated.selectExpr("explode(gene_set) AS gene_name", *PROTEIN_KEY)
    candidates = proteins.where("residues != ''").join(members, PROTEIN_KEY)
    longest = first_per_group(
        candidates,
        ["gene_name", *PROTEIN_KEY],
        [F.length("residues").desc(), "residues"],
    )
    header = F.concat_ws("|", *PROTEIN_KEY).alias("header")
    return longest.select(
        "gene_name",
        *PROTEIN_KEY,
        header,
        strip_stop_symbol("residues").alias("residues"),
    )


def cluster_regions(
    clusters: DataFrame, scaffolds: DataFrame, flank: int = 200
) -> DataFrame:
    """Extract each cluster's DNA plus ``flank`` bases per side, oriented with its anchor gene on the forward strand."""
    regions = materialize(
        clusters.where("start_pos IS NOT NULL AND end_pos IS NOT NULL").selectExpr(
            *SCAFFOLD_KEY,
            "first_id",
            f"greatest(start_pos - {flank}, 1) AS region_start",
            f"end_pos + {flank} AS region_end",
            "anchor.strand <=> -1 AS is_reversed",
        )
    )
    oriented = F.when(F.col("is_reversed"), reverse_complement("bases")).otherwise(
        F.col("bases")
    )
    extracted = extract_regions(regions, scaffolds).where("bases IS NOT NULL")
    clipped = extracted.withColumns(
        {"region_end": F.least("region_end", "scaffold_length"), "bases": oriented}
    )
    return clipped.drop("scaffold_length")
