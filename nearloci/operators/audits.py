"""Audit reports on the records that the analysis retains or silently drops."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import has_ordinal
from nearloci.operators.annotate import project_hits, project_metadata
from nearloci.operators.clusters import chain_sites
from nearloci.operators.joins import join_aggregate
from nearloci.operators.proximity import DEFAULT_THRESHOLD, NO_THRESHOLD
from nearloci.operators.ranking import score_or_null
from nearloci.operators.sites import colocated_proteins, matched_proteins, matched_sites
from nearloci.schemas import HIT_KEY, PROTEIN_KEY

# Sketches of 2**14 hashes are exact up to that many values and have a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def sum_counts_by_key(key: str, *counts: DataFrame) -> DataFrame:
    """Union DataFrames with different count columns and sum by ``key`` in one shuffle. Missing counts become 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), counts
    )
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unioned.columns
        if name != key
    )
    return unioned.groupBy(key).agg(*sums)


def genome_report(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count each genome's proteins and the hits remaining after each stage."""
    # The proximity filter keeps exactly the hits in chains of at least two hits.
    keep_condition = "true" if threshold == NO_THRESHOLD else "n_hits >= 2"
    scaffold_counts = (
        chain_sites(matched_sites(hits, orfs, metadata), threshold)
        .groupBy("genome", "scaffold")
        .agg(
            F.expr("sum(n_hits) AS n_annotated"),
            F.expr(f"sum(IF({keep_condition}, n_hits, 0)) AS n_kept"),
            F.expr(f"max(int({keep_condition})) AS n_scaffolds"),
            F.expr("count_if(n_orfs >= 2) AS n_clusters"),
        )
    )
    return sum_counts_by_key(
        "genome",
        orfs.select(*PROTEIN_KEY).distinct().selectExpr("genome", "1 AS n_proteins"),
        hits.selectExpr("genome", "1 AS n_raw_hits"),
        scaffold_counts.drop("scaffold"),
    )


def audit_dropped_hits(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each distinct hit excluded from the summary, with the first ``reason`` that applies."""
    colocated = colocated_proteins(matched_proteins(hits, orfs, metadata), threshold)
    hit_counts = project_hits(hits).groupBy(*HIT_KEY).agg(F.count("*").alias("n_rows"))
    matched_orfs = orfs.join(hit_counts.select(*PROTEIN_KEY), PROTEIN_KEY, "left_semi")
    listed_profiles = (
        project_metadata(metadata)
        .selectExpr("query_name", "true AS is_listed")
        .distinct()
    )
    reason = (
        F.when(~has_ordinal("protein"), "bad_name")
        .when(F.col("has_orf").isNull(), "no_orf")
        .when(F.col("is_listed").isNull(), "no_metadata")
        .when(F.col("is_kept").isNull(), "isolated")
    )
    return (
        join_aggregate(hit_counts, listed_profiles, ["query_name"], "left")
        .join(
            matched_orfs.selectExpr(*PROTEIN_KEY, "true AS has_orf").distinct(),
            PROTEIN_KEY,
            "left",
        )
        .join(
            colocated.selectExpr(*PROTEIN_KEY, "true AS is_kept"), PROTEIN_KEY, "left"
        )
        .select(*HIT_KEY, "n_rows", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def audit_profiles(
    profiles: DataFrame, metadata: DataFrame, cutoffs: DataFrame, hits: DataFrame
) -> DataFrame:
    """Report which inputs contain each profile name, to detect misspelt, unlisted and unused profiles."""
    by_profile = project_metadata(metadata).groupBy("query_name")
    counts = sum_counts_by_key(
        "query_name",
        profiles.selectExpr("query_name", "1 AS in_library"),
        cutoffs.selectExpr("query_name", "int(min_score IS NOT NULL) AS has_cutoff"),
        by_profile.agg(
            F.count("*").alias("n_metadata_rows"),
            F.count_distinct("gene_name").alias("n_genes"),
        ),
        hits.groupBy("query_name", "genome")
        .count()
        .selectExpr("query_name", "count AS n_hits", "1 AS n_genomes"),
    )
    flags = {name: F.col(name) > 0 for name in ("in_library", "has_cutoff")}
    return counts.where("query_name IS NOT NULL").withColumns(flags)


def resolve_genomes(hits: DataFrame, orfs: DataFrame) -> DataFrame:
    """For hits without a genome column, resolve each protein name to its genome if exactly one matches."""
    hit_counts = hits.groupBy(F.col("target_name").alias("protein")).agg(
        F.count("*").alias("n_hits")
    )
    lookup = orfs.groupBy("protein").agg(
        F.count_distinct("genome").alias("n_genomes"), F.min("genome").alias("genome")
    )
    return hit_counts.join(lookup, "protein", "left").selectExpr(
        "protein",
        "n_hits",
        "coalesce(n_genomes, 0) AS n_genomes",
        "CASE WHEN n_genomes = 1 THEN 'unique' WHEN n_genomes > 1 THEN 'ambiguous' ELSE 'missing' END AS status",
        "IF(n_genomes = 1, genome, NULL) AS genome",
    )


def _approx_count_distinct(*columns: str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
    )


def profile_prevalence(hits: DataFrame) -> DataFrame:
    """Count hits and estimate distinct genomes and proteins per profile. Only fixed-size sketches are shuffled."""
    return (
        project_hits(hits)
        .groupBy("query_name")
        .agg(
            F.count("*").alias("n_rows"),
            _approx_count_distinct("genome").alias("n_genomes"),
            _approx_count_distinct(*PROTEIN_KEY).alias("n_proteins"),
        )
    )


def score_quantiles(hits: DataFrame) -> DataFrame:
    """Compute each profile's exact score range and approximate 5th, 50th and 95th percentiles (0.01% rank error)."""
    return (
        hits.where(score_or_null().isNotNull())
        .groupBy("query_name")
        .agg(
            F.count("*").alias("n_scores"),
            F.min("full_score").alias("min_score"),
            F.max("full_score").alias("max_score"),
            F.percentile_approx("full_score", [0.05, 0.5, 0.95], 10_000).alias("at"),
        )
        .selectExpr(
            "query_name",
            "n_scores",
            "min_score",
            "max_score",
            "at[0] AS p05",
            "at[1] AS p50",
            "at[2] AS p95",
        )
    )
