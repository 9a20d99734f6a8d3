"""Unsupervised grouping of clusters, genes and proteins into families."""

import math
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import ascii_only, ascii_upper
from nearloci.kernels.arrays import RESIDUES, slice_batch
from nearloci.kernels.sets import distinct_kmers, nearest_sets
from nearloci.operators.annotate import project_hits
from nearloci.operators.components import (
    connected_components,
    near_duplicate_set_components,
    similar_set_components,
    with_component,
)
from nearloci.operators.gene_pairs import clusters_per_gene, gene_cooccurrence
from nearloci.operators.joins import join_aggregate
from nearloci.operators.library import SLAB_RESIDUES
from nearloci.operators.ordered import add_row_numbers
from nearloci.operators.ranking import first_per_group
from nearloci.operators.sites import merged_gene_sets
from nearloci.schemas import CLUSTER_KEY, PROTEIN_KEY
from nearloci.session import task_count
from nearloci.workspace import materialize

# Jaccard indices assumed when tuning the neighbour search: for the nearest genome and for an unrelated one.
NEIGHBOR_JACCARD = 0.7
UNRELATED_JACCARD = 0.25

KMER_LENGTH = 8
FAMILY_KEYS = ["family_genome", "family_protein"]


def cluster_families(
    clusters: DataFrame, min_genes: int = 3, min_jaccard: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Group clusters with at least ``min_genes`` distinct genes into families by gene set similarity.

    Most clusters have duplicate gene sets, so the sets are deduplicated before comparison.
    """
    members = materialize(
        clusters.where(F.size("gene_set") >= min_genes).selectExpr(
            *CLUSTER_KEY, "gene_set AS tokens"
        )
    )
    distinct_sets = materialize(
        members.groupBy("tokens")
        .count()
        .withColumn("id", F.monotonically_increasing_id())
    )
    set_components = materialize(
        with_component(
            distinct_sets,
            "id",
            near_duplicate_set_components(distinct_sets, min_jaccard),
        )
    )
    families = set_components.groupBy("component").agg(
        F.expr("min(array_join(tokens, ',')) AS family_label"),
        F.sum("count").alias("family_size"),
    )
    labels = join_aggregate(set_components, families, ["component"])
    return members.join(labels, "tokens").select(
        *CLUSTER_KEY, "family_label", "family_size"
    )


def gene_modules(
    gene_sets: DataFrame, min_shared: int = 2, min_jaccard: float = 0.4
) -> DataFrame:
    """Infer operons as connected components of genes that frequently co-occur in clusters."""
    strong_pairs = gene_cooccurrence(gene_sets).where(
        (F.col("n_both") >= min_shared) & (F.col("jaccard") >= min_jaccard)
    )
    edges = materialize(strong_pairs.selectExpr("gene_a AS a", "gene_b AS b"))
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS gene_name")
        .groupBy("gene_name")
        .count()
    )
    genes = with_component(
        clusters_per_gene(gene_sets), "gene_name", connected_components(edges)
    )
    modules = genes.groupBy("component").agg(
        F.min("gene_name").alias("module_label"), F.count("*").alias("module_size")
    )
    return (
        genes.join(modules, "component")
        .join(degrees, "gene_name", "left")
        .selectExpr(
            "gene_name", "module_label", "module_size", "coalesce(count, 0) AS n_links"
        )
    )


def _extract_kmers(sequences: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slice_batch(batch, "residues", SLAB_RESIDUES):
                yield pa.record_batch(
                    {
                        "id": slab["id"],
                        "tokens": distinct_kmers(slab["residues"], KMER_LENGTH),
                    }
                )

    return sequences.select("id", "residues").mapInArrow(
        tokenize_batches, "id bigint, tokens array<bigint>"
    )


def _unmatched_sequences(proteins: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``name``, ``residues`` and a 128-bit sequence ``hash`` for each protein row without a hit.

    ``residues`` and ``hash`` are null if the sequence has no valid k-mer.
    """
    has_kmers = F.col("residues").rlike(f"(?i)[{RESIDUES}]{{{KMER_LENGTH}}}")
    residues = F.when(has_kmers, ascii_upper(ascii_only(F.col("residues")))).alias(
        "residues"
    )
    sequence_hash = F.array(*(F.xxhash64(F.lit(seed), "residues") for seed in (0, 1)))
    return (
        join_aggregate(
            proteins,
            project_hits(hits).select(*PROTEIN_KEY).distinct(),
            PROTEIN_KEY,
            "left_anti",
        )
        .select(F.struct(*PROTEIN_KEY).alias("name"), residues)
        .withColumn("hash", F.when(F.col("residues").isNotNull(), sequence_hash))
    )


def protein_families(
    proteins: DataFrame, hits: DataFrame, min_jaccard: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Group proteins without any hit into families by the Jaccard similarity of their 8-mers.

    Each family is labelled with its minimum protein key. Identical sequences are deduplicated before comparison,
    but a protein with no valid k-mer is always a singleton. A protein with several sequences uses the union of their
    k-mers, which are extracted row by row so that its sequences never have to be collected together.
    """
    unmatched = materialize(_unmatched_sequences(proteins, hits))
    digest = F.array(*(F.bit_xor(F.col("hash")[i]) for i in (0, 1))).alias("digest")
    protein_digests = materialize(
        unmatched.select("name", "hash")
        .distinct()
        .groupBy("name")
        .agg(digest, F.count("hash").alias("n"))
    )
    distinct_sequences = (
        unmatched.where("residues IS NOT NULL")
        .join(materialize(protein_digests.where("n > 1")), "name", "left")
        .selectExpr(
            "coalesce(digest, hash) AS digest", "n IS NOT NULL AS is_part", "residues"
        )
        .distinct()
        .repartition(task_count(proteins.sparkSession))
    )
    sequences = materialize(
        distinct_sequences.withColumn("id", F.monotonically_increasing_id())
    )
    digest_ids = sequences.groupBy("digest").agg(F.min("id").alias("id"))
    parts = join_aggregate(
        sequences.where("is_part").drop("id"), digest_ids, ["digest"]
    )
    components = similar_set_components(
        _extract_kmers(sequences.where("NOT is_part")),
        min_jaccard,
        _extract_kmers(parts),
    )

    members = materialize(
        protein_digests.join(
            with_component(digest_ids, "id", components), "digest"
        ).select("name.*", "component")
    )
    families = members.groupBy("component").agg(
        F.expr(
            "min(struct(genome AS family_genome, protein AS family_protein)) AS least"
        ),
        F.count("*").alias("family_size"),
    )
    assignments = join_aggregate(members, families, ["component"]).select(
        *PROTEIN_KEY, "least.*", "family_size"
    )
    return assignments.union(
        protein_digests.where("n = 0").selectExpr("name.*", "name.*", "1L")
    )


def conserved_gap_families(
    families: DataFrame, gap_genes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return protein families found inside at least two clusters, each with its most frequently co-occurring gene."""
    family_columns = [*FAMILY_KEYS, "family_size"]
    occurrences = materialize(
        families.join(gap_genes, PROTEIN_KEY)
        .groupBy(*family_columns, *CLUSTER_KEY)
        .count()
        .join(clusters.select(*CLUSTER_KEY, "gene_set"), CLUSTER_KEY)
    )
    family_counts = occurrences.groupBy(*family_columns).agg(
        F.sum("count").alias("n_inside"),
        F.count("*").alias("n_clusters"),
        F.count_distinct("genome").alias("n_genomes"),
    )
    companion_counts = (
        occurrences.selectExpr(*FAMILY_KEYS, "explode(gene_set) AS companion_gene")
        .groupBy(*FAMILY_KEYS, "companion_gene")
        .count()
    )
    top_companions = first_per_group(
        companion_counts, FAMILY_KEYS, [F.desc("count"), "companion_gene"]
    ).drop("count")
    return family_counts.where("n_clusters >= 2").join(
        top_companions, FAMILY_KEYS, "left"
    )


def num_orderings_for_recall(n_sets: int, group_size: int, recall: float) -> int:
    """Return the number of orderings needed to group a set with its nearest neighbour with probability ``recall``.

    Sets in a group share a signature prefix long enough to identify the group. A neighbour shares that prefix with
    probability ``n_groups ** -rho`` (Indyk and Motwani, 1998), and about half of those fall in the same group.
    """
    if n_sets < group_size:
        return 1
    rho = math.log(NEIGHBOR_JACCARD) / math.log(UNRELATED_JACCARD)
    return math.ceil(
        math.log(1 - recall) / math.log(1 - (n_sets / group_size) ** -rho / 2)
    )


def nearest_genomes(
    clusters: DataFrame, recall: float = 0.99, group_size: int = 512
) -> DataFrame:
    """Find each genome's approximate nearest neighbour by clustered genes, with the pair's exact Jaccard index.

    Genomes with identical gene sets are paired directly. The distinct sets are sorted by MinHash signature, which
    tends to make similar sets adjacent; the number of independent orderings depends on the set count and ``recall``.
    Sets are compared within groups of ``group_size`` consecutive rows, which unlike hash buckets can't be skewed.
    """
    genomes = materialize(
        clusters.groupBy("genome").agg(merged_gene_sets()).where("size(gene_set) > 0")
    )
    distinct_sets = genomes.groupBy("gene_set").agg(
        F.min("genome").alias("least"), F.max("genome").alias("greatest")
    )
    n_orderings = num_orderings_for_recall(distinct_sets.count(), group_size, recall)
    signature = "transform(sequence(1, 12), k -> array_min(transform(gene_set, gene -> hash(gene, ordering, k))))"
    orderings = (
        distinct_sets.selectExpr(
            "least AS genome",
            "gene_set",
            f"explode(sequence(1, {n_orderings})) AS ordering",
        )
        .withColumn("signature", F.expr(signature))
        .orderBy("ordering", "signature", "genome")
        .drop("signature")
    )
    candidates = (
        add_row_numbers(orderings, "row_no")
        .withColumn("run", F.expr(f"row_no div {group_size}"))
        .groupBy("ordering", "run")
        .applyInArrow(nearest_sets, "genome string, neighbor string, similarity double")
        .where("similarity > 0")
    )
    nearest = first_per_group(
        candidates, ["genome"], [F.desc("similarity"), "neighbor"]
    )
    set_neighbors = distinct_sets.join(
        nearest.withColumnRenamed("genome", "least"), "least", "left"
    )
    return (
        join_aggregate(genomes, set_neighbors, ["gene_set"])
        .selectExpr(
            "genome",
            "CASE WHEN least = greatest THEN neighbor WHEN genome = least THEN greatest ELSE least END AS neighbor",
            "IF(least = greatest, similarity, 1D) AS similarity",
        )
        .where("neighbor IS NOT NULL")
    )
