"""Co-occurrence statistics for genes and profiles across genomes.

Pairs are keyed by name, so their cardinality is bounded by the library size rather than the data volume. Rows are
first aggregated into sets of names, and pairs are counted map-side, in the task that generates them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.operators.annotate import project_hits
from nearloci.operators.joins import prefilter_by_keys
from nearloci.operators.ordered import block_id, rank_by_count
from nearloci.operators.orf_index import deduplicate_by_site, filter_valid_orfs
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.ranking import score_or_null
from nearloci.operators.sites import merged_gene_sets
from nearloci.schemas import HIT_KEY, PROTEIN_KEY, SCAFFOLD_KEY, SITE_KEY
from nearloci.workspace import materialize

_PAIR_KEYS = ["gene_a", "gene_b"]


def distinct_gene_sets(clusters: DataFrame) -> DataFrame:
    """Materialize one row per distinct ``gene_set`` with its cluster count, ``n_clusters``."""
    return materialize(
        clusters.groupBy("gene_set").agg(F.count("*").alias("n_clusters"))
    )


def _explode_with_later_genes(gene_sets: DataFrame) -> DataFrame:
    """Explode a sorted ``gene_set`` into one row per ``gene_a``, keeping only the subsequent genes in ``gene_set``."""
    exploded = gene_sets.selectExpr("*", "posexplode(gene_set) AS (place, gene_a)")
    return exploded.withColumn(
        "gene_set", F.expr("slice(gene_set, place + 2, size(gene_set))")
    ).drop("place")


def clusters_per_gene(gene_sets: DataFrame) -> DataFrame:
    genes = gene_sets.selectExpr("explode(gene_set) AS gene_name", "n_clusters")
    return genes.groupBy("gene_name").agg(F.sum("n_clusters").alias("n_clusters"))


def gene_cooccurrence(gene_sets: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift of gene pairs that share a cluster, from :func:`distinct_gene_sets` output."""
    n_clusters = gene_sets.agg(F.sum("n_clusters")).scalar()
    gene_counts = clusters_per_gene(gene_sets)
    return (
        _explode_with_later_genes(gene_sets)
        .withColumn("gene_b", F.explode("gene_set"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("n_clusters").alias("n_both"))
        .join(gene_counts.toDF("gene_a", "n_a"), "gene_a")
        .join(gene_counts.toDF("gene_b", "n_b"), "gene_b")
        .selectExpr(
            *_PAIR_KEYS,
            "n_a",
            "n_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
        .withColumn(
            "lift", F.expr("double(n_both)") * n_clusters / F.expr("double(n_a) * n_b")
        )
    )


def gene_colocation_rate(
    sites: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each gene pair, count the genomes that have both genes anywhere, on the same scaffold, and close together.

    All three counts come from one aggregation over gene sets at three scopes: genome, scaffold, and a window
    of ``threshold`` ordinals starting at each matched gene.
    """
    sites = materialize(sites.select(*SITE_KEY, "gene_set"))
    by_scaffold = sites.groupBy(*SCAFFOLD_KEY).agg(merged_gene_sets())
    by_genome = by_scaffold.groupBy("genome").agg(merged_gene_sets())

    # Replicate sites near the start of a block into the previous block, whose last windows include them.
    blocks = F.explode(
        F.sequence(
            block_id(f"greatest(protein_id - {threshold}, 0)"), block_id("protein_id")
        )
    )
    window = (
        Window.partitionBy(*SCAFFOLD_KEY, "block")
        .orderBy("protein_id")
        .rangeBetween(0, threshold)
    )
    nearby_genes = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("gene_set").over(window)))
    )
    by_window = sites.withColumn("block", blocks).withColumn("gene_set", nearby_genes)

    gene_sets = (
        by_genome.selectExpr("genome", "'genome' AS scope", "gene_set")
        .union(by_scaffold.selectExpr("genome", "'scaffold'", "gene_set"))
        .union(by_window.selectExpr("genome", "'close'", "gene_set"))
    )
    return (
        _explode_with_later_genes(gene_sets)
        .where("size(gene_set) > 0")
        .groupBy("genome", "scope", "gene_a")
        .agg(merged_gene_sets())
        .withColumn("gene_b", F.explode("gene_set"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.expr("count_if(scope = 'genome') AS n_genomes"),
            F.expr("count_if(scope = 'scaffold') AS n_same_scaffold"),
            F.expr("count_if(scope = 'close') AS n_close"),
        )
        .selectExpr("*", "n_close / n_genomes AS close_share")
    )


def gene_adjacency(best_per_orf: DataFrame, orfs: DataFrame) -> DataFrame:
    """Count adjacent gene pairs by best-hit names and relative orientation, with their mean intergenic distance."""
    named_hits = best_per_orf.where("gene_name IS NOT NULL")
    gene_names = materialize(
        named_hits.selectExpr(*SITE_KEY, "protein AS named", "gene_name")
    )
    genes = deduplicate_by_site(
        prefilter_by_keys(filter_valid_orfs(orfs), gene_names, SITE_KEY).join(
            gene_names, SITE_KEY
        ),
        "named",
    ).where("protein = named")
    genes = materialize(
        genes.selectExpr(
            *SITE_KEY, "struct(gene_name AS name, start_pos, end_pos, strand) AS gene"
        )
    )
    current_genes = genes.withColumnRenamed("gene", "low")
    next_genes = genes.selectExpr(
        *SCAFFOLD_KEY, "protein_id - 1 AS protein_id", "gene AS high"
    )
    return (
        current_genes.join(next_genes, SITE_KEY)
        .withColumn(
            "low_first",
            F.expr(
                "IF(low.strand = high.strand, low.strand = 1, low.name <= high.name)"
            ),
        )
        .groupBy(
            F.expr("IF(low_first, low.name, high.name)").alias("gene_a"),
            F.expr("IF(low_first, high.name, low.name)").alias("gene_b"),
            F.expr(
                "CASE WHEN low.strand = high.strand THEN 'tandem' WHEN low.strand = 1 THEN 'convergent'"
                " ELSE 'divergent' END"
            ).alias("orientation"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("genome").alias("n_genomes"),
            F.expr("avg(high.start_pos - low.end_pos - 1) AS mean_gap"),
        )
    )


def gene_order_patterns(clusters: DataFrame) -> DataFrame:
    """Count clusters and genomes per gene order, treating a list and its reverse as the same pattern."""
    pattern = F.expr(
        "least(array_join(gene_list, ','), array_join(reverse(gene_list), ','))"
    ).alias("gene_pattern")
    counts = (
        clusters.where("size(gene_list) > 0")
        .groupBy(pattern)
        .agg(
            F.count("*").alias("n_clusters"),
            F.count_distinct("genome").alias("n_genomes"),
        )
    )
    return rank_by_count(counts, "n_genomes", "pattern_rank", descending=True)


def shared_orf_profiles(hits: DataFrame) -> DataFrame:
    """Return pairs of profiles that match the same proteins, with how often each outscores the other."""
    best_scores = materialize(
        project_hits(hits).groupBy(*HIT_KEY).agg(F.max(score_or_null()).alias("score"))
    )
    profile_counts = best_scores.groupBy("query_name").count()
    return (
        best_scores.groupBy(*PROTEIN_KEY)
        .agg(F.expr("sort_array(collect_list(struct(query_name, score))) AS matches"))
        .selectExpr("matches", "posexplode(matches) AS (place, a)")
        .selectExpr("a", "explode(slice(matches, place + 2, size(matches))) AS b")
        .groupBy(
            F.col("a.query_name").alias("query_a"),
            F.col("b.query_name").alias("query_b"),
        )
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(a.score > b.score) AS n_a_wins"),
            F.expr("count_if(b.score > a.score) AS n_b_wins"),
        )
        .join(profile_counts.toDF("query_a", "n_a"), "query_a")
        .join(profile_counts.toDF("query_b", "n_b"), "query_b")
        .select("query_a", "query_b", "n_shared", "n_a", "n_b", "n_a_wins", "n_b_wins")
    )
