"""Group clusters into types by gene content using k-means."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.operators.gene_pairs import clusters_per_gene, distinct_gene_sets
from nearloci.schemas import CLUSTER_KEY
from nearloci.session import run_concurrently
from nearloci.workspace import materialize


@dataclass(frozen=True)
class KMeansStoppingCriteria:
    """Convergence and restart settings for k-means.

    Attributes:
        tolerance: a run converges when no centroid moves further than this; a one-gene difference is a distance of 1.
        good_enough: restart only if the first run leaves more than this fraction of the variance unexplained.
        max_starts: total number of random initializations to compare when restarting.
    """

    tolerance: float = 0.05
    good_enough: float = 0.55
    max_starts: int = 12


def learn_cluster_types(
    clusters: DataFrame,
    n_types: int = 12,
    criteria: KMeansStoppingCriteria = KMeansStoppingCriteria(),
) -> DataFrame:
    """Assign a ``cluster_type`` from 1 to ``n_types`` to each cluster with named genes.

    K-means runs on the distinct gene sets, weighted by cluster count, so identical sets get the same type.
    """
    annotated = materialize(
        clusters.where("size(gene_set) > 0").select(*CLUSTER_KEY, "gene_set")
    )
    return annotated.join(
        _cluster_gene_sets(distinct_gene_sets(annotated), n_types, criteria), "gene_set"
    ).selectExpr(
        *CLUSTER_KEY,
        "bigint(size(gene_set)) AS n_genes",
        "prediction + 1 AS cluster_type"
    )


def _cluster_gene_sets(
    gene_sets: DataFrame, n_types: int, criteria: KMeansStoppingCriteria
) -> DataFrame:
    # Safe to collect: gene names come from the metadata, so the vocabulary doesn't grow with the number of genomes.
    frequency = F.col("n_clusters") / gene_sets.agg(F.sum("n_clusters")).scalar()
    sum_squares_by_gene = dict(
        clusters_per_gene(gene_sets)
        .select("gene_name", F.col("n_clusters") * (1 - frequency))
        .collect()
    )
    if not sum_squares_by_gene:
        return gene_sets.withColumn("prediction", F.lit(0))
    vectors = CountVectorizerModel.from_vocabulary(
        sorted(sum_squares_by_gene), "gene_set", "features"
    ).transform(gene_sets)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_types, weightCol="n_clusters", seed=seed, tol=criteria.tolerance
        ).fit(vectors)

    models = [fit(0)]
    if models[0].summary.trainingCost > criteria.good_enough * sum(
        sum_squares_by_gene.values()
    ):
        models += run_concurrently(
            gene_sets.sparkSession,
            *(partial(fit, seed) for seed in range(1, criteria.max_starts))
        )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
