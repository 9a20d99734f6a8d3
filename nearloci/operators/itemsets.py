"""Closed frequent itemset mining over gene sets.

MLlib's FP-growth enumerates every frequent itemset, which means 2**n itemsets for one conserved operon of n genes.
This module enumerates only closed itemsets, using prefix-preserving closure extension (Uno, Kiyomi and
Arimura, "LCM ver. 2", 2004), so the cost scales with the output size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.kernels.sets import closed_supersets
from nearloci.workspace import materialize

MAX_SETS_IN_ONE_TASK = 20_000
CLOSED_SET_BATCH_SIZE = 10_000


def frequent_gene_sets(
    gene_sets: DataFrame, min_clusters: int = 5, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return frequent sets of two or more genes that are closed, meaning no larger set has the same cluster support.

    ``gene_sets`` comes from :func:`~nearloci.operators.gene_pairs.distinct_gene_sets`. Search branches supported
    by many distinct sets are extended with joins and aggregations; once a branch is small, a single task mines it.
    """
    n_clusters = gene_sets.agg(F.sum("n_clusters")).first()[0] or 0
    min_support = max(min_clusters, math.ceil(min_share * n_clusters))

    def mine_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transactions = pa.Table.from_batches(batches)
        closed_sets = closed_supersets(
            transactions, transactions["last"][0].as_py(), min_support
        )
        while chunk := list(islice(closed_sets, CLOSED_SET_BATCH_SIZE)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], ["closed", "support"]
            )

    occurrences = gene_sets.selectExpr(
        "*", "CAST(array() AS array<string>) AS closed", "string(NULL) AS last"
    )
    result = None
    while True:
        candidates = occurrences.selectExpr(
            "*", "explode(array_except(gene_set, closed)) AS gene"
        ).where("last IS NULL OR gene > last")
        branches = materialize(_closed_extensions(candidates, min_support))
        occurrences = candidates.join(branches, ["closed", "gene"]).selectExpr(
            "gene_set", "n_clusters", "closure AS closed", "gene AS last", "is_small"
        )
        small_branches = occurrences.where("is_small").groupBy("closed")
        level_itemsets = branches.selectExpr("closure AS closed", "support").union(
            small_branches.applyInArrow(
                mine_branch, "closed array<string>, support bigint"
            )
        )
        result = level_itemsets if result is None else result.union(level_itemsets)
        if branches.where("NOT is_small").isEmpty():
            break
        occurrences = materialize(occurrences.where("NOT is_small").drop("is_small"))

    return result.where("size(closed) >= 2").selectExpr(
        "array_join(closed, ',') AS gene_set",
        "size(closed) AS n_genes",
        "support AS n_clusters",
        f"try_divide(support, {n_clusters}) AS cluster_share",
    )


def _closed_extensions(candidates: DataFrame, min_support: int) -> DataFrame:
    """Compute the closure of each frequent ``closed`` + ``gene`` extension.

    Closures that add an earlier gene are pruned, because that gene's branch already covers them.
    """
    return (
        candidates.withColumn("member", F.explode("gene_set"))
        .groupBy("closed", "gene", "member")
        .agg(F.sum("n_clusters").alias("n"), F.count("*").alias("n_sets"))
        .where(F.col("n") >= min_support)
        .groupBy("closed", "gene")
        .agg(
            F.max("n").alias("support"),
            (F.max("n_sets") <= MAX_SETS_IN_ONE_TASK).alias("is_small"),
            F.collect_list(F.struct("member", "n")).alias("members"),
        )
        .withColumn(
            "closure", F.expr("sort_array(filter(members, m -> m.n = support).member)")
        )
        .where("array_min(array_except(closure, closed)) = gene")
        .drop("members")
    )
