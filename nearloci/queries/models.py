"""Queries that train models on curated labels, external gene calls and gene clusters."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.learning import cluster_types, coding_orfs, same_operon
from nearloci.operators.sites import matched_proteins
from nearloci.queries.standard import Analysis


def predict_same_operon(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each curated gene pair is co-transcribed, from its spacing and strands."""
    data = Analysis(spark, folder)
    return same_operon.learn_same_operon(
        data.pair_labels, data.orfs, f"{data.output}/model"
    )


def tune_distance_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the distance threshold that best reproduces the curated labels on matched genes."""
    data = Analysis(spark, folder)
    return same_operon.tune_distance_threshold(
        data.pair_labels, matched_proteins(*data.archive)
    )


def predict_coding_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each six-frame ORF is a protein-coding gene."""
    data = Analysis(spark, folder)
    return coding_orfs.learn_coding_orfs(
        data.scaffolds, data.outside_calls, f"{data.output}/model"
    )


def assign_cluster_types(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each cluster to one of at most twelve types by gene content, without using the operon names."""
    return cluster_types.learn_cluster_types(Analysis(spark, folder).clusters)
