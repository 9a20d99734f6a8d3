"""Streaming jobs that run until all available data in the collection has been processed."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.plans.hit_search import Searcher
from nearloci.queries.standard import Analysis
from nearloci.streaming import files, hits


def stream_search_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse genome files as they arrive and maintain a table of their clusters."""
    analysis = Analysis(spark, folder)
    searcher = Searcher(analysis.profile_files, analysis.cutoffs)
    return files.GenomeSearch(
        analysis.stream("genome_files"),
        searcher,
        analysis.profile_metadata,
        analysis.output,
    ).catch_up()


def stream_tool_output(spark: SparkSession, folder: str) -> DataFrame:
    """Join protein files and search results, which may arrive in either order, into hits with coordinates."""
    analysis = Analysis(spark, folder)
    return files.ToolOutputPairing(
        analysis.stream("protein_files"), analysis.stream("hit_files"), analysis.output
    ).catch_up()


def stream_best_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the best hit for each genome and profile."""
    analysis = Analysis(spark, folder)
    return hits.best_hits(analysis.stream("raw_hits"), analysis.output).catch_up()


def stream_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally extend and merge clusters as hits arrive."""
    analysis = Analysis(spark, folder)
    return hits.IncrementalClusters(
        analysis.stream("raw_hits"),
        analysis.orfs,
        analysis.profile_metadata,
        analysis.output,
    ).catch_up()


def stream_daily_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily hits per profile to monitor a search campaign."""
    analysis = Analysis(spark, folder)
    return hits.DailyHits(analysis.stream("raw_hits"), analysis.output).catch_up()


def stream_operon_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each genome once its hits cover all genes of a named operon."""
    analysis = Analysis(spark, folder)
    return hits.operon_alerts(
        analysis.stream("raw_hits"), analysis.profile_metadata, analysis.output
    ).catch_up()
