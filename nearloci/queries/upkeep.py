"""Incremental updates of results as the collection grows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.functions.times import utc_day
from nearloci.operators import deliveries
from nearloci.plans import genome_search
from nearloci.plans.archive import HitArchive, OrfArchive, StoredSummary
from nearloci.queries.standard import CONFIG_HASH, SETTINGS, Analysis
from nearloci.sources.fasta import latest_per_genome

SUMMARY_AS_OF = datetime(2024, 3, 1, tzinfo=UTC)


def pending_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the genomes that still need processing under the current settings, with the reason for each."""
    analysis = Analysis(spark, folder)
    latest_files = latest_per_genome(analysis.genome_files)
    return deliveries.find_pending_genomes(
        latest_files, analysis.run_manifest, CONFIG_HASH
    ).drop("arrived_at")


def resume_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis on genomes that are not marked as finished in the run manifest."""
    analysis = Analysis(spark, folder)
    inputs = (
        analysis.genome_files,
        analysis.profile_files,
        analysis.cutoffs,
        analysis.profile_metadata,
    )
    return genome_search.resume_search(
        *inputs, analysis.output, SETTINGS, analysis.run_manifest, CONFIG_HASH
    )


def upsert_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered gene calls into a stored copy of the ORF archive."""
    analysis = Analysis(spark, folder)
    archive = OrfArchive(spark, analysis.output)
    archive.load(analysis.orfs)
    return archive.merge(analysis.protein_files)


def upsert_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the earlier loads, upsert the last day's load, and return the latest version of each hit."""
    analysis = Analysis(spark, folder)
    load_day = utc_day("loaded_at")
    last_day = analysis.raw_hits.agg(F.max(load_day)).first()[0]
    archive = HitArchive(spark, analysis.output)
    archive.merge(analysis.raw_hits.where(load_day < last_day))
    archive.merge(analysis.raw_hits.where(load_day == last_day))
    return archive.read()


def refresh_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the summary as of 1 March 2024 with the hits loaded since then, and return the changes."""
    analysis = Analysis(spark, folder)
    is_new = F.col("loaded_at") >= SUMMARY_AS_OF
    baseline_hits = analysis.raw_hits.where(~is_new)
    summary = StoredSummary(
        analysis.output, analysis.orfs, analysis.profile_metadata, SETTINGS
    )
    summary.refresh(baseline_hits, baseline_hits)
    return summary.refresh(analysis.raw_hits, analysis.raw_hits.where(is_new))
