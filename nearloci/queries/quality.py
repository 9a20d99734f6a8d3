"""Data quality queries: input validation and audits of the archive and settings."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import audits, deliveries
from nearloci.plans import archive
from nearloci.queries.standard import Analysis


def validate_genome_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every input genome file before a run."""
    return deliveries.validate_genome_files(Analysis(spark, folder).genome_files)


def validate_tool_output(spark: SparkSession, folder: str) -> DataFrame:
    """Find genomes whose external gene calls or search results are missing, truncated or inconsistent."""
    data = Analysis(spark, folder)
    return deliveries.validate_tool_output(data.protein_files, data.hit_files)


def assembly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genome's size, fragmentation and GC content, to help judge whether an operon is truly absent."""
    return deliveries.assembly_stats(Analysis(spark, folder).dna_records)


def genome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hits retained after each stage, per genome."""
    data = Analysis(spark, folder)
    return audits.genome_report(*data.archive)


def audit_dropped_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report each hit dropped by the main analysis, with the reason."""
    data = Analysis(spark, folder)
    return audits.audit_dropped_hits(*data.archive)


def audit_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile profile names across the library, metadata, cutoffs and hits."""
    data = Analysis(spark, folder)
    return audits.audit_profiles(
        data.profiles, data.profile_metadata, data.cutoffs, data.raw_hits
    )


def resolve_hit_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which hits can be resolved to a genome by protein name alone, as required for a merged table."""
    data = Analysis(spark, folder)
    return archive.resolve_hit_genomes(data.raw_hits, data.orfs, data.output)


def approx_profile_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fast, approximate counts of the distinct genomes and proteins matched by each profile."""
    return audits.profile_prevalence(Analysis(spark, folder).raw_hits)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each profile's score quantiles, to detect cutoffs that are too permissive or too strict."""
    return audits.score_quantiles(Analysis(spark, folder).raw_hits)
