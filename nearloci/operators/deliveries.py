"""Validate delivered files and find genomes that still need processing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.functions.names import split_orf_header
from nearloci.functions.sequences import base_counts
from nearloci.functions.text import first_word
from nearloci.operators.audits import sum_counts_by_key
from nearloci.sources import fasta, hit_tables
from nearloci.sources.files import TextFiles


def assembly_stats(records: DataFrame) -> DataFrame:
    """Compute each genome's size, fragmentation (N50) and GC content from its non-empty FASTA records.

    N50 is derived from the genome's histogram of record lengths, which has at most sqrt(2 * bases) rows.
    """
    histogram = (
        records.select("genome", base_counts(F.col("sequence")).alias("counts"))
        .groupBy("genome", F.col("counts.n_bases").alias("length"))
        .agg(
            F.count("*").alias("n_records"),
            *(
                F.sum(f"counts.{name}").alias(name)
                for name in ("n_bases", "n_gc", "n_ambiguous")
            ),
        )
        .where("n_bases > 0")
    )
    longest_first = Window.partitionBy("genome").orderBy(F.desc("length"))
    unbounded = longest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumn(
            "has_half",
            2 * F.sum("n_bases").over(longest_first)
            >= F.sum("n_bases").over(unbounded),
        )
        .groupBy("genome")
        .agg(
            F.expr("sum(n_records) AS n_scaffolds"),
            F.expr("sum(n_bases) AS n_bases"),
            F.expr("max(length) AS longest"),
            F.expr("max(IF(has_half, length, NULL)) AS n50"),
            F.expr("sum(n_ambiguous) AS n_ambiguous"),
            F.expr("try_divide(sum(n_gc), sum(n_bases - n_ambiguous)) AS gc_share"),
        )
    )


def validate_genome_files(files: TextFiles) -> DataFrame:
    """Report data quality issues for each delivered genome file, including superseded files."""
    is_record = F.col("record_no") > 0
    counts_by_name = (
        fasta.parse_fasta_sections(files)
        .groupBy("file_path", F.when(is_record, first_word("header")).alias("name"))
        .agg(
            F.count_if(is_record).alias("n_records"),
            F.count_if(is_record & (F.col("sequence") == "")).alias("n_empty"),
            F.sum(
                F.when(
                    is_record, F.length(F.regexp_replace("sequence", "[ACGTacgt]+", ""))
                )
            ).alias("n_ambiguous"),
            F.count_if(~is_record & F.expr("header != '' OR sequence != ''")).alias(
                "n_preambles"
            ),
        )
        .selectExpr(
            "*",
            "IF(name = '', n_records, 0) AS n_unnamed",
            "IF(name != '', n_records - 1, 0) AS n_repeated",
        )
    )
    counts_by_file = sum_counts_by_key(
        "file_path",
        counts_by_name.drop("name"),
        files.listing.select("file_path"),
        fasta.latest_per_genome(files).selectExpr("file_path", "1 AS n_current"),
    )
    return counts_by_file.select("*", fasta.genome_label()).selectExpr(
        "file_path",
        "genome",
        "n_current > 0 AS is_current",
        "n_records",
        "n_unnamed",
        "n_repeated",
        "n_empty",
        "n_ambiguous",
        "n_preambles > 0 AS has_preamble",
        "n_records > 0 AND n_preambles + n_unnamed + n_repeated + n_empty = 0 AS is_clean",
    )


def validate_tool_output(protein_files: TextFiles, hit_files: TextFiles) -> DataFrame:
    """Check each genome's latest gene calls and search results for completeness and consistency."""
    records = fasta.parse_fasta_records(
        fasta.filter_latest_fasta(protein_files)
    ).select(
        "genome",
        split_orf_header("header")["protein"].alias("protein"),
        F.lit("record").alias("kind"),
    )
    lines = hit_tables.result_lines(hit_tables.filter_latest_results(hit_files)).select(
        "genome",
        F.when(F.col("kind") == "hit", first_word("line")).alias("protein"),
        F.when(F.col("line") == hit_tables.COMPLETION_MARKER, F.col("library")).alias(
            "finished"
        ),
        "kind",
    )
    counts_by_protein = (
        records.unionByName(lines, allowMissingColumns=True)
        .groupBy("genome", "protein", "finished")
        .agg(
            F.expr("count_if(kind = 'record' AND protein IS NOT NULL) AS n_proteins"),
            F.expr("count_if(kind = 'record' AND protein IS NULL) AS n_bad_records"),
            F.expr("count_if(kind = 'hit') AS n_hits"),
            F.expr("count_if(kind = 'invalid') AS n_bad_lines"),
        )
        .selectExpr(
            "*",
            "IF(n_proteins = 0, n_hits, 0) AS n_orphan_hits",
            "int(finished IS NOT NULL) AS n_finished",
        )
    )
    return sum_counts_by_key(
        "genome",
        counts_by_protein.drop("protein", "finished"),
        protein_files.listing.select(
            fasta.genome_label(), F.lit(1).alias("n_protein_files")
        ),
        hit_tables.latest_per_library(hit_files).selectExpr(
            "genome", "1 AS n_hit_files"
        ),
    ).selectExpr(
        "genome",
        "n_protein_files > 0 AS has_protein_file",
        "n_proteins",
        "n_bad_records",
        "n_hit_files",
        "n_hit_files - n_finished AS n_unfinished",
        "n_hits",
        "n_bad_lines",
        "n_orphan_hits",
    )


def find_pending_genomes(
    current_files: DataFrame, manifest: DataFrame, config_hash: str
) -> DataFrame:
    """Return the ``current_files`` with no completed run for ``config_hash`` since they arrived.

    The ``reason`` is ``stale``, ``stopped``, ``other_settings`` or ``new``.
    """
    matches_config = F.col("config_hash") == config_hash
    runs = manifest.groupBy("genome").agg(
        F.max(matches_config).alias("was_started"),
        F.max(F.when(matches_config, F.col("finished_at"))).alias("finished_at"),
    )
    reason = """
        CASE WHEN finished_at IS NOT NULL THEN 'stale' WHEN was_started THEN 'stopped'
             WHEN NOT was_started THEN 'other_settings' ELSE 'new' END"""
    pending = current_files.join(runs, "genome", "left").where(
        "(finished_at >= arrived_at) IS NOT TRUE"
    )
    return pending.selectExpr(*current_files.columns, f"{reason} AS reason")
