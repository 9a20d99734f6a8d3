"""Queries that read input files and export the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.functions import names, sequences, text
from nearloci.plans import exports, gene_calls, hit_search, operons
from nearloci.queries.standard import SETTINGS, Analysis
from nearloci.schemas import (
    GENOME_HITS,
    HIT_FIELDS,
    ORFS,
    PROTEIN_KEY,
    SCORE_COLUMNS,
    SUMMARY_COLUMNS,
)
from nearloci.sources import fasta, tsv
from nearloci.sources.named_files import read_lines
from nearloci.sources.profiles import position_scores
from nearloci.workspace import materialize


def fasta_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load each genome's current FASTA file as a table of sequence records."""
    data = Analysis(spark, folder)
    return gene_calls.load_sequences(data.genome_files, data.output)


def orf_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the coordinates in an external gene caller's FASTA headers into a table."""
    data = Analysis(spark, folder)
    return gene_calls.catalog_orfs(data.protein_files, data.output).table("genes")


def hit_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Convert an external search tool's result files into a typed hit table."""
    data = Analysis(spark, folder)
    return hit_search.convert_hit_tables(data.hit_files, data.output).table("hits")


def profile_library_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the profile files into one library and return a score per profile, position and residue."""
    data = Analysis(spark, folder)
    return position_scores(hit_search.merge_library(data.profile_files, data.output))


def gather_orf_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the per-genome ORF TSV files into one table."""
    data = Analysis(spark, folder)
    orfs = materialize(tsv.read_orf_tables(data.tsv_files))
    operons.gather_orfs(orfs, data.output)
    return orfs


def gather_hit_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the per-genome hit TSV files into one table, preserving each hit's source genome."""
    data = Analysis(spark, folder)
    hits = materialize(tsv.read_hit_tables(data.tsv_files))
    operons.gather_hits(hits, data.output, SETTINGS)
    return hits


def fasta_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored proteins as one FASTA file per genome and return the written lines."""
    data = Analysis(spark, folder)
    return exports.export_proteins(data.proteins, data.output)


def tsv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the hit archive as one TSV file per genome and read the files back."""
    data = Analysis(spark, folder)
    return exports.export_hits(data.raw_hits, data.output)


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ORF and hit TSV files, resolving columns by header and filling missing columns with null."""
    return tsv.read_tsv(
        Analysis(spark, folder).tsv_files, StructType([*ORFS, *HIT_FIELDS])
    )


def export_exchange_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export each genome's cleaned proteins, ORF table and hit tables as single files and return their lines."""
    data = Analysis(spark, folder)
    return exports.export_exchange_files(
        data.protein_files, data.hit_files, data.output
    )


def verify_exchange_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write each genome's exchange files, verify them against their recorded checksums, and return one row per file."""
    data = Analysis(spark, folder)
    return exports.verify_exchange_files(
        data.protein_files, data.hit_files, data.output
    )


def withdraw_unfinished_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Withdraw the exchange files of genomes with an incomplete search; return one row per file, kept or withdrawn."""
    data = Analysis(spark, folder)
    return exports.withdraw_unfinished_genomes(
        data.protein_files, data.hit_files, data.output
    )


def export_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export a run's library, ORFs, hits and filtered summary as one flat file each and return their lines.

    The summary's scores and E-values are extracted into numeric columns and blanked in the line text.
    """
    data = Analysis(spark, folder)
    inputs = (
        data.protein_files,
        data.hit_files,
        data.profile_files,
        data.profile_metadata,
    )
    file_names = [
        path.rpartition("/")[2]
        for path in exports.export_run_files(*inputs, data.output, SETTINGS)
    ]
    lines = read_lines(
        spark.range(1).select(F.explode(F.lit(file_names)).alias("file_name")),
        data.output,
    )
    fields = F.when(
        (F.col("file_name") == file_names[-1]) & (F.col("line_no") > 1),
        F.split("line_text", "\t"),
    )
    score_indices = {name: SUMMARY_COLUMNS.index(name) for name in SCORE_COLUMNS}
    blanked = F.transform(
        fields,
        lambda field, idx: F.when(idx.isin(*score_indices.values()), "").otherwise(
            field
        ),
    )
    score_cols = (
        F.nullif(fields[idx], F.lit("")).cast("double").alias(name)
        for name, idx in score_indices.items()
    )
    line_text = F.coalesce(F.array_join(blanked, "\t"), "line_text").alias("line_text")
    return lines.select("file_name", "line_no", line_text, *score_cols)


def union_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Union the hits from all sources without deduplicating, tagged with their ``origin``: archive, tool or tsv."""
    data = Analysis(spark, folder)
    return (
        data.raw_hits.selectExpr("'archive' AS origin", *GENOME_HITS.names)
        .union(data.outside_hits.selectExpr("'tool'", *GENOME_HITS.names))
        .union(
            tsv.read_hit_tables(data.tsv_files).selectExpr("'tsv'", *GENOME_HITS.names)
        )
    )


def genome_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the genome name from the path of each DNA or protein input file."""
    data = Analysis(spark, folder)
    return data.genome_files.listing.union(data.protein_files.listing).select(
        "file_path", fasta.genome_label()
    )


def split_orf_header(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the name and coordinates from each current protein header; invalid headers yield nulls."""
    parsed = Analysis(spark, folder).protein_records.withColumn(
        "call", names.split_orf_header("header")
    )
    return parsed.select("genome", "record_no", "header", "call.*")


def split_aligned_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each non-comment result line as tab-delimited fields, with the field count."""
    fields = text.split_aligned_fields("line", len(HIT_FIELDS))
    lines = Analysis(spark, folder).result_lines.where("kind != 'comment'")
    return lines.select(
        "genome",
        "library",
        "line_no",
        F.size(fields).alias("n_fields"),
        F.array_join(fields, "\t").alias("fields"),
    )


def wrap_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap each stored protein sequence into FASTA lines."""
    lines = F.posexplode(sequences.wrap_sequence("residues"))
    wrapped = Analysis(spark, folder).proteins.select(*PROTEIN_KEY, lines)
    return wrapped.selectExpr(*PROTEIN_KEY, "pos + 1 AS line_no", "col AS line_text")
