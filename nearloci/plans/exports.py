"""Exports for tools outside Spark. After a rerun, each directory contains exactly the files for that run's input."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import encode_file_name, file_name, decode_file_name
from nearloci.operators.deliveries import validate_tool_output
from nearloci.operators.families import protein_families
from nearloci.operators.multiple_alignment import align_operons, build_profiles
from nearloci.operators.neighborhoods import cluster_proteins, cluster_regions
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.plans.exchange import ORF_TABLES
from nearloci.plans.gene_calls import catalog_orfs
from nearloci.plans.hit_search import convert_hit_tables
from nearloci.plans.operons import (
    GATHERED_ORFS,
    OperonSettings,
    find_operons,
    load_metadata,
)
from nearloci.plans.stages import FinishedStage
from nearloci.plans.verification import verify_output
from nearloci.plans.withdrawals import withdraw_genomes
from nearloci.schemas import GENOME_HITS, HIT_FIELDS, ORFS, PROTEIN_KEY, SCAFFOLD_KEY
from nearloci.session import run_concurrently
from nearloci.sinks.fasta import strip_line_breaks, format_record, write_fasta
from nearloci.sinks.named_files import concatenate_files, write_files
from nearloci.sinks.profiles import concatenate_profile_files, write_scored_profiles
from nearloci.sinks.tsv import write_tsv_files
from nearloci.sources import fasta, hit_tables
from nearloci.sources.files import TextFiles
from nearloci.sources.named_files import read_lines
from nearloci.sources.profiles import read_profiles
from nearloci.sources.tsv import header_line, read_exported_tsv
from nearloci.workspace import materialize


def export_proteins(proteins: DataFrame, output: str) -> DataFrame:
    """Write ``GENOME.faa`` for each genome, sorted by name and sequence, and return the lines read back from them."""
    sort_cols = ["protein", "residues"]
    output_dir = f"{output}/proteins"
    records = proteins.select(
        encode_file_name("genome", ".faa"), *map(strip_line_breaks, sort_cols)
    ).toDF("file_name", *sort_cols)
    manifest = write_files(
        records, format_record("protein", "residues"), output_dir, sort_cols
    )
    return read_lines(manifest, output_dir).select(
        decode_file_name("file_name", ".faa").alias("genome"), "line_no", "line_text"
    )


def export_hits(hits: DataFrame, output: str, merged: bool = False) -> DataFrame:
    """Write the 19 hit fields to ``GENOME.tsv`` for each genome and return the rows read back from the files.

    If ``merged`` is set, write a single ``hits.tsv`` instead, with the genome as an extra first column.
    """
    if merged:
        output_dir = f"{output}/merged"
        file_name_col = F.lit("hits.tsv").alias("file_name")
        required_file = hits.sparkSession.range(1).select(file_name_col)
        manifest = write_tsv_files(
            hits.select("*", file_name_col),
            output_dir,
            GENOME_HITS.names,
            also=required_file,
        )
        return read_exported_tsv(manifest, output_dir, GENOME_HITS).drop("file_name")
    output_dir = f"{output}/hit_tables"
    manifest = write_tsv_files(
        hits.withColumn("file_name", encode_file_name("genome", ".tsv")),
        output_dir,
        HIT_FIELDS.names,
    )
    exported = read_exported_tsv(manifest, output_dir, HIT_FIELDS)
    return exported.select(
        decode_file_name("file_name", ".tsv").alias("genome"), *HIT_FIELDS.names
    )


def _convert_tool_output(
    protein_files: TextFiles, hit_files: TextFiles, output: str
) -> list[FinishedStage]:
    return run_concurrently(
        protein_files.spark,
        lambda: catalog_orfs(protein_files, output),
        lambda: convert_hit_tables(hit_files, output),
    )


def export_exchange_files(
    protein_files: TextFiles, hit_files: TextFiles, output: str
) -> DataFrame:
    """Convert external tool output to per-genome exchange files, skipping inputs that are already processed.

    Returns ``genome``, ``file_name``, ``line_no`` and ``line_text`` read back from the files. An empty file is
    represented by a row with ``line_no`` 0.
    """
    catalog, converted = _convert_tool_output(protein_files, hit_files, output)
    files = materialize(catalog.files().unionByName(converted.files().drop("library")))
    lines = read_lines(files, output).join(files, "file_name")
    return lines.select(
        "genome", file_name("file_name").alias("file_name"), "line_no", "line_text"
    )


def verify_exchange_files(
    protein_files: TextFiles, hit_files: TextFiles, output: str
) -> DataFrame:
    """Update the files written by :func:`export_exchange_files`, then verify every byte of the output directory.

    Returns the file manifest for the export; see :func:`~nearloci.plans.verification.verify_output`.
    """
    _convert_tool_output(protein_files, hit_files, output)
    return verify_output(protein_files.spark, output)


def withdraw_unfinished_genomes(
    protein_files: TextFiles, hit_files: TextFiles, output: str
) -> DataFrame:
    """Update the exchange files, then withdraw every genome that has a truncated search result.

    The hit table of such a genome looks complete, so consumers would treat genes that were never searched for as absent.
    Returns the ``file_name``, ``owner``, ``status`` and ``n_bytes`` of both verified and ``withdrawn`` files.
    """
    _convert_tool_output(protein_files, hit_files, output)
    withdrawn = withdraw_genomes(
        validate_tool_output(protein_files, hit_files).where("n_unfinished > 0"), output
    )
    remaining = verify_output(protein_files.spark, output, read_all=False).select(
        "file_name", "owner", "status", "n_bytes"
    )
    return remaining.union(
        withdrawn.selectExpr("file_name", "owner", "'withdrawn'", "n_bytes")
    )


def export_run_files(
    protein_files: TextFiles,
    hit_files: TextFiles,
    profile_files: TextFiles,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> list[str]:
    """Run the analysis on external tool output, export the results as four files, and return their paths.

    The files are the concatenated library ``NAME.hmm``, ``orf_summary.tsv`` and ``NAME_summary.tsv`` (the concatenated
    exchange tables of the genomes in the current input), and ``NAME_filtered_summary.tsv``.
    """
    catalog, converted = _convert_tool_output(protein_files, hit_files, output)
    settings = replace(settings, single_files=True)
    library_path = settings.library_path(output)
    orfs_path = f"{output}/{GATHERED_ORFS}"
    hits_path, summary_path = (
        settings.result_path(output, suffix)
        for suffix in ("summary.tsv", "filtered_summary.tsv")
    )
    run_concurrently(
        protein_files.spark,
        lambda: concatenate_profile_files(profile_files, library_path),
        lambda: concatenate_files(
            catalog.files(ORF_TABLES), output, orfs_path, header_line(ORFS.names)
        ),
        lambda: concatenate_files(
            converted.files(), output, hits_path, header_line(HIT_FIELDS.names)
        ),
        lambda: find_operons(
            converted.table("hits"), catalog.table("genes"), metadata, output, settings
        ),
    )
    return [library_path, orfs_path, hits_path, summary_path]


def export_cluster_proteins(
    colocated: DataFrame, proteins: DataFrame, output: str
) -> DataFrame:
    """Write the proteins of co-located genes to one ``GENE.faa`` per gene name, for alignment and tree building."""
    members = materialize(cluster_proteins(colocated, proteins))
    records = members.withColumn("file_name", encode_file_name("gene_name", ".faa"))
    write_files(
        records,
        format_record(strip_line_breaks("header"), strip_line_breaks("residues")),
        f"{output}/gene_proteins",
        PROTEIN_KEY,
    )
    return members


def export_cluster_dna(
    clusters: DataFrame, scaffolds: DataFrame, output: str, flank: int = 200
) -> DataFrame:
    """Write each cluster's DNA as a FASTA record named ``genome|scaffold:start-end(strand)``."""
    regions = materialize(cluster_regions(clusters, scaffolds, flank))
    strand = F.expr("IF(is_reversed, '-', '+')")
    header = F.format_string(
        "%s|%s:%d-%d(%s)", *SCAFFOLD_KEY, "region_start", "region_end", strand
    )
    records = regions.withColumn("name", header)
    write_fasta(
        records,
        f"{output}/cluster_regions.fna",
        "name",
        "bases",
        [*SCAFFOLD_KEY, "first_id"],
    )
    return regions


def export_operon_alignments(
    protein_files: TextFiles,
    hit_files: TextFiles,
    profile_files: TextFiles,
    metadata: DataFrame | TextFiles,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Align the copies of each operon and write them to ``OPERON.afa`` for tree building.

    Records are named ``genome|scaffold|first ordinal``, with the genome and scaffold names URL-encoded.
    """
    gene_calls, hits = run_concurrently(
        protein_files.spark,
        lambda: materialize(
            fasta.parse_gene_calls(
                fasta.parse_fasta_records(fasta.filter_latest_fasta(protein_files))
            )
        ),
        lambda: materialize(
            hit_tables.parse_hits(
                hit_tables.result_lines(hit_tables.filter_latest_results(hit_files))
            )
        ),
    )
    alignments = materialize(
        align_operons(
            hits,
            gene_calls,
            read_profiles(profile_files),
            load_metadata(metadata),
            threshold,
        )
    )
    record_text = format_record(
        F.concat_ws("|", *map(F.url_encode, SCAFFOLD_KEY), "first_id"), "alignment"
    )
    records = alignments.withColumn(
        "file_name", encode_file_name("operon_name", ".afa")
    )
    write_files(
        records, record_text, f"{output}/operon_alignments", [*SCAFFOLD_KEY, "first_id"]
    )
    return alignments


def export_family_profiles(
    proteins: DataFrame, hits: DataFrame, output: str, min_members: int = 5
) -> DataFrame:
    """Build a profile for each family of unmatched proteins and write the library to ``family_profiles.hmm``."""
    profiles = materialize(
        build_profiles(protein_families(proteins, hits), proteins, min_members)
    )
    write_scored_profiles(profiles, f"{output}/family_profiles.hmm")
    return profiles
