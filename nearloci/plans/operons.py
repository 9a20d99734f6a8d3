"""Core operon analysis of hits and ORFs from the archive, external tools or previous runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.functions.names import (
    encode_file_name,
    escape_name_part,
    extract_ordinal,
    extract_scaffold,
)
from nearloci.operators.annotate import (
    annotate_by_operon,
    annotate_hits,
    find_malformed_names,
    project_hits,
)
from nearloci.operators.audits import resolve_genomes
from nearloci.operators.clusters import cluster_summary, find_clusters
from nearloci.operators.layout import gene_map_layout
from nearloci.operators.proximity import (
    DEFAULT_THRESHOLD,
    check_threshold,
    colocated_hits,
    summary_order,
)
from nearloci.operators.ranking import annotate_best_hits
from nearloci.schemas import GENOME_HITS, GENOMIC_ORDER, HIT_KEY, ORFS, SUMMARY_COLUMNS
from nearloci.session import run_concurrently
from nearloci.sinks.drawings import write_drawings
from nearloci.sinks.tables import write_table
from nearloci.sinks.tsv import write_tsv, write_tsv_files
from nearloci.sources import fasta, hit_tables, tsv
from nearloci.sources.files import TextFiles
from nearloci.workspace import materialize, read_exact_parquet

GATHERED_ORFS = "orf_summary.tsv"


@dataclass(frozen=True)
class OperonSettings:
    """Configuration for an operon search.

    Attributes:
        name: the operon name, used in result file names.
        anchor: the gene that should point to the right on the gene maps, if any.
        threshold: the maximum distance, in genes, between co-located hits; -1 keeps every hit.
        best_per: ``"genome"``, ``"scaffold"`` or ``"orf"`` to keep only the best hits before computing distances.
        draw: whether to render the gene maps as images in addition to writing the table.
        single_files: whether to write the summary and each merged table as a single file instead of a directory of
            part files. A single task concatenates each file, so this is intended for outputs small enough to open
            in other tools.
    """

    name: str
    anchor: str | None = None
    threshold: int = DEFAULT_THRESHOLD
    best_per: str | None = None
    draw: bool = False
    single_files: bool = False

    def __post_init__(self) -> None:
        check_threshold(self.threshold)

    def result_path(self, output: str, suffix: str) -> str:
        return f"{output}/{escape_name_part(self.name)}_{suffix}"

    def library_path(self, output: str) -> str:
        return f"{output}/{escape_name_part(self.name)}.hmm"

    def summarize(
        self, hits: DataFrame, orfs: DataFrame, metadata: DataFrame
    ) -> DataFrame:
        if self.best_per:
            return colocated_hits(
                annotate_best_hits(hits, orfs, metadata, self.best_per), self.threshold
            )
        return colocated_hits(annotate_hits(hits, orfs, metadata), self.threshold)


def load_metadata(metadata: DataFrame | TextFiles) -> DataFrame:
    """Read profile metadata from TSV files, or return it unchanged if it is already a DataFrame."""
    return tsv.read_metadata(metadata) if isinstance(metadata, TextFiles) else metadata


def find_operons(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    """Find and return the co-located hits.

    Writes them as a table and as TSV in genomic order, writes the gene maps, and quarantines hits whose
    protein name has no ordinal. If there are no hits, all outputs are still written but are empty.
    """
    spark = hits.sparkSession
    colocated = settings.summarize(hits, orfs, load_metadata(metadata))
    summary, _ = run_concurrently(
        spark,
        lambda: write_table(
            colocated, settings.result_path(output, "filtered_summary")
        ),
        lambda: write_table(
            find_malformed_names(hits),
            settings.result_path(f"{output}/quarantine", "protein_names"),
        ),
    )
    tsv_path = settings.result_path(output, "filtered_summary.tsv")
    run_concurrently(
        spark,
        lambda: write_tsv(summary, tsv_path, summary_order(), settings.single_files),
        lambda: write_gene_maps(summary, output, settings),
    )
    return summary


def write_gene_maps(
    summary: DataFrame, output: str, settings: OperonSettings
) -> DataFrame:
    """Write the gene map layout of a stored summary, sorted by genome so :func:`read_gene_map` scans less data."""
    layout = gene_map_layout(summary, settings.anchor)
    gene_maps = write_table(
        layout,
        settings.result_path(output, "gene_maps"),
        ["genome", "panel_no", "x_start"],
    )
    if settings.draw:
        write_drawings(gene_maps, settings.result_path(output, "drawings"))
    return gene_maps


def read_gene_map(
    spark: SparkSession, output: str, settings: OperonSettings, genome: str
) -> DataFrame:
    return read_exact_parquet(spark, settings.result_path(output, "gene_maps")).where(
        F.col("genome") == genome
    )


def gather_orfs(orfs: DataFrame, output: str, single_file: bool = False) -> None:
    """Write all genomes' ORFs as one TSV table with a single header, sorted by genome if ``single_file`` is set."""
    sort_cols = (
        [
            "genome",
            extract_scaffold("protein"),
            extract_ordinal("protein"),
            *ORFS.names[1:],
        ]
        if single_file
        else []
    )
    write_tsv(
        orfs.select(*ORFS.names), f"{output}/{GATHERED_ORFS}", sort_cols, single_file
    )


def gather_hits(hits: DataFrame, output: str, settings: OperonSettings) -> None:
    """Write all genomes' hits as the operon's TSV table, with a single header and a ``genome`` column."""
    path = settings.result_path(output, "summary.tsv")
    sort_cols = GENOME_HITS.names if settings.single_files else []
    write_tsv(hits.select(*GENOME_HITS.names), path, sort_cols, settings.single_files)


def read_operon_hits(
    spark: SparkSession, output: str, settings: OperonSettings
) -> DataFrame:
    """Read a run's merged hits and add ``n_kept``, each hit's row count in the filtered summary."""

    def read_result(suffix: str, schema_ddl: str) -> DataFrame:
        return tsv.read_merged_tsv(
            spark, settings.result_path(output, suffix), StructType.fromDDL(schema_ddl)
        ).fillna("")

    hits = read_result(
        "summary.tsv",
        "genome string, target_name string, query_name string, full_score double",
    )
    filtered_summary = read_result(
        "filtered_summary.tsv", "genome string, protein string, query_name string"
    )
    counts = filtered_summary.groupBy(*HIT_KEY).agg(F.count("*").alias("n_kept"))
    return (
        hits.toDF(*HIT_KEY, "full_score")
        .join(counts, HIT_KEY, "left")
        .fillna({"n_kept": 0})
    )


def gather_and_find_operons(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    """Run :func:`find_operons` on stored hits and ORFs, and also write both as merged tables."""
    summary, _, _ = run_concurrently(
        hits.sparkSession,
        lambda: find_operons(hits, orfs, metadata, output, settings),
        lambda: gather_orfs(orfs, output, settings.single_files),
        lambda: gather_hits(hits, output, settings),
    )
    return summary


def read_tool_output(protein_files: TextFiles, hit_files: TextFiles) -> list[DataFrame]:
    """Return the headers of the latest protein files and the lines of the latest result files, reading each once."""
    return run_concurrently(
        protein_files.spark,
        lambda: materialize(
            fasta.parse_fasta_records(
                fasta.filter_latest_fasta(protein_files)
            ).withColumn("sequence", F.lit(""))
        ),
        lambda: materialize(
            hit_tables.result_lines(hit_tables.filter_latest_results(hit_files))
        ),
    )


def find_operons_from_tool_output(
    protein_files: TextFiles,
    hit_files: TextFiles,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    """Run the analysis on output from an external gene caller and search tool, quarantining malformed records."""
    records, lines = read_tool_output(protein_files, hit_files)
    hits = hit_tables.parse_hits(lines)
    orfs = fasta.parse_gene_calls(records)
    summary, _, _ = run_concurrently(
        protein_files.spark,
        lambda: gather_and_find_operons(hits, orfs, metadata, output, settings),
        lambda: write_table(
            fasta.invalid_gene_calls(records), f"{output}/quarantine/records"
        ),
        lambda: write_table(
            hit_tables.invalid_lines(lines), f"{output}/quarantine/lines"
        ),
    )
    return summary


def find_operons_from_tsv(
    tsv_files: TextFiles,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    """Run the analysis on per-genome ORF and hit tables from previous runs, without repeating the search."""
    if (
        tsv_files.listing.where(tsv.is_exchange_table()).isEmpty()
        and not tsv_files.listing.isEmpty()
    ):
        raise FileNotFoundError(
            "No file is named STEM_orf_summary.tsv or STEM_cleaned_LIBRARY.cleaned.tsv."
        )
    return find_operons(
        tsv.read_hit_tables(tsv_files),
        tsv.read_orf_tables(tsv_files),
        metadata,
        output,
        settings,
    )


def find_operons_from_merged(
    hits: DataFrame | str,
    orfs: DataFrame | str,
    metadata: DataFrame | TextFiles,
    output: str,
    settings: OperonSettings,
) -> DataFrame:
    """Run the analysis on merged hit and ORF tables, each given as a DataFrame or a TSV path.

    A hit with no genome is assigned to the unique genome whose ORFs contain its protein. If several genomes match, or
    none does, the hit is quarantined as ``ambiguous`` or ``missing`` and excluded from the co-location analysis.
    """
    metadata = load_metadata(metadata)
    spark = metadata.sparkSession
    hits = (
        tsv.read_merged_tsv(spark, hits, GENOME_HITS) if isinstance(hits, str) else hits
    )
    orfs = tsv.read_merged_tsv(spark, orfs, ORFS) if isinstance(orfs, str) else orfs
    hits = (
        hits
        if "genome" in hits.columns
        else hits.withColumn("genome", F.lit(None).cast("string"))
    )

    unassigned_hits = hits.where("genome IS NULL").drop("genome")
    genome_lookup = resolve_genomes(unassigned_hits, orfs).selectExpr(
        "protein AS target_name", "status", "genome"
    )
    hits_with_status = unassigned_hits.join(
        materialize(genome_lookup), "target_name", "left"
    ).fillna({"status": "missing"})
    assigned_hits = (
        project_hits(hits)
        .union(project_hits(hits_with_status))
        .where("genome IS NOT NULL")
    )
    summary, _ = run_concurrently(
        spark,
        lambda: find_operons(assigned_hits, orfs, metadata, output, settings),
        lambda: write_table(
            hits_with_status.where("genome IS NULL"),
            settings.result_path(f"{output}/quarantine", "hits"),
        ),
    )
    return summary


def screen_operon_sets(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    output: str,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run the analysis for all named operons in one pass over the data, and write a summary for each."""
    colocated = colocated_hits(
        annotate_by_operon(hits, orfs, metadata), threshold, ["operon_name"]
    )
    summaries = write_table(colocated, f"{output}/summaries")
    records = summaries.withColumn(
        "file_name", encode_file_name("operon_name", "_filtered_summary.tsv")
    )
    write_tsv_files(
        records, f"{output}/summary_tables", SUMMARY_COLUMNS, summary_order()
    )
    return summaries


def report_best_hits(
    hits: DataFrame, orfs: DataFrame, metadata: DataFrame, scope: str, output: str
) -> DataFrame:
    """Write the best hits for the given scope as a table and as TSV in genomic order."""
    best_hits = write_table(
        annotate_best_hits(hits, orfs, metadata, scope), f"{output}/best_hits"
    )
    write_tsv(best_hits, f"{output}/best_hits.tsv", GENOMIC_ORDER)
    return best_hits


def report_clusters(
    sites: DataFrame, output: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster the matched sites into candidate operons and write the ``clusters`` table."""
    return write_table(
        cluster_summary(find_clusters(sites, threshold)), f"{output}/clusters"
    )
