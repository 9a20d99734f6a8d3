"""The main analysis and its steps: annotate hits, compute distances, filter, and lay out gene maps."""

from pyspark.sql import DataFrame, SparkSession

from nearloci.operators import annotate, layout, proximity
from nearloci.operators.ordered import add_row_numbers
from nearloci.operators.ranking import annotate_best_hits
from nearloci.plans import operons
from nearloci.queries.standard import SETTINGS, Analysis
from nearloci.schemas import SCAFFOLD_KEY, SITE_KEY, SUMMARY_COLUMNS
from nearloci.sinks.drawings import write_drawings
from nearloci.sources import tsv
from nearloci.workspace import materialize


def find_operons(spark: SparkSession, folder: str) -> DataFrame:
    """Find the archived hits within 20 genes of another hit on the same scaffold."""
    data = Analysis(spark, folder)
    return operons.find_operons(*data.archive, data.output, SETTINGS)


def find_operons_from_tool_output(spark: SparkSession, folder: str) -> DataFrame:
    """Find operons directly from the output files of an external gene caller and search tool."""
    data = Analysis(spark, folder)
    return operons.find_operons_from_tool_output(
        data.protein_files, data.hit_files, data.profile_metadata, data.output, SETTINGS
    )


def find_operons_from_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Find operons from the TSV files written by previous runs."""
    data = Analysis(spark, folder)
    return operons.find_operons_from_tsv(
        data.tsv_files, data.profile_metadata, data.output, SETTINGS
    )


def find_operons_from_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Find operons from the archived hits, treated as a merged table with no ``genome`` column."""
    data = Analysis(spark, folder)
    hits = data.raw_hits.drop("genome")
    return operons.find_operons_from_merged(
        hits, data.orfs, data.profile_metadata, data.output, SETTINGS
    )


def find_operons_best_per_orf(spark: SparkSession, folder: str) -> DataFrame:
    """Find operons using only the best profile per gene, so that no gene counts as its own neighbor."""
    return proximity.colocated_hits(best_hit_per_orf(spark, folder), SETTINGS.threshold)


def screen_operon_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Screen for all named operons at once, restricting each to its own genes."""
    data = Analysis(spark, folder)
    return operons.screen_operon_sets(*data.archive, data.output, SETTINGS.threshold)


def annotate_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate each archived hit with its scaffold, ordinal, coordinates, gene name and color."""
    return Analysis(spark, folder).annotated


def neighbor_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return all annotated hits, unfiltered and numbered in genomic order, with distances to both neighbors."""
    distances = proximity.neighbor_distances(annotate_hits(spark, folder))
    return add_row_numbers(proximity.sort_summary(distances), "row_no").select(
        "row_no", *SUMMARY_COLUMNS
    )


def best_hit_per_genome(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best hit per genome and profile."""
    data = Analysis(spark, folder)
    return operons.report_best_hits(*data.archive, "genome", data.output)


def best_hit_per_scaffold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best hit per scaffold and profile."""
    return annotate_best_hits(*Analysis(spark, folder).archive, "scaffold")


def best_hit_per_orf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best hit per matched gene, among the profiles listed in the metadata."""
    return annotate_best_hits(*Analysis(spark, folder).archive, "orf")


def gene_map_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Lay out the co-located hits as plot-ready gene maps, oriented by the anchor gene."""
    data = Analysis(spark, folder)
    return operons.write_gene_maps(
        materialize(data.kept_features), data.output, SETTINGS
    )


def gene_map_drawings(spark: SparkSession, folder: str) -> DataFrame:
    """Render each genome's gene map as an SVG file and return the written lines."""
    data = Analysis(spark, folder)
    layout_df = materialize(
        layout.gene_map_layout(materialize(data.kept_features), SETTINGS.anchor)
    )
    return write_drawings(layout_df, SETTINGS.result_path(data.output, "drawings"))


def scaffold_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one gene-map panel, with its extent and features, for each scaffold with a co-located hit."""
    return layout.scaffold_panels(materialize(Analysis(spark, folder).summary))


def project_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Project the archived hits to the columns used by the analysis."""
    return annotate.project_hits(Analysis(spark, folder).raw_hits)


def project_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gene-map legend: the gene name and color of each profile with archived hits."""
    data = Analysis(spark, folder)
    matched_profiles = data.raw_hits.select("query_name").distinct()
    return annotate.project_metadata(data.profile_metadata).join(
        matched_profiles, "query_name", "left_semi"
    )


def project_annotated(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hits from previous runs' TSV files in the 14-column annotated hit schema."""
    data = Analysis(spark, folder)
    hits = tsv.read_hit_tables(data.tsv_files)
    orfs = tsv.read_orf_tables(data.tsv_files)
    return annotate.annotate_hits(hits, orfs, data.profile_metadata)


def split_protein_name(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the scaffold and ordinal from each well-formed protein name in the ORF archive."""
    return annotate.split_protein_name(Analysis(spark, folder).orfs).select(
        *SITE_KEY, "protein"
    )


def join_orfs(spark: SparkSession, folder: str) -> DataFrame:
    """Join the archived hits to their ORF coordinates, whether or not their profile is in the metadata."""
    return annotate.join_orfs(project_hits(spark, folder), Analysis(spark, folder).orfs)


def join_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Join the archived hits to their gene name and color, whether or not they have a matching ORF."""
    return annotate.join_metadata(
        project_hits(spark, folder), Analysis(spark, folder).profile_metadata
    )


def empty_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived genomes that have no hits, and therefore no detectable operons."""
    data = Analysis(spark, folder)
    return (
        data.orfs.select("genome")
        .distinct()
        .join(data.raw_hits.select("genome").distinct(), "genome", "left_anti")
    )


def genomic_order(spark: SparkSession, folder: str) -> DataFrame:
    """Number the annotated hits in order of genome, scaffold and ordinal."""
    return annotate.number_in_genomic_order(annotate_hits(spark, folder))


def upstream_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annotated hits with the distance to the previous hit."""
    return proximity.neighbor_distances(annotate_hits(spark, folder)).drop(
        "downstream_dist"
    )


def downstream_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annotated hits with the distance to the next hit."""
    return proximity.neighbor_distances(annotate_hits(spark, folder)).drop(
        "upstream_dist"
    )


def fill_edge_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return all annotated hits with both distances, using ``threshold + 1`` where a neighbor is missing."""
    return proximity.fill_edge_distances(
        proximity.neighbor_distances(annotate_hits(spark, folder)), SETTINGS.threshold
    )


def proximity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the co-located hits, with a null distance where a neighbor is missing."""
    return proximity.proximity_filter(
        proximity.neighbor_distances(annotate_hits(spark, folder)), SETTINGS.threshold
    )


def scaffolds_per_genome(spark: SparkSession, folder: str) -> DataFrame:
    """Count the scaffold panels in each genome's gene map."""
    return layout.scaffolds_per_genome(Analysis(spark, folder).kept_features)


def scaffold_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base-pair range of each panel."""
    return layout.scaffold_extent(Analysis(spark, folder).kept_features)


def scaffold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features of each panel, in gene order."""
    return layout.scaffold_features(Analysis(spark, folder).summary).select(
        *SCAFFOLD_KEY, "features"
    )


def anchor_orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the gene map is flipped, for each genome whose co-located hits include the anchor gene."""
    return layout.anchor_orientation(
        Analysis(spark, folder).kept_features, SETTINGS.anchor
    )


def join_orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each panel's extent and whether it is flipped."""
    summary = materialize(Analysis(spark, folder).kept_features)
    return layout.join_orientation(
        layout.scaffold_extent(summary), summary, SETTINGS.anchor
    )
