"""Gene map layout tables: one panel per scaffold, with coordinates ready for any plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.operators.joins import join_aggregate
from nearloci.operators.ordered import block_id, add_row_numbers
from nearloci.schemas import COORDINATE_COLUMNS, GENOMIC_ORDER, SCAFFOLD_KEY


def anchor_position(anchor: str | None) -> Column:
    """Return a struct that sorts in genomic order and includes ``strand`` for anchor gene hits, or null otherwise."""
    sort_columns = GENOMIC_ORDER[1 : GENOMIC_ORDER.index("strand") + 1]
    return F.when(F.col("gene_name") == F.lit(anchor), F.struct(*sort_columns))


def is_reverse_strand(position: Column) -> Column:
    """Return whether an :func:`anchor_position` is on the reverse strand; false if it is null."""
    return position["strand"].eqNullSafe(-1)


def anchor_orientation(summary: DataFrame, anchor: str | None) -> DataFrame:
    """Return ``invert`` for each genome with the anchor gene: true if its first copy is on the reverse strand."""
    anchor_hits = summary.where(F.col("gene_name") == F.lit(anchor))
    return anchor_hits.groupBy("genome").agg(
        is_reverse_strand(F.min(anchor_position(anchor))).alias("invert")
    )


def join_orientation(
    panels: DataFrame, summary: DataFrame, anchor: str | None
) -> DataFrame:
    """Add each genome's ``invert`` flag to its panels, defaulting to false without an anchor."""
    if anchor is None:
        return panels.withColumn("invert", F.lit(False))
    return join_aggregate(
        panels, anchor_orientation(summary, anchor), ["genome"], "left"
    ).fillna({"invert": False})


def scaffolds_per_genome(summary: DataFrame) -> DataFrame:
    """Count each genome's scaffolds that have at least one retained hit."""
    return summary.groupBy("genome").agg(
        F.count_distinct("scaffold").alias("n_scaffolds")
    )


def scaffold_extent(summary: DataFrame) -> DataFrame:
    """Return the start, end and length of each scaffold's panel."""
    return (
        summary.groupBy(*SCAFFOLD_KEY)
        .agg(*_extent_aggregates())
        .selectExpr("*", "panel_end - panel_start + 1 AS panel_length")
    )


def _extent_aggregates() -> list[Column]:
    return [
        F.min("start_pos").alias("panel_start"),
        F.max("end_pos").alias("panel_end"),
    ]


def scaffold_features(summary: DataFrame) -> DataFrame:
    """Return each scaffold's extent and its hits, serialized in genomic order as ``start:end:strand:gene:color;...``.

    Duplicates are counted rather than collected, and each block of ordinals is sorted and serialized separately,
    so the final per-scaffold aggregation only concatenates strings.
    """
    sort_columns = [name for name in GENOMIC_ORDER if name not in SCAFFOLD_KEY]
    feature_fields = ", ".join(
        f"coalesce(string({name}), '')"
        for name in (*COORDINATE_COLUMNS, "gene_name", "color")
    )
    aggregates = [
        F.expr("min(panel_start) AS panel_start"),
        F.expr("max(panel_end) AS panel_end"),
        F.expr("sum(n_features) AS n_features"),
        F.expr(
            "array_join(sort_array(collect_list(struct(place, features))).features, ';') AS features"
        ),
    ]
    return (
        summary.groupBy(*GENOMIC_ORDER)
        .count()
        .selectExpr(
            *SCAFFOLD_KEY,
            "protein_id",
            "start_pos AS panel_start",
            "end_pos AS panel_end",
            "count AS n_features",
            f"struct({', '.join(sort_columns)}) AS place",
            f"substr(repeat(';' || concat_ws(':', {feature_fields}), int(count)), 2) AS features",
        )
        .groupBy(*SCAFFOLD_KEY, block_id("protein_id").alias("block"))
        .agg(*aggregates)
        .withColumnRenamed("block", "place")
        .groupBy(*SCAFFOLD_KEY)
        .agg(*aggregates)
    )


def scaffold_panels(summary: DataFrame) -> DataFrame:
    """Return one row per panel with its extent and features. Reads ``summary`` twice, so pass a materialized table."""
    return join_aggregate(
        scaffold_features(summary), scaffolds_per_genome(summary), ["genome"]
    ).selectExpr(
        *SCAFFOLD_KEY,
        "n_scaffolds",
        "panel_start",
        "panel_end",
        "panel_end - panel_start + 1 AS panel_length",
        "n_features",
        "features",
    )


def gene_map_layout(summary: DataFrame, anchor: str | None = None) -> DataFrame:
    """Compute panel coordinates for every hit, inverting genomes whose anchor gene is on the reverse strand.

    ``x_start`` and ``x_end`` are 1-based, relative to the panel's left edge. Reads ``summary`` twice, so pass a
    materialized table.
    """
    panels = summary.groupBy(*SCAFFOLD_KEY).agg(
        *_extent_aggregates(),
        F.expr("1L AS n_panels"),
        F.min(anchor_position(anchor)).alias("anchor"),
    )
    numbered_panels = add_row_numbers(
        panels.orderBy(*SCAFFOLD_KEY),
        "panel_no",
        ["genome"],
        n_panels=F.sum,
        anchor=F.min,
    )
    return summary.join(
        numbered_panels.withColumn("invert", is_reverse_strand(F.col("anchor"))),
        SCAFFOLD_KEY,
    ).selectExpr(
        *SCAFFOLD_KEY,
        "protein",
        *COORDINATE_COLUMNS,
        "gene_name",
        "color",
        "panel_no",
        "n_panels",
        "panel_start",
        "panel_end",
        "invert",
        "IF(invert, panel_end - end_pos, start_pos - panel_start) + 1 AS x_start",
        "IF(invert, panel_end - start_pos, end_pos - panel_start) + 1 AS x_end",
        "IF(invert, -strand, strand) AS x_strand",
    )
