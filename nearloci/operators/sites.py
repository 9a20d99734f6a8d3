"""Aggregate hits into sites, with one row per matched gene position.

A site has ``n_hits``, the number of its annotated hits; their minimum ``start_pos`` and maximum ``end_pos``;
``gene_set``, their sorted, distinct gene names; and ``anchor``, the position of its first anchor hit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.operators.annotate import (
    join_metadata,
    join_orfs,
    project_hits,
    split_protein_name,
)
from nearloci.operators.layout import anchor_position
from nearloci.operators.proximity import (
    DEFAULT_THRESHOLD,
    neighbor_distances,
    proximity_filter,
)
from nearloci.schemas import PROTEIN_KEY, SITE_KEY
from nearloci.workspace import materialize


def merged_gene_sets() -> Column:
    """Return the sorted union of a group's ``gene_set`` arrays."""
    return F.expr(
        "sort_array(array_distinct(flatten(collect_set(gene_set)))) AS gene_set"
    )


def site_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several sites into one."""
    return [
        F.expr("sum(n_hits) AS n_hits"),
        F.expr("min(start_pos) AS start_pos"),
        F.expr("max(end_pos) AS end_pos"),
        merged_gene_sets(),
        F.expr("min(anchor) AS anchor"),
    ]


def _aggregate_hits(
    df: DataFrame, keys: Sequence[str], anchor: str | None
) -> DataFrame:
    return (
        df.withColumn("anchor", anchor_position(anchor))
        .groupBy(*keys)
        .agg(*site_aggregates())
    )


def hit_sites(annotated: DataFrame, anchor: str | None = None) -> DataFrame:
    """Aggregate already annotated hits into sites."""
    single_hit_sites = annotated.selectExpr(
        "*", "1L AS n_hits", "array_compact(array(gene_name)) AS gene_set"
    )
    return _aggregate_hits(single_hit_sites, SITE_KEY, anchor)


def _join_aggregated_hits_to_orfs(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    group_cols: Sequence[str],
    anchor: str | None,
) -> DataFrame:
    hit_aggs = [
        F.expr("count(*) AS n_hits"),
        F.expr("collect_set(gene_name) AS gene_set"),
    ]
    is_anchor = F.col("gene_name") == F.lit(anchor)
    anchor_aggs = (
        F.min(F.when(is_anchor, F.col(name))).alias(name)
        for name in ("query_name", "gene_name")
    )
    aggregated = (
        join_metadata(project_hits(hits), metadata, group_cols)
        .groupBy(*group_cols, *PROTEIN_KEY)
        .agg(*hit_aggs, *anchor_aggs)
    )
    return split_protein_name(join_orfs(materialize(aggregated), orfs))


def matched_sites(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    group_cols: Sequence[str] = (),
    anchor: str | None = None,
) -> DataFrame:
    """Return the sites that annotating the hits would produce, also grouped by the metadata columns ``group_cols``.

    Hits are aggregated per protein before the ORF join, so duplicates on both sides are counted without a
    many-to-many join explosion.
    """
    return _aggregate_hits(
        _join_aggregated_hits_to_orfs(hits, orfs, metadata, group_cols, anchor),
        [*group_cols, *SITE_KEY],
        anchor,
    )


def matched_proteins(
    hits: DataFrame, orfs: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return :func:`matched_sites` with one row per ``protein``; different names can parse to the same position."""
    return _aggregate_hits(
        _join_aggregated_hits_to_orfs(hits, orfs, metadata, (), None),
        [*SITE_KEY, "protein"],
        None,
    )


def colocated_proteins(
    proteins: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply the proximity filter to :func:`matched_proteins`. Multiple hits on the same protein have distance 0."""
    distances = neighbor_distances(proteins).withColumn(
        "upstream_dist", F.expr("IF(n_hits > 1, 0, upstream_dist)")
    )
    return proximity_filter(distances, threshold).select(*proteins.columns)
