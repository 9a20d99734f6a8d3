"""Compute distances between neighbouring hits, measured in genes, and filter hits by proximity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nearloci.operators.ordered import block_id, sort_with_salt
from nearloci.schemas import GENOMIC_ORDER, SCAFFOLD_KEY
from nearloci.session import task_count
from nearloci.workspace import materialize

DEFAULT_THRESHOLD = 20
NO_THRESHOLD = -1
MAX_BLOCK_ROWS = 32_768


def check_threshold(threshold: int) -> None:
    if threshold < NO_THRESHOLD:
        raise ValueError(
            f"The threshold must be at least 0, or {NO_THRESHOLD} for no filtering, not {threshold}."
        )


def neighbor_distances(
    annotated: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``upstream_dist`` and ``downstream_dist``, the ordinal gaps to the previous and next hit.

    Neighbours share genome, scaffold and ``group_cols``, regardless of strand. The distance is 0 between
    rows on the same ORF and null where there is no neighbour.

    Equivalent to ``lag`` and ``lead`` over each scaffold in genomic order. The rows are materialized, then
    shuffled and sorted once, by blocks of ordinals, so that a large scaffold is spread over many tasks. Sentinel
    rows at the nearest ordinal on either side of a block represent its neighbours in adjacent blocks.
    """
    scaffold_keys = [*group_cols, *SCAFFOLD_KEY]
    block_keys = [*scaffold_keys, "_block"]
    order_by = [
        name
        for name in GENOMIC_ORDER
        if name in annotated.columns and name not in scaffold_keys
    ]
    df = materialize(annotated).withColumns(
        {"_block": block_id("protein_id"), "_pile": F.lit(None).cast("int")}
    )
    block_aggs = (
        F.min("protein_id").alias("low"),
        F.max("protein_id").alias("high"),
        F.count("*").alias("n"),
    )
    block_stats = df.groupBy(*block_keys).agg(*block_aggs)

    skewed_blocks = block_stats.where(F.col("n") > MAX_BLOCK_ROWS).select(*block_keys)
    if not skewed_blocks.isEmpty():
        # A row between two others on the same ORF has distance 0 to both, so it stays in its salt bucket.
        # Only the first and last row per ORF and bucket enter the block's unsalted window partition.
        skewed_blocks = materialize(skewed_blocks)
        salt = F.pmod(
            F.hash(*order_by, F.spark_partition_id()),
            4 * task_count(annotated.sparkSession),
        )
        prev_gap, next_gap = _ordinal_gaps(
            Window.partitionBy("protein_id", *scaffold_keys, "_pile").orderBy(*order_by)
        )
        salted = df.join(skewed_blocks, block_keys, "left_semi").withColumn(
            "_pile", salt
        )
        interior_salted = salted.withColumn(
            "_pile", F.when((prev_gap + next_gap).isNotNull(), F.col("_pile"))
        )
        df = df.join(skewed_blocks, block_keys, "left_anti").unionByName(
            interior_salted
        )

    window = Window.partitionBy(*scaffold_keys).orderBy("_block")
    neighbors = block_stats.select(
        *block_keys,
        F.array(F.lag("high").over(window), F.lead("low").over(window)).alias(
            "ordinals"
        ),
    )
    sentinels = neighbors.selectExpr(
        *block_keys,
        "explode(array_compact(ordinals)) AS protein_id",
        "true AS _is_post",
    )
    gaps = _ordinal_gaps(Window.partitionBy(*block_keys, "_pile").orderBy(*order_by))
    upstream, downstream = (
        F.when(F.col("_pile").isNull(), gap).otherwise(0) for gap in gaps
    )
    return (
        df.unionByName(sentinels, allowMissingColumns=True)
        .withColumns({"upstream_dist": upstream, "downstream_dist": downstream})
        .where("_is_post IS NULL")
        .select(*annotated.columns, "upstream_dist", "downstream_dist")
    )


def _ordinal_gaps(window: WindowSpec) -> tuple[Column, Column]:
    ordinal = F.col("protein_id")
    return ordinal - F.lag(ordinal).over(window), F.lead(ordinal).over(window) - ordinal


def fill_edge_distances(
    distances: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Fill null distances with ``threshold + 1``. With ``NO_THRESHOLD`` they stay null."""
    check_threshold(threshold)
    if threshold == NO_THRESHOLD:
        return distances
    fill_value = F.lit(threshold + 1)
    return distances.withColumns(
        {
            name: F.coalesce(name, fill_value)
            for name in ("upstream_dist", "downstream_dist")
        }
    )


def proximity_filter(
    distances: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep hits at most ``threshold`` genes from another hit, or all hits with ``NO_THRESHOLD``."""
    check_threshold(threshold)
    if threshold == NO_THRESHOLD:
        return distances
    return distances.where(F.least("upstream_dist", "downstream_dist") <= threshold)


def colocated_hits(
    annotated: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the summary of annotated hits near another hit, with distances computed before filtering."""
    return fill_edge_distances(
        proximity_filter(neighbor_distances(annotated, group_cols), threshold),
        threshold,
    )


def summary_order() -> list[Column | str]:
    """Return the sort keys that put rows with distances in genomic order.

    Among otherwise identical rows, the one adjacent to the previous ORF sorts first and the one adjacent to
    the next ORF last, so that each row's downstream distance equals the next row's upstream distance.
    """
    return [
        *GENOMIC_ORDER,
        F.expr("upstream_dist <=> 0"),
        F.expr("NOT downstream_dist <=> 0"),
    ]


def sort_summary(summary: DataFrame) -> DataFrame:
    return sort_with_salt(summary, summary_order())
