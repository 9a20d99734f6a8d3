"""Skew-resistant sorting, row numbering, running aggregates and chaining.

A window partitioned by genome or scaffold processes each group in a single task, regardless of its size. These
operators work on blocks or sorted partitions instead, and combine only a summary of each across the group.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nearloci.workspace import materialize

# Number of consecutive positions (ordinals, line numbers) processed together in one task.
BLOCK_WIDTH = 16_384


def block_id(position: str, scale: int = 1) -> Column:
    """Return the ID of the block containing ``position``; ``scale`` widens the blocks for sparse positions."""
    return F.expr(f"{position} div {BLOCK_WIDTH * scale}")


def sort_with_salt(rows: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting the sort key so that a large group of equal rows can span several partitions."""
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_keys, "_origin")
        .drop("_origin")
    )


def add_row_numbers(
    rows: DataFrame,
    name: str,
    group_keys: Sequence[str] = (),
    **totals: Callable[[str], Column],
) -> DataFrame:
    """Add 1-based row numbers to sorted rows, globally or per ``group_keys``, which must be the leading sort keys.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions. The columns
    named in ``totals`` are replaced by the given sum, minimum or maximum over the row's whole group.
    """
    indexed = materialize(
        rows.withColumns(
            {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*group_keys, "_part").agg(
        F.min("_at").alias("_first"),
        F.count("*").alias("_n"),
        *(agg_func(column).alias(column) for column, agg_func in totals.items()),
    )
    if group_keys:
        running_window = Window.partitionBy(*group_keys).orderBy("_part")
        group_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        group_aggs = {
            column: agg_func(column).over(group_window)
            for column, agg_func in totals.items()
        }
        offsets = partition_stats.withColumns(
            {"_before": F.sum("_n").over(running_window) - F.col("_n"), **group_aggs}
        )
    else:
        offsets = _add_preceding_count(partition_stats, "_part", "ascending")
    with_offsets = indexed.drop(*totals).join(offsets, [*group_keys, "_part"])
    return with_offsets.selectExpr(
        *rows.columns, f"_before + _at - _first + 1 AS {name}"
    )


def rank_by_count(
    rows: DataFrame, count: str, name: str, descending: bool = False
) -> DataFrame:
    """Rank all rows by a column of counts; ties share a rank.

    Counts that sum to n have at most sqrt(2n) + 1 distinct values, so their histogram is small.
    """
    rows = materialize(rows)
    histogram = rows.groupBy(count).agg(F.count("*").alias("_n"))
    ranks = _add_preceding_count(
        histogram, count, "descending" if descending else "ascending"
    )
    return rows.join(ranks, count).select(
        *rows.columns, F.expr("_before + 1").alias(name)
    )


def _add_preceding_count(histogram: DataFrame, key: str, direction: str) -> DataFrame:
    """Add ``_before``, the sum of ``_n`` over preceding keys, to a histogram small enough to collect on the driver."""
    table = histogram.toArrow().sort_by([(key, direction)])
    offsets = pa.array([0, *accumulate(table["_n"].to_pylist())][:-1], pa.int64())
    return F.broadcast(
        histogram.sparkSession.createDataFrame(table.append_column("_before", offsets))
    )


def add_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregate: str,
    value: str,
    name: str,
    scale: int = 1,
) -> DataFrame:
    """Add the ``"sum"`` or ``"max"`` of ``value`` over the preceding rows in each group; null for the first row.

    Positions must be distinct within a group.
    """
    agg_func = {"sum": F.sum, "max": F.max}[aggregate]
    with_blocks = rows.withColumn("_block", block_id(position, scale))
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        with_blocks.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys, "_block", agg_func("_total").over(preceding_blocks).alias("_carried")
        )
    )
    combined = (
        "coalesce(_carried + _local, _carried, _local)"
        if aggregate == "sum"
        else "greatest(_carried, _local)"
    )
    return (
        with_blocks.withColumn("_local", agg_func(value).over(preceding_rows))
        .join(block_prefixes, [*keys, "_block"])
        .select(*rows.columns, F.expr(combined).alias(name))
    )


def merge_chains(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    linked: Callable[[Callable[[str], Column]], Column],
    merge: Sequence[Column],
    scale: int = 1,
) -> DataFrame:
    """Merge each maximal run of consecutive linked rows into one row (gaps and islands).

    Rows are first chained within their block. Only a block's first and last chains can cross a block
    boundary, so only those two are compared with the rest of the group.

    Args:
        rows: at most one row per ``keys`` and ``position``.
        keys: the grouping columns.
        position: the integer column that orders rows within a group.
        linked: builds the condition under which a row continues the previous one, given a function that looks
            up a column of the previous row. Either row may already be a merged run.
        merge: aggregate expressions, each aliased to its input column. They must give the same result on
            partially merged runs as on individual rows.
        scale: see :func:`block_id`.

    Returns:
        The keys, ``first_at`` and ``last_at`` (the run's start and end positions, also visible to ``linked`` and
        ``merge``), the merged columns, and ``chain_no``, the run's 1-based number within its group.
    """

    def continues_chain(window: WindowSpec) -> Column:
        return F.lag("first_at").over(window).isNotNull() & linked(
            lambda name: F.lag(name).over(window)
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy("first_at")
    fragments = (
        rows.withColumns(
            {
                "first_at": F.col(position),
                "last_at": F.col(position),
                "_block": block_id(position, scale),
            }
        )
        .withColumns(
            {
                "_opens": F.when(continues_chain(block_window), 0).otherwise(1),
                "_is_last": F.lead("first_at").over(block_window).isNull(),
            }
        )
        .withColumn(
            "_run",
            F.sum("_opens").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_block", "_run")
        .agg(*_extent_aggregates(), F.max("_is_last").alias("_is_last"), *merge)
    )

    # Interior fragments stay partitioned by block; boundary fragments share the null ``_lane`` partition. There, a
    # block's last fragment also counts the interior ones before it, so ``_chain`` is the group-wide chain number.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    n_new_chains = F.expr("IF(_is_last, greatest(_run - 1, 1), 1)")
    merged = (
        fragments.withColumn("_lane", F.expr("IF(_run = 1 OR _is_last, NULL, _block)"))
        .withColumn(
            "_opens",
            F.when(F.expr("_run = 1") & continues_chain(merge_window), 0).otherwise(
                n_new_chains
            ),
        )
        .withColumn(
            "_chain",
            F.sum("_opens").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_lane", "_chain")
        .agg(*_extent_aggregates(), *merge)
    )

    # The first chain ending in a block comes from the boundary partition; number the rest consecutively from it.
    end_window = Window.partitionBy(*keys, block_id("last_at", scale)).orderBy(
        "last_at"
    )
    first_chain_no = F.first("_chain").over(
        end_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return merged.withColumn(
        "chain_no", first_chain_no + F.row_number().over(end_window) - 1
    ).drop("_lane", "_chain")


def _extent_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def concat_in_order(array_col: str) -> Column:
    """Build a ``merge`` aggregate for :func:`merge_chains` that concatenates a run's arrays in position order."""
    return F.expr(
        f"flatten(sort_array(collect_list(struct(first_at, {array_col}))).{array_col}) AS {array_col}"
    )
