"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.session import task_count
from nearloci.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
BLOCK_ROWS = 128
MAX_FILTER_WORDS = 1 << 21


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect narrow ``rows`` once and return them with a broadcast hint, or None if above ``MAX_BROADCAST_ROWS``."""
    head = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return None
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter wide ``rows`` to the keys in the materialized table ``wanted`` before a join, without shuffling them.

    Small key sets are broadcast directly. Larger ones use a Bloom filter of at most ``MAX_FILTER_WORDS`` words, with a
    false positive rate of about 1 in 2,000 that rises once the keys far outnumber the words.
    """
    wanted = wanted.select(*keys)
    n_keys = wanted.count()
    if n_keys <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(wanted), list(keys), "left_semi")
    word_index = F.pmod(
        F.xxhash64(*keys), F.lit(min(n_keys // 2 + 1, MAX_FILTER_WORDS))
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(F.lit(seed), *keys))
        for seed in range(4)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    has_all_bits = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), has_all_bits, "left_semi")


def prefilter_by_ranges(
    rows: DataFrame, ranges: DataFrame, keys: Sequence[str], bucket_width: int = 8
) -> DataFrame:
    """Drop rows far from all materialized ``ranges`` before :func:`join_ranges`, using :func:`prefilter_by_keys`."""
    buckets = F.expr(
        f"explode(sequence(first_id div {bucket_width}, last_id div {bucket_width}))"
    )
    bucketed = rows.withColumn("_bucket", F.expr(f"protein_id div {bucket_width}"))
    return prefilter_by_keys(
        bucketed, ranges.withColumn("_bucket", buckets), [*keys, "_bucket"]
    ).select(*rows.columns)


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping keys, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed partition only if both sides read directly from a shuffle, which
    an aggregate on the join keys doesn't. The rebalance hint adds that shuffle to the small side.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def join_in_blocks(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    keys: Sequence[str],
    block_rows: int | None = None,
) -> DataFrame:
    """Run a many-to-many join on ``keys``, salting hot keys on both sides. Reads ``right`` twice.

    Adaptive query execution sees only a join's input size, which is small compared to a hot key's output. So the key's
    rows are hashed into blocks by id and repartitioned by block pair. Each right-side block has about ``block_rows``
    rows, by default ``BLOCK_ROWS``.
    """
    n_blocks = F.ceil(F.count("*") / (block_rows or BLOCK_ROWS)).alias("_n_blocks")
    hot_keys = materialize(right.groupBy(*keys).agg(n_blocks).where("_n_blocks > 1"))
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    left_block = "_left_block"
    right_block = "_right_block"
    salted_keys = [*keys, left_block, right_block]

    def salt_rows(
        rows: DataFrame, row_id: str, hashed_column: str, exploded_column: str
    ) -> DataFrame:
        with_block_counts = rows.join(hot_keys, list(keys), "left").fillna(
            {"_n_blocks": 1}
        )
        block_columns = {
            hashed_column: F.pmod(F.xxhash64(row_id), "_n_blocks"),
            exploded_column: F.expr("explode(sequence(0, _n_blocks - 1))"),
        }
        return (
            with_block_counts.withColumns(block_columns)
            .drop("_n_blocks")
            .repartition(task_count(rows.sparkSession), *salted_keys)
        )

    return (
        salt_rows(left, left_id, left_block, right_block)
        .join(salt_rows(right, right_id, right_block, left_block), salted_keys)
        .drop(left_block, right_block)
    )


def join_ranges(
    rows: DataFrame, ranges: DataFrame, keys: Sequence[str], bucket_width: int = 64
) -> DataFrame:
    """Join ``rows`` to ``ranges`` on ``keys`` where ``protein_id`` is between ``first_id`` and ``last_id``, inclusive.

    Ordinals are bucketed, so each row is compared only with nearby ranges and a long scaffold
    is distributed across many tasks.
    """
    buckets = F.expr(
        f"explode(sequence(first_id div {bucket_width}, last_id div {bucket_width}))"
    )
    return (
        rows.withColumn("_bucket", F.expr(f"protein_id div {bucket_width}"))
        .join(ranges.withColumn("_bucket", buckets), [*keys, "_bucket"])
        .where("protein_id BETWEEN first_id AND last_id")
        .drop("_bucket")
    )
