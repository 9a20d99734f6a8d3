"""Mix data sources to target weights using Sainte-Lague (Webster) apportionment.

The mix is a sequence of fixed-size token blocks. A source with target ``t`` has the quotients ``t``, ``t/3``, ``t/5``
and so on for its successive blocks, and blocks are allocated in descending quotient order. Every prefix of that
sequence is itself a fair apportionment, so splitting it into shards gives each shard integer quotas close to the
targets. Each source fills its blocks with documents in a seeded order, starting a new epoch when it runs out.

The remainder of each target is apportioned in smaller blocks, so a source much smaller than a block still gets its
share. Smaller blocks use the same quotient: the target divided by twice the token offset of the block's midpoint.

Sources, blocks and documents all stay in DataFrames: none is collected to the driver or sorted in a single task.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    WORD_PATTERN,
    join_key,
    key_columns,
    unused_column_name,
    text_or_empty,
)
from nearloci.operators.ordered import (
    BLOCK_WIDTH,
    add_row_numbers,
    add_running_aggregate,
)
from nearloci.session import task_count
from nearloci.workspace import materialize

BLOCKS_PER_TARGET = 500
REFINEMENT = 8
BIDS_AT_ONCE = 1024
MIN_BUCKETS = 1024


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    Attributes:
        share: the size of the mix as a multiple of the corpus size.
        max_epochs: the maximum number of times a token may be used. This caps each source's target, and the excess is
            redistributed to the other sources by weight. If all sources are capped, the mix is smaller than requested.
        block_tokens: the block size in tokens. Remainders use blocks of 1/8, 1/64 and so on of this size, until the
            smallest target spans 500 blocks or the block size is one token. Each source's allocation is within one
            smallest block of its target.
        blocks_per_shard: the number of blocks in a shard.
        seed: the seed for the document order, which is independent of partitioning and input row order.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A data mixing plan. The ``origin`` column wraps the source in a struct to make it a null-safe join key.

    Attributes:
        sources: ``origin``, ``source_size``, ``target``, and the tokens ``allotted`` in blocks.
        layout: one row per input row, with ``origin``, the key, ``size`` and its token ``offset`` within the source.
        blocks: ``origin``, ``block_start`` (token offset within the source), ``width``, ``seat`` (position in the mix)
            and ``shard``. Indices are zero-based. Only a source's last block can be underfilled, when the source
            reaches ``max_epochs``.
        block_tokens: the maximum block width.
        max_epochs: see :class:`MixSettings`.
    """

    sources: DataFrame
    layout: DataFrame
    blocks: DataFrame
    block_tokens: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return ``n_blocks`` and their capacity ``n_tokens`` for each ``shard`` and ``source``."""
        aggregates = F.count("*").alias("n_blocks"), F.sum("width").alias("n_tokens")
        return self.blocks.groupBy("shard", "origin.source").agg(*aggregates)

    def pieces(self) -> DataFrame:
        """Return the token spans that fill each block: ``first_token`` and ``n_tokens`` per layout row and ``epoch``."""
        width = self.block_tokens
        return (
            self.layout.where("size > 0")
            .join(self.sources, "origin")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumn("start", F.expr("epoch * source_size + offset"))
            .where("start < allotted")
            .withColumn(
                "slot",
                F.expr(
                    f"explode(sequence(start div {width}, (start + size - 1) div {width}))"
                ),
            )
            .join(
                self.blocks.withColumn("slot", F.expr(f"block_start div {width}")),
                ["origin", "slot"],
            )
            .withColumn("first_token", F.expr("greatest(block_start - start, 0)"))
            .withColumn(
                "n_tokens",
                F.expr("least(block_start + width - start, size) - first_token"),
            )
            .where("n_tokens > 0")
            .select(
                "shard",
                "seat",
                "origin",
                *KEY,
                "size",
                "offset",
                "epoch",
                "first_token",
                "n_tokens",
            )
        )

    def usage(self) -> DataFrame:
        """Return the key, ``source``, ``size``, ``source_size``, ``target`` and tokens ``taken`` for each input row."""
        join_keys = ["origin", "offset", "size"]
        tokens_used = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_tokens").alias("taken"))
        )
        joined = self.layout.join(self.sources, "origin").join(
            tokens_used, join_keys, "left"
        )
        return joined.select(
            *KEY,
            "origin.source",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus: one row per use of a row in ``docs``, with ``epoch``, ``shard`` and ``taken``.

        Each output row is assigned to the shard in which it starts. If a source's last block ends inside a document,
        the text is truncated to ``taken`` words. Rows with the same id, text and source are interchangeable.
        """
        key_col = unused_column_name(docs, "key")
        usage_col = unused_column_name(docs, "use")
        usages = (
            self.pieces()
            .groupBy("origin", *KEY, "size", "offset", "epoch")
            .agg(F.min("shard").alias("shard"), F.sum("n_tokens").alias("taken"))
            .select(
                F.struct("origin", *KEY).alias(key_col),
                F.struct("size", "epoch", "shard", "taken").alias(usage_col),
            )
        )
        key_expr = join_key(
            [_origin(), *key_columns()], f"origin struct<source: string>, {KEY_SCHEMA}"
        )
        unique_docs = docs.withColumn(key_col, key_expr).dropDuplicates([key_col])
        usage_fields = {
            name: F.col(usage_col)[name] for name in ("epoch", "shard", "taken")
        }
        words = F.regexp_extract_all(
            "text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0
        )
        truncated_text = F.array_join(
            F.slice(words, 1, usage_fields["taken"].cast("int")), ""
        )
        text = F.when(
            usage_fields["taken"] < F.col(usage_col)["size"], truncated_text
        ).otherwise(F.col("text"))
        return (
            unique_docs.join(usages, key_col)
            .withColumns({"text": text, **usage_fields})
            .drop(key_col, usage_col)
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the key, ``source`` and full-text word count (``size``) of each row. Null text has size 0."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(docs.select(*key_columns(), "source", size))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Allocate blocks to sources and assign each document a token offset within its source.

    Args:
        sizes: see :func:`document_sizes`. Token counts from a tokenizer also work, except with :meth:`Mix.apply`.
            Every row counts, including duplicates, and null is a valid source. Empty input produces an empty mix.
            Long documents span multiple blocks.
        weights: ``source`` and ``weight``. Sources without a positive weight get no tokens. If a source has several
            weights, the largest is used. Quotient ties are broken by source in code point order, nulls first.
        settings: see :class:`MixSettings`.
    """
    sizes = sizes.select(_origin(), *KEY, "size")
    weights = weights.groupBy(_origin()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = materialize(
        totals.join(weights, "origin", "left").withColumn(
            "weight", F.expr("greatest(weight, 0)")
        )
    )
    sources = sources.withColumn("target", _target_tokens(sources, settings))

    min_target, n_documents = sources.selectExpr(
        "min(nullif(target, 0))", "zeroifnull(sum(n_documents))"
    ).first()
    widths = [settings.block_tokens]
    while widths[-1] > max((min_target or 0) / BLOCKS_PER_TARGET, 1):
        widths.append(
            next(
                n
                for n in range(max(widths[-1] // REFINEMENT, 1), 0, -1)
                if widths[-1] % n == 0
            )
        )
    sources = _allocate_tokens(sources, widths[-1])
    blocks = _schedule_blocks(sources, widths).withColumn(
        "shard", F.expr(f"seat div {settings.blocks_per_shard}")
    )
    return Mix(
        sources,
        _assign_document_offsets(sizes, n_documents, settings.seed),
        blocks,
        widths[0],
        settings.max_epochs,
    )


def _origin() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _target_tokens(sources: DataFrame, settings: MixSettings) -> Column:
    """Compute token targets by water-filling: redistribute the excess of capped sources to the others by weight."""
    token_cap = (settings.max_epochs * F.col("source_size")).cast("double")
    tokens_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (F.col("weight") > 0) & (
            tokens_per_weight * F.col("weight") >= token_cap
        )
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(tokens_per_weight * F.col("weight"), token_cap)
        tokens_per_weight = max(
            tokens_per_weight,
            (settings.share * total_size - settings.max_epochs * capped_size)
            / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _allocate_tokens(sources: DataFrame, width: int) -> DataFrame:
    """Add ``allotted``, each source's token allocation as a multiple of the smallest block width.

    Each source first gets every full block that fits in its target. Remaining blocks go to the highest next quotients.
    """
    sources = sources.withColumn("allotted", F.floor(F.col("target") / width) * width)
    (remaining_tokens,) = sources.selectExpr(
        "zeroifnull(sum(CAST(target - allotted AS decimal(30, 9))))"
    ).first()
    next_quotient = F.expr(
        f"IF(target > allotted, target / (2 * allotted + {width}), 0)"
    )
    ranked = add_row_numbers(sources.orderBy(F.desc(next_quotient), "origin"), "rank")
    extra_tokens = F.when(
        F.col("rank") <= round(remaining_tokens / width), width
    ).otherwise(0)
    return materialize(
        ranked.withColumn("allotted", F.col("allotted") + extra_tokens).drop("rank")
    )


def _schedule_blocks(sources: DataFrame, widths: list[int]) -> DataFrame:
    """Split allocations into blocks ranked by quotient. A large source's blocks are generated across many tasks."""
    boundaries = ["0L", *(f"allotted - allotted % {width}" for width in widths)]
    tiers = (
        f"struct({n}L AS width, {a} AS start, {b} AS end)"
        for n, (a, b) in zip(widths, pairwise(boundaries))
    )
    step = f"{BIDS_AT_ONCE} * width"
    quotients = (
        sources.selectExpr("origin", "target", f"inline(array({', '.join(tiers)}))")
        .where("start < end")
        .withColumn("first", F.expr(f"explode(sequence(start, end - 1, {step}))"))
        .repartition(task_count(sources.sparkSession), "origin", "first")
        .withColumn(
            "block_start",
            F.expr(f"explode(sequence(first, least(first + {step}, end) - 1, width))"),
        )
        .selectExpr(
            "origin",
            "block_start",
            "width",
            "target / (2 * block_start + width) AS quotient",
        )
    )
    ranked = add_row_numbers(quotients.orderBy(F.desc("quotient"), "origin"), "rank")
    return ranked.selectExpr("origin", "block_start", "width", "rank - 1 AS seat")


def _assign_document_offsets(
    sizes: DataFrame, n_documents: int, seed: int
) -> DataFrame:
    """Order each source's documents by a seeded hash and compute their offsets with a bucketed prefix sum.

    Only duplicate rows share a hash, and their relative order does not affect the result.
    """
    hashed = sizes.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 1)
    )
    n_buckets = max(n_documents // BLOCK_WIDTH, MIN_BUCKETS)
    with_offsets = add_running_aggregate(
        hashed,
        ["origin"],
        "draw",
        "sum",
        "size",
        "offset",
        (1 << 63) // (n_buckets * BLOCK_WIDTH),
    )
    return materialize(
        with_offsets.withColumn("offset", F.zeroifnull("offset")).drop("draw")
    )
