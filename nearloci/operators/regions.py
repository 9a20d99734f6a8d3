"""Extract regions from scaffolds by joining their coordinates to a single scan of the DNA."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import ascii_upper, chunks
from nearloci.operators.joins import join_aggregate, prefilter_by_keys
from nearloci.schemas import SCAFFOLD_KEY
from nearloci.workspace import materialize

# Regions are extracted during the scan unless the scaffold's length, or the combined size of its regions and their
# bases, exceeds the respective limit below.
MAX_UNCHUNKED_BASES = 4_000_000
MAX_GATHERED_BYTES = 32 << 20
MAX_BROADCAST_BYTES = 64 << 20
CHUNK_BASES = 4096

_REGION_KEYS = [*SCAFFOLD_KEY, "region_start", "region_end"]
_FIELD_BYTES = 16


def extract_regions(regions: DataFrame, scaffolds: DataFrame) -> DataFrame:
    """Add ``scaffold_length`` and the upper-cased ``bases`` from ``region_start`` to ``region_end``.

    ``regions`` should already be materialized. Both columns are null if the scaffold is unknown. Regions are clipped
    to their scaffold; ``bases`` is null if the clipped region is empty or either coordinate is null.

    Regions are grouped by scaffold before the join. If they are small enough to broadcast, the join shuffles no DNA;
    otherwise scaffolds without regions are filtered out during the scan. Only very long or heavily skewed scaffolds
    are materialized in chunks, so that their regions can be spread over many tasks.
    """
    stats = materialize(_estimate_scaffold_load(regions))
    (n_bytes,) = stats.agg(F.zeroifnull(F.sum("n_bytes"))).first()
    unskewed = regions.join(stats.where("is_crowded"), SCAFFOLD_KEY, "left_anti")
    grouped = unskewed.groupBy(*SCAFFOLD_KEY).agg(
        F.collect_list(F.struct(*regions.drop(*SCAFFOLD_KEY).columns)).alias("regions")
    )
    grouped = grouped.unionByName(
        stats.where("is_crowded").select(*SCAFFOLD_KEY), allowMissingColumns=True
    )

    scaffolds = scaffolds.select(*SCAFFOLD_KEY, "bases")
    if n_bytes <= MAX_BROADCAST_BYTES:
        joined = scaffolds.join(F.broadcast(grouped), SCAFFOLD_KEY)
    else:
        joined = prefilter_by_keys(scaffolds, stats, SCAFFOLD_KEY).join(
            grouped.hint("merge"), SCAFFOLD_KEY
        )
    extracted = materialize(_extract_regions_or_chunks(joined))

    unchunked = extracted.where("chunk_no IS NULL").select(
        *SCAFFOLD_KEY, "region.*", "scaffold_length", "bases"
    )
    unmatched = join_aggregate(
        regions, extracted.select(*SCAFFOLD_KEY).distinct(), SCAFFOLD_KEY, "left_anti"
    )
    result = unchunked.unionByName(unmatched, allowMissingColumns=True)
    if not (
        scaffold_chunks := extracted.where("chunk_no IS NOT NULL").drop("region")
    ).isEmpty():
        result = result.unionByName(_extract_from_chunks(regions, scaffold_chunks))
    return result.select(
        *regions.columns, "scaffold_length", ascii_upper(F.col("bases")).alias("bases")
    )


def _estimate_scaffold_load(regions: DataFrame) -> DataFrame:
    """Estimate ``n_bytes`` of regions per scaffold, and flag ``is_crowded`` if they and their bases exceed the limit."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in regions.dtypes
        if dtype == "string"
    )
    n_bytes = F.sum(sum(string_sizes, F.lit(_FIELD_BYTES * len(regions.columns))))
    n_bases = F.expr(
        f"sum(least(greatest(double(region_end) - region_start, 0), {MAX_UNCHUNKED_BASES}))"
    )
    is_skewed = n_bytes + n_bases > MAX_GATHERED_BYTES
    return regions.groupBy(*SCAFFOLD_KEY).agg(
        n_bytes.alias("n_bytes"), is_skewed.alias("is_crowded")
    )


def _clip_to_scaffold(start: Column, end: Column) -> tuple[Column, Column]:
    """Return a region's first and last position within its scaffold, or nulls if there is no overlap."""
    first = F.greatest(start, F.lit(1))
    last = F.least(end, F.col("scaffold_length"))
    has_bases = (start <= end) & (first <= last)
    return F.when(has_bases, first), F.when(has_bases, last)


def _extract_regions_or_chunks(scaffolds_with_regions: DataFrame) -> DataFrame:
    """Return one row of ``bases`` per ``region``, or per ``chunk_no`` for scaffolds that need chunking.

    Regions are sliced by byte offset because character indexing is linear in the position. Scaffolds with non-ASCII
    characters are therefore chunked as well.
    """

    def build_row(region: Column, chunk_no: Column, bases: Column) -> Column:
        return F.struct(
            region.alias("region"), chunk_no.alias("chunk_no"), bases.alias("bases")
        )

    def slice_regions(scaffold_bytes: Column) -> Column:
        def slice_region(region: Column) -> Column:
            first, last = _clip_to_scaffold(
                region["region_start"], region["region_end"]
            )
            bases = F.substring(
                scaffold_bytes, first.cast("int"), (last - first + 1).cast("int")
            )
            return build_row(region, F.lit(None), bases.cast("string"))

        return F.transform("regions", slice_region)

    # Bind the bytes to a lambda argument so they are read from the row once rather than once per region.
    region_rows = F.transform(F.array(F.col("bases").cast("binary")), slice_regions)[0]
    chunk_array = F.when(F.col("bases") == "", F.array("bases")).otherwise(
        chunks("bases", CHUNK_BASES)
    )
    chunk_rows = F.transform(
        chunk_array, lambda bases, chunk_no: build_row(F.lit(None), chunk_no, bases)
    )
    can_slice = F.expr(
        f"regions IS NOT NULL AND octet_length(bases) <= least(scaffold_length, {MAX_UNCHUNKED_BASES})"
    )
    with_length = scaffolds_with_regions.withColumn(
        "scaffold_length", F.length("bases").cast("long")
    )
    return with_length.select(
        *SCAFFOLD_KEY,
        "scaffold_length",
        F.inline(F.when(can_slice, region_rows).otherwise(chunk_rows)),
    )


def _extract_from_chunks(regions: DataFrame, scaffold_chunks: DataFrame) -> DataFrame:
    """Extract regions from chunked scaffolds, joining each region only to the chunks it overlaps."""
    chunk_size = CHUNK_BASES
    regions = regions.join(
        scaffold_chunks.where("chunk_no = 0").select(*SCAFFOLD_KEY, "scaffold_length"),
        SCAFFOLD_KEY,
    )
    first, last = _clip_to_scaffold(F.col("region_start"), F.col("region_end"))
    region_bases = (
        regions.select(*_REGION_KEYS, first.alias("first"), last.alias("last"))
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence((first - 1) div {chunk_size}, (last - 1) div {chunk_size})) AS chunk_no",
        )
        .join(scaffold_chunks, [*SCAFFOLD_KEY, "chunk_no"])
        .selectExpr(
            "*", f"int(greatest(first - chunk_no * {chunk_size}, 1)) AS cut_from"
        )
        .selectExpr(
            "*",
            f"substr(bases, cut_from, int(last - chunk_no * {chunk_size}) - cut_from + 1) AS part",
        )
        .groupBy(*_REGION_KEYS)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(chunk_no, part))).part, '') AS bases"
            )
        )
    )
    return join_aggregate(regions, region_bases, _REGION_KEYS, "left")
