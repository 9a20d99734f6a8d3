"""Validate, deduplicate and index gene calls, and find same-strand runs and overlaps among them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import has_ordinal
from nearloci.operators.annotate import split_protein_name
from nearloci.operators.joins import join_in_blocks, prefilter_by_keys
from nearloci.operators.ordered import merge_chains, add_row_numbers
from nearloci.operators.ranking import first_per_group
from nearloci.schemas import COORDINATE_COLUMNS, SCAFFOLD_KEY, SITE_KEY
from nearloci.workspace import materialize

_HAS_COORDINATES = "start_pos BETWEEN 1 AND end_pos"
_HAS_STRAND = "strand IN (1, -1)"

# Bins for the overlap join are 2**12 bases wide at level 0 and 2**6 times wider at each further level.
_BIN_BITS = 12
_LEVEL_BITS = 6


def filter_valid_orfs(orfs: DataFrame) -> DataFrame:
    """Keep gene calls with a valid name, coordinates and strand. Duplicates are not removed."""
    valid_orfs = split_protein_name(orfs.where(f"{_HAS_COORDINATES} AND {_HAS_STRAND}"))
    return valid_orfs.select(*SITE_KEY, "protein", *COORDINATE_COLUMNS)


def find_invalid_orfs(orfs: DataFrame) -> DataFrame:
    """Return the invalid gene calls, with the first failed check as ``reason``."""
    reason = (
        F.when(~F.coalesce(has_ordinal("protein"), F.lit(False)), "bad_name")
        .when(F.expr(f"({_HAS_COORDINATES}) IS NOT TRUE"), "bad_coordinates")
        .when(F.expr(f"({_HAS_STRAND}) IS NOT TRUE"), "bad_strand")
    )
    return orfs.withColumn("reason", reason).where("reason IS NOT NULL")


def deduplicate_by_site(valid_orfs: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate valid gene calls by site and ``extra_keys``, keeping the first by coordinates and protein name."""
    return first_per_group(
        valid_orfs, [*SITE_KEY, *extra_keys], [*COORDINATE_COLUMNS, "protein"]
    )


def distinct_genes(orfs: DataFrame) -> DataFrame:
    """Return one valid gene call per genome, scaffold and ordinal."""
    return deduplicate_by_site(filter_valid_orfs(orfs))


def lookup_genes(sites: DataFrame, orfs: DataFrame) -> DataFrame:
    """Look up the :func:`distinct_genes` at the positions in ``sites``.

    The site keys are materialized first, so that other ORFs can be filtered out before the shuffle. Keys and ORFs
    are each shuffled once, and the result stays partitioned by site.
    """
    site_keys = materialize(
        sites.selectExpr(*SCAFFOLD_KEY, "bigint(protein_id) AS protein_id")
    )
    return deduplicate_by_site(
        prefilter_by_keys(filter_valid_orfs(orfs), site_keys, SITE_KEY).join(
            site_keys.distinct(), SITE_KEY, "left_semi"
        )
    )


def orf_index(orfs: DataFrame) -> DataFrame:
    """Return :func:`distinct_genes` with a ``row_no`` assigned in genomic order."""
    return add_row_numbers(distinct_genes(orfs).orderBy(*SITE_KEY), "row_no")


def strand_runs(orfs: DataFrame, max_gap: int = 150) -> DataFrame:
    """Predict operons without profiles: consecutive genes on one strand, at most ``max_gap`` bases apart."""
    genes = distinct_genes(orfs).selectExpr(
        "*", "1L AS n_orfs", "start_pos AS head_start", "end_pos AS tail_end"
    )
    runs = merge_chains(
        genes,
        SCAFFOLD_KEY,
        "protein_id",
        linked=lambda previous: (
            (F.col("first_at") - previous("last_at") == 1)
            & (F.col("strand") == previous("strand"))
            & (F.col("head_start") - previous("tail_end") <= max_gap + 1)
        ),
        merge=[
            F.expr("min(strand) AS strand"),
            F.expr("sum(n_orfs) AS n_orfs"),
            F.expr("min(start_pos) AS start_pos"),
            F.expr("max(end_pos) AS end_pos"),
            F.expr("min_by(head_start, first_at) AS head_start"),
            F.expr("max_by(tail_end, first_at) AS tail_end"),
        ],
    )
    return runs.where("n_orfs >= 2").selectExpr(
        *SCAFFOLD_KEY,
        "first_at AS first_id",
        "last_at AS last_id",
        "strand",
        "n_orfs",
        "start_pos",
        "end_pos",
    )


def overlapping_orfs(orfs: DataFrame, min_overlap: int = 60) -> DataFrame:
    """Find gene pairs on the same scaffold that overlap by at least ``min_overlap`` bases, regardless of ordinal.

    In an overlapping pair, one gene starts inside the other. Each gene is therefore exploded into the position
    bins it covers and joined to the genes that start in those bins, so only nearby genes are compared. Very
    long genes are assigned to a level with wider bins, which bounds the number of bins per gene. Skewed
    bins are split across tasks.
    """
    genes = materialize(
        distinct_genes(orfs)
        .where(f"end_pos - start_pos >= {min_overlap - 1}")
        .drop("protein")
    )
    level = F.expr(
        f"int(greatest(length(bin(end_pos - start_pos)) - {_BIN_BITS + 1}, 0) div {_LEVEL_BITS})"
    )
    max_level = genes.agg(F.max(level)).first()[0] or 0

    covered_bins = genes.withColumn("level", level).select(
        *SCAFFOLD_KEY,
        "level",
        F.struct("protein_id", *COORDINATE_COLUMNS).alias("a"),
        F.explode(
            F.sequence(_bin_id("start_pos"), _bin_id(f"end_pos - {min_overlap - 1}"))
        ).alias("bin"),
    )
    start_bins = genes.withColumn(
        "level", F.explode(F.lit(list(range(max_level + 1))))
    ).select(
        *SCAFFOLD_KEY,
        "level",
        F.struct("protein_id", *COORDINATE_COLUMNS).alias("b"),
        _bin_id("start_pos").alias("bin"),
    )
    return (
        join_in_blocks(
            covered_bins, "a", start_bins, "b", [*SCAFFOLD_KEY, "level", "bin"]
        )
        .where(
            "a.start_pos < b.start_pos OR (a.start_pos = b.start_pos AND a.protein_id < b.protein_id)"
        )
        .selectExpr(
            *SCAFFOLD_KEY,
            "least(a.protein_id, b.protein_id) AS protein_id_a",
            "greatest(a.protein_id, b.protein_id) AS protein_id_b",
            "least(a.end_pos, b.end_pos) - b.start_pos + 1 AS n_shared",
            "b.end_pos <= a.end_pos OR a.start_pos = b.start_pos AS is_nested",
            "a.strand = b.strand AS same_strand",
        )
        .where(F.col("n_shared") >= min_overlap)
    )


def _bin_id(position: str) -> Column:
    return F.expr(f"shiftright({position}, {_BIN_BITS} + {_LEVEL_BITS} * level)")
