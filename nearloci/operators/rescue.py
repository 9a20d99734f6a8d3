"""Search the DNA directly for genes missing from incomplete operons, which a gene caller may have overlooked."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.sequences import (
    reverse_complement,
    translate_frame,
    strip_stop_symbol,
)
from nearloci.functions.text import ascii_only, ascii_upper, chunks, prevent_inlining
from nearloci.kernels.placements import best_placements
from nearloci.operators.joins import join_aggregate
from nearloci.operators.library import ProfileLibrary
from nearloci.operators.ranking import first_per_group
from nearloci.schemas import COORDINATE_COLUMNS, SCAFFOLD_KEY
from nearloci.session import task_count

TILE_BASES = 90_000

OPERON_GENE_KEYS = ["genome", "operon_name", "gene_name"]


def missing_genes(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    """For each operon with a hit in a genome, return its genes without a hit, one row per ``query_name``."""
    operon_metadata = metadata.where("operon_name IS NOT NULL AND gene IS NOT NULL")
    operon_genes = operon_metadata.selectExpr(
        "operon_name", "gene AS gene_name", "hmm_name AS query_name"
    ).distinct()
    found = (
        hits.select("genome", "query_name")
        .distinct()
        .join(operon_genes, "query_name")
        .select(*OPERON_GENE_KEYS)
        .distinct()
    )
    expected = (
        found.select("genome", "operon_name")
        .distinct()
        .join(operon_genes, "operon_name")
    )
    return expected.join(found, OPERON_GENE_KEYS, "left_anti")


def rescue_genes(
    missing: DataFrame, scaffolds: DataFrame, profiles: DataFrame, cutoffs: DataFrame
) -> DataFrame:
    """Find the best seeded alignment for each of the materialized :func:`missing_genes` in its genome's six frames.

    Ties are broken by ascending profile, scaffold, start and strand; those columns are null if there is no
    alignment. ``is_rescued`` is true if the score reaches the profile's cutoff. Each genome is searched only with
    the profiles of its missing genes.
    """
    library = ProfileLibrary.ungapped(
        profiles.join(
            missing.select("query_name").distinct(), "query_name", "left_semi"
        )
    )
    profile_lengths = library.profiles.selectExpr(
        "query_name", "3 * n_positions AS n_bases"
    )
    profiles_by_genome = missing.groupBy("genome").agg(
        F.collect_set("query_name").alias("wanted")
    )
    tiles = _overlapping_tiles(
        scaffolds, (profile_lengths.agg(F.max("n_bases")).first()[0] or 0) + 3
    )
    # Searching a tile costs far more than shuffling it, so repartition to spread long scaffolds across tasks.
    tiles = join_aggregate(tiles, profiles_by_genome, ["genome"])
    frames = _translate_six_frames(
        tiles.repartition(task_count(tiles.sparkSession), *SCAFFOLD_KEY, "first_pos")
    )

    scorer = partial(best_placements, strategy="seeded")
    score_schema = "full_score double, match_start int"
    alignments = (
        library.scan(frames, scorer, score_schema, ["wanted", "is_reversed"])
        .join(profile_lengths, "query_name")
        .withColumn(
            "start_pos",
            F.expr(
                "origin + strand * 3 * (match_start - 1) - IF(strand = 1, 0, n_bases - 1)"
            ),
        )
        .withColumn("end_pos", F.expr("start_pos + n_bases - 1"))
    )
    order_by = [F.desc("full_score"), "query_name", "scaffold", "start_pos", "strand"]
    best_per_profile = first_per_group(
        alignments, ["genome", "query_name"], order_by
    ).join(missing, ["genome", "query_name"])
    best_per_gene = first_per_group(best_per_profile, OPERON_GENE_KEYS, order_by).join(
        cutoffs, "query_name", "left"
    )
    return (
        missing.select(*OPERON_GENE_KEYS)
        .distinct()
        .join(best_per_gene, OPERON_GENE_KEYS, "left")
        .withColumn("is_rescued", F.expr("coalesce(full_score >= min_score, false)"))
        .select(
            *OPERON_GENE_KEYS,
            "query_name",
            "scaffold",
            *COORDINATE_COLUMNS,
            "full_score",
            "is_rescued",
        )
    )


def _overlapping_tiles(scaffolds: DataFrame, overlap: int) -> DataFrame:
    """Return tiles of ``bases`` starting at ``first_pos``, such that any span of ``overlap`` bases lies within a tile."""
    tile_size = max(TILE_BASES, overlap)
    bases_sql = f"part || coalesce(left(get(parts, i + 1), {overlap}), '')"
    chunked = scaffolds.select(
        *SCAFFOLD_KEY,
        prevent_inlining(chunks(ascii_only(F.col("bases")), tile_size)).alias("parts"),
    )
    return chunked.selectExpr(
        *SCAFFOLD_KEY,
        f"inline(transform(parts, (part, i) -> struct(i * {tile_size}L + 1 AS first_pos, {bases_sql} AS bases)))",
    )


def _translate_six_frames(tiles: DataFrame) -> DataFrame:
    """Translate tiles in all six frames, each with its ``strand`` and the position of its first base as ``origin``."""
    forward = ascii_upper(F.col("bases"))
    return (
        tiles.select(
            "*",
            F.posexplode(F.array(forward, reverse_complement(forward))).alias(
                "side", "along"
            ),
        )
        .withColumns(
            {
                "strand": F.expr("1 - 2 * side"),
                "shift": F.expr("explode(array(0, 1, 2))"),
            }
        )
        .select(
            *SCAFFOLD_KEY,
            "wanted",
            "strand",
            F.expr("strand = -1 AS is_reversed"),
            F.expr(
                "first_pos + side * (octet_length(along) - 1) + strand * shift AS origin"
            ),
            strip_stop_symbol(
                translate_frame(F.expr("substr(along, shift + 1)"))
            ).alias("residues"),
        )
    )
