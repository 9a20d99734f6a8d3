"""Fit score cutoffs, E-values and profiles to a protein collection."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.functions.sequences import normalize_residues
from nearloci.kernels.arrays import RESIDUES
from nearloci.operators.joins import join_aggregate
from nearloci.operators.library import ProfileLibrary
from nearloci.operators.ranking import first_per_group
from nearloci.operators.search import (
    best_per_protein,
    place_profiles,
    profile_search,
    searchable,
)
from nearloci.schemas import HIT_KEY, PROTEIN_KEY
from nearloci.sources.profiles import MILLIBITS, MIN_SCORE
from nearloci.workspace import materialize

EULER_GAMMA = 0.5772156649


def calibrate_cutoffs(
    proteins: DataFrame, profiles: DataFrame, known_hits: DataFrame
) -> DataFrame:
    """For each profile, select the known-hit score that separates known hits from the rest with the fewest errors.

    Rows are first aggregated into a score histogram. A profile has a bounded number of possible scores, so the
    window partitions stay small regardless of the number of proteins.
    """
    positive_hits = known_hits.join(
        proteins.select(*PROTEIN_KEY).distinct(), PROTEIN_KEY, "left_semi"
    )
    histogram = (
        profile_search(proteins, ProfileLibrary.ungapped(profiles))
        .join(
            materialize(
                positive_hits.selectExpr(*HIT_KEY, "true AS is_known").distinct()
            ),
            HIT_KEY,
            "left",
        )
        .groupBy("query_name", "full_score")
        .agg(
            F.count("is_known").alias("positives"),
            F.expr("count_if(is_known IS NULL) AS negatives"),
        )
    )
    profile_window = Window.partitionBy("query_name").orderBy("full_score")
    full_window = profile_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = profile_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.select(
        "query_name",
        F.sum("positives").over(full_window).alias("n_positive"),
        F.sum("negatives").over(full_window).alias("n_negative"),
        F.col("full_score").alias("min_score"),
        F.sum(F.expr("positives - negatives"))
        .over(preceding_window)
        .alias("lead_below"),
        "positives",
    ).where("positives > 0")
    with_errors = candidates.withColumn(
        "n_errors", F.expr("n_negative + coalesce(lead_below, 0)")
    )
    return first_per_group(with_errors, ["query_name"], ["n_errors", "min_score"]).drop(
        "lead_below", "positives"
    )


def estimate_evalues(proteins: DataFrame, library: ProfileLibrary) -> DataFrame:
    """Return ungapped hits with E-values from a method-of-moments Gumbel fit to the scores of reversed proteins."""
    hits = profile_search(proteins, library)
    reversed_proteins = searchable(proteins).withColumn(
        "residues", F.reverse("residues")
    )
    decoys = best_per_protein(
        reversed_proteins, ProfileLibrary.ungapped(library.profiles)
    )
    score_stddev = F.when(
        F.max("full_score") > F.min("full_score"), F.stddev_pop("full_score")
    )
    gumbel_params = decoys.groupBy("query_name").agg(
        F.count("*").alias("n_decoys"),
        F.avg("full_score").alias("mean"),
        (score_stddev * math.sqrt(6) / math.pi).alias("beta"),
    )
    mu = F.col("mean") - EULER_GAMMA * F.col("beta")
    return join_aggregate(hits, gumbel_params, ["query_name"], "left").select(
        *HIT_KEY,
        "full_score",
        F.expr("coalesce(n_decoys, 0) AS n_decoys"),
        (F.col("n_decoys") * F.exp(-(F.col("full_score") - mu) / F.col("beta"))).alias(
            "full_evalue"
        ),
    )


def _with_digest(proteins: DataFrame) -> DataFrame:
    """Drop proteins with null ``residues``, normalize the rest and add their SHA-256 ``digest`` as a join key."""
    normalized = proteins.where("residues IS NOT NULL").withColumn(
        "residues", normalize_residues("residues")
    )
    return normalized.withColumn("digest", F.unhex(F.sha2("residues", 256)))


def _distinct_sequences(proteins: DataFrame) -> DataFrame:
    return materialize(
        _with_digest(proteins).select("digest", "residues").dropDuplicates(["digest"])
    )


def _align_sequences(sequences: DataFrame, library: ProfileLibrary) -> DataFrame:
    """Return hits with their ``sequence`` attached, to avoid joining back to all sequences."""
    return place_profiles(sequences.withColumn("sequence", F.col("residues")), library)


def _residue_counts(alignments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the ``counts`` of the 20 residues across aligned sequences, per profile and ``pos``."""
    aligned_residues = alignments.join(
        profiles.select("query_name", "n_positions"), "query_name"
    ).selectExpr(
        "query_name",
        "posexplode(split(substr(sequence, match_start, n_positions), '')) AS (place, letter)",
    )
    counts_sql = ", ".join(f"count_if(letter = '{residue}')" for residue in RESIDUES)
    return aligned_residues.groupBy("query_name", F.expr("place + 1").alias("pos")).agg(
        F.expr(f"array({counts_sql}) AS counts")
    )


def refit_profiles(proteins: DataFrame, library: ProfileLibrary) -> DataFrame:
    """Re-estimate position scores, with one pseudocount, from the distinct sequences that reach the cutoffs."""
    alphabet_size = len(RESIDUES)
    sequences = _distinct_sequences(proteins)
    counts = _residue_counts(_align_sequences(sequences, library), library.profiles)
    return (
        counts.selectExpr(
            "*", "aggregate(counts, 0L, (total, n) -> total + n) AS total"
        )
        .selectExpr(
            "query_name", "pos", "total", "posexplode(counts) AS (letter, n_observed)"
        )
        .selectExpr(
            "query_name",
            "pos",
            f"substr('{RESIDUES}', letter + 1, 1) AS residue",
            "n_observed",
            f"log2({alphabet_size} * (n_observed + 1) / (total + {alphabet_size})) AS score_bits",
        )
    )


def _rebuild_profiles(
    members: DataFrame, profiles: DataFrame, prior_weight: float
) -> DataFrame:
    """Rebuild profiles from their members' residue counts, weighting the original as ``prior_weight`` members."""
    alphabet_size = len(RESIDUES)
    total_sql = "aggregate(counts, 0L, (total, n) -> total + n)"
    odds_sql = f"({alphabet_size} * n + {prior_weight}D * pow(2, prior / {MILLIBITS})) / (total + {prior_weight}D)"
    scores_sql = f"zip_with(counts, priors, (n, prior) -> int(greatest(rint({MILLIBITS} * log2({odds_sql})), {MIN_SCORE})))"
    counts = _residue_counts(members, profiles).selectExpr("*", f"{total_sql} AS total")
    return (
        profiles.selectExpr(
            "query_name",
            "n_positions",
            "min_score",
            "posexplode(scores) AS (place, priors)",
        )
        .withColumn("pos", F.col("place") + 1)
        .join(counts.hint("merge"), ["query_name", "pos"])
        .groupBy("query_name", "n_positions", "min_score")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(pos, {scores_sql} AS scores))).scores AS scores"
            )
        )
    )


def iterative_search(
    proteins: DataFrame, library: ProfileLibrary, prior_weight: float = 10.0
) -> DataFrame:
    """Alternate between searching and rebuilding each profile from its members until no new protein matches.

    Members are never removed, which guarantees termination. Each iteration searches only the profiles that just
    gained members. Returns one row per protein and profile, with the ``iteration``, ``full_score`` and
    ``match_start`` of its first match. Iteration 1 is the standard seeded search.
    """
    sequences = _distinct_sequences(proteins)
    members = new_members = materialize(
        _align_sequences(sequences, library).withColumn("iteration", F.lit(1))
    )
    iteration = 1
    while not new_members.isEmpty():
        iteration += 1
        active_profiles = library.profiles.join(
            new_members.select("query_name").distinct(), "query_name", "left_semi"
        )
        hits = _align_sequences(
            sequences,
            ProfileLibrary(_rebuild_profiles(members, active_profiles, prior_weight)),
        )
        # Without the merge hint, every iteration would rebroadcast all members through the driver.
        new_hits = hits.join(
            members.hint("merge"), ["digest", "query_name"], "left_anti"
        )
        new_members = materialize(new_hits.withColumn("iteration", F.lit(iteration)))
        members = members.unionByName(new_members)

    protein_hits = (
        _with_digest(proteins)
        .select(*PROTEIN_KEY, "digest")
        .join(members.drop("sequence").hint("merge"), "digest")
    )
    earliest_hits = first_per_group(
        protein_hits.drop("digest"),
        HIT_KEY,
        ["iteration", F.desc("full_score"), "match_start"],
    )
    return earliest_hits.select(*HIT_KEY, "iteration", "full_score", "match_start")
