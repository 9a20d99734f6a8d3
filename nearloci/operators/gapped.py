"""Gapped, multi-domain profile search, filtered by the library's trusted cutoffs.

A domain is a local alignment of a protein of ``L`` residues to a profile of ``M`` positions that starts and ends in a
match state. Its bit score is the sum of its match and transition scores, minus ``log2(M (M + 1) (L + 3) / 3)`` for the
choice of endpoints. Scores use the best alignment (Viterbi), so they are lower than those of tools that sum over all
alignments.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import prevent_inlining, first_word, parse_field
from nearloci.kernels.alignments import find_domains
from nearloci.operators.joins import join_aggregate
from nearloci.operators.library import ProfileLibrary
from nearloci.operators.ranking import first_per_group
from nearloci.operators.search import searchable
from nearloci.schemas import DOUBLE, HIT_KEY
from nearloci.sources.profiles import (
    COST,
    MILLIBITS,
    POSITION_LINE,
    SPACE,
    extract_model_lines,
    extract_tag_value,
)

# A position's third line holds -ln(p) for the transitions m->m, m->i, m->d, i->m, i->i, d->m and d->d.
_TRANSITION_LINE = (
    rf"\A(?:[^\n]*+\n){{2}}{SPACE}*+({COST}(?:{SPACE}++{COST}){{6}})(?!{SPACE}*+\S)"
)
_IMPOSSIBLE_TRANSITION_SCORE = -2_000_000

# Few proteins pass the prefilter, so it is more efficient to align several slabs in one batch.
FILTERED_SLABS = 8


def _transition_lines() -> Column:
    """Extract the transition lines in position order, with an empty string for each malformed line."""
    continuation_line = rf"\n(?!{SPACE}*+{POSITION_LINE})[^\n]*+"
    blocks = extract_model_lines(
        rf"{POSITION_LINE}(?!\S)[^\n]*+(?:{continuation_line}){{0,2}}"
    )

    def parse_block(block: Column) -> Column:
        return F.struct(
            first_word(block).try_cast("int"),
            F.regexp_extract(block, _TRANSITION_LINE, 1).alias("line"),
        )

    return F.sort_array(F.transform(blocks, parse_block))["line"]


def with_transitions(profiles: DataFrame) -> DataFrame:
    """Add ``transitions`` (transition scores) and ``unreadable`` (positions with a malformed transition line)."""
    score = f"int(least(greatest(rint(-{MILLIBITS} * try_cast(cost AS double) / ln(2)), {_IMPOSSIBLE_TRANSITION_SCORE}), 0))"
    return profiles.withColumn(
        "moves", prevent_inlining(_transition_lines())
    ).selectExpr(
        *profiles.columns,
        rf"transform(moves, line -> transform(split(line, r'\s+'), cost -> {score})) AS transitions",
        "array_compact(transform(moves, (line, i) -> IF(line = '', i + 1, NULL))) AS unreadable",
    )


def build_gapped_library(profiles: DataFrame) -> ProfileLibrary:
    """Build a library with transition scores, trusted cutoffs and the Gumbel parameters for E-values.

    Profiles without a trusted cutoff, or with a malformed transition line, are skipped.
    """
    return ProfileLibrary(
        with_transitions(profiles).select(
            "query_name",
            "accession",
            "n_positions",
            "scores",
            "transitions",
            "unreadable",
            F.expr("IF(size(unreadable) = 0, tc_seq, NULL) AS min_score"),
            F.expr("coalesce(tc_dom, tc_seq) AS tc_dom"),
            parse_field(extract_tag_value("STATS LOCAL VITERBI"), DOUBLE).alias("mu"),
            parse_field(extract_tag_value("STATS LOCAL VITERBI", 1), DOUBLE).alias(
                "slope"
            ),
        )
    )


def find_malformed_transitions(library: ProfileLibrary) -> DataFrame:
    """Return ``query_name`` and ``pos`` for each malformed transition line in a gapped library's skipped profiles."""
    return library.skipped.selectExpr("query_name", "explode(unreadable) AS pos")


def align_domains(
    proteins: DataFrame, library: ProfileLibrary, prefilter: bool = True
) -> DataFrame:
    """Return one row per domain, with ``ali_from``, ``ali_to`` and its score components.

    ``variant`` distinguishes sequences that share a protein name. ``prefilter`` skips only pairs that provably
    miss the cutoff; without it, their domains are returned too, which is many times slower.
    """
    sequences = searchable(proteins).withColumn("variant", F.xxhash64("residues"))
    domain_schema = "ali_from bigint, ali_to bigint, millibits bigint, best_millibits bigint, bias double"
    n_slabs = FILTERED_SLABS if prefilter else 1
    domains = library.scan(
        sequences,
        partial(find_domains, prefilter=prefilter),
        domain_schema,
        n_slabs=n_slabs,
    )
    return domains.dropDuplicates([*HIT_KEY, "variant", "ali_from"])


def gapped_search(
    proteins: DataFrame, library: ProfileLibrary, prefilter: bool = True
) -> DataFrame:
    """Return ``genome`` and the 19 hit fields for each protein-profile pair that meets the trusted sequence cutoff.

    E-values use the protein count of the hit's genome as the search space, so genomes don't affect each other.
    Domains never overlap and each is its own region, so ``reg``, ``env`` and ``dom`` are equal, and ``clu`` and ``ov``
    are 0. The bias is reported but not subtracted. The result is the same with and without ``prefilter``.
    """
    profile_params = library.profiles.select(
        "query_name", "accession", "min_score", "tc_dom", "mu", "slope"
    )
    scored = (
        align_domains(proteins, library, prefilter)
        .join(profile_params, "query_name")
        .groupBy("genome", "protein", "variant", *profile_params.columns)
        .agg(
            F.expr(f"round(sum(millibits) / {MILLIBITS}, 1) AS full_score"),
            F.expr("round(sum(CAST(bias AS decimal(20, 3))), 1)::double AS full_bias"),
            F.expr(f"round(max(best_millibits) / {MILLIBITS}, 1) AS dom_score"),
            F.expr("round(max(struct(millibits, bias)).bias, 1) AS dom_bias"),
            F.expr(
                f"round(sum(1 / (1 + pow(2, -millibits / {MILLIBITS}))), 1) AS exp_dom"
            ),
            F.expr("int(count(*)) AS n_domains"),
            F.expr(
                f"int(count_if(round(millibits / {MILLIBITS}, 1) >= tc_dom)) AS n_trusted"
            ),
        )
        .where("full_score >= min_score")
    )
    protein_counts = (
        searchable(proteins)
        .groupBy("genome")
        .agg(F.count_distinct("protein").alias("n_searched"))
    )
    hits = join_aggregate(
        first_per_group(scored, HIT_KEY, [F.desc("full_score"), "variant"]),
        protein_counts,
        ["genome"],
    )
    return hits.selectExpr(
        "genome",
        "protein AS target_name",
        "'-' AS target_accession",
        "query_name",
        "coalesce(accession, '-') AS query_accession",
        f"{_evalue('full_score')} AS full_evalue",
        "full_score",
        "full_bias",
        f"{_evalue('dom_score')} AS dom_evalue",
        "dom_score",
        "dom_bias",
        "exp_dom",
        "n_domains AS reg",
        "0 AS clu",
        "0 AS ov",
        "n_domains AS env",
        "n_domains AS dom",
        "n_trusted AS rep",
        "n_trusted AS inc",
        "'-' AS description",
    )


def _evalue(score_column: str) -> str:
    """Build the E-value SQL expression from the profile's calibrated Gumbel tail, or else the bound 2**-score."""
    tail_probability = (
        f"IF(slope > 0, -expm1(-exp(-slope * ({score_column} - mu))), NULL)"
    )
    return (
        f"n_searched * coalesce({tail_probability}, least(pow(2, -{score_column}), 1))"
    )
