"""Profile-based multiple sequence alignment, used for operon phylogenies and for building family profiles.

Sequences are aligned only to their profile, never to each other. Each profile's distinct sequences are split into
bounded-size blocks, so a large family is spread across many tasks and the profile is sent only once per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.functions.sequences import normalize_residues
from nearloci.kernels.alignments import best_local_alignments, best_ungapped_scores
from nearloci.kernels.arrays import RESIDUES, encode, concat_ranges
from nearloci.kernels.sets import distinct_kmers
from nearloci.operators.annotate import annotate_by_operon
from nearloci.operators.families import FAMILY_KEYS, KMER_LENGTH
from nearloci.operators.gapped import with_transitions
from nearloci.operators.joins import join_aggregate, join_ranges, prefilter_by_keys
from nearloci.operators.named_operons import operon_completeness, operon_members
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.ranking import first_per_group
from nearloci.schemas import PROTEIN_KEY, SCAFFOLD_KEY
from nearloci.session import task_count
from nearloci.sources.profiles import MILLIBITS, DEFAULT_TRANSITIONS
from nearloci.workspace import materialize

BLOCK_RESIDUES = 100_000
# Total pseudocount (in sequences) added at each position of a new profile, spread uniformly over the residues.
PRIOR_SEQUENCES = 1.0

OPERON_COPY_KEYS = ["operon_name", *SCAFFOLD_KEY, "first_id"]


class _SequenceBlock:
    """A single block row, with its ``sequences`` encoded into one contiguous array."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.sequences = row["sequences"].flatten()
        self.plain = pc.replace_substring_regex(self.sequences, r"[^\x00-\x7F]", "?")
        codes, starts, self.lengths = encode(self.plain, RESIDUES)
        self.codes, self.starts = (
            codes[concat_ranges(starts, self.lengths)],
            np.cumsum(self.lengths) - self.lengths,
        )

    def matrix(self, column: str) -> np.ndarray:
        by_position = self.row[column].flatten()
        return (
            by_position.flatten()
            .to_numpy()
            .reshape(len(by_position), -1)
            .astype(np.int64)
        )

    def match_scores(self) -> np.ndarray:
        return np.pad(self.matrix("scores"), ((0, 0), (0, 1)))

    def paths(self) -> np.ndarray:
        return best_local_alignments(
            self.codes, self.lengths, self.match_scores(), self.matrix("transitions")
        )[1]


def _group_into_blocks(sequences: DataFrame) -> DataFrame:
    """Group the distinct, non-empty ``sequences`` of each ``query_name`` into blocks, with its ``median_length``."""
    distinct = materialize(
        sequences.where("residues != ''").select("query_name", "residues").distinct()
    )
    sizes = distinct.groupBy("query_name").agg(
        F.ceil(F.sum(F.length("residues")) / BLOCK_RESIDUES).alias("n_blocks"),
        F.median(F.length("residues")).alias("median_length"),
    )
    block = F.pmod(F.xxhash64("residues"), "n_blocks").alias("block")
    grouped = join_aggregate(distinct, sizes, ["query_name"]).groupBy(
        "query_name", "median_length", block
    )
    return materialize(
        grouped.agg(F.sort_array(F.collect_list("residues")).alias("sequences"))
    )


def _map_blocks(
    blocks: DataFrame, func: Callable[[_SequenceBlock], dict], columns: str
) -> DataFrame:
    """Apply ``func`` to each block, returning ``query_name`` and the output ``columns`` (a DDL schema string)."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            result = pa.record_batch(func(_SequenceBlock(row)))
            yield result.add_column(
                0, "query_name", pa.repeat(row["query_name"][0], len(result))
            )

    repartitioned = blocks.repartition(
        task_count(blocks.sparkSession), "query_name", "block"
    )
    return repartitioned.mapInArrow(process_batches, f"query_name string, {columns}")


def align_operons(
    hits: DataFrame,
    calls: DataFrame,
    profiles: DataFrame,
    metadata: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Build an ``alignment`` row for each cluster with at least half of an operon's genes (counted in ``n_genes``).

    Each row concatenates one segment per gene, ordered by name, with one character per position of the gene's first
    profile: the aligned residue from the best domain of the cluster's top-scoring protein, or ``-``. Genes without a
    profile in the library are ignored. A gene that is absent, has no residues or has unparsable transitions is all gaps.
    ``calls`` are materialized gene calls with ``record_no`` and ``residues``; each protein's first record is used.
    """
    members = operon_members(metadata).withColumn("query_name", F.col("hmm_name"))
    models = materialize(
        with_transitions(profiles.join(members, "query_name", "left_semi")).drop("text")
    )
    members = materialize(members.join(models, "query_name", "left_semi"))
    genes = members.groupBy("operon_name", F.expr("gene AS gene_name")).agg(
        F.min("query_name").alias("query_name")
    )
    genes = genes.join(models.select("query_name", "n_positions"), "query_name")

    hit_keys = hits.join(members, "query_name", "left_semi").selectExpr(
        "genome", "target_name AS protein"
    )
    calls = materialize(
        first_per_group(
            calls.join(hit_keys, PROTEIN_KEY, "left_semi"), PROTEIN_KEY, ["record_no"]
        )
    )
    copies = materialize(
        operon_completeness(hits, calls, members, threshold).where(
            "2 * n_found >= n_expected"
        )
    )
    cluster_hits = join_ranges(
        annotate_by_operon(hits, calls, members), copies, OPERON_COPY_KEYS[:-1]
    )
    best_hits = first_per_group(
        cluster_hits,
        [*OPERON_COPY_KEYS, "gene_name"],
        [F.desc("full_score"), "protein"],
    )
    best_proteins = best_hits.select(*OPERON_COPY_KEYS, "gene_name", "protein").join(
        calls, PROTEIN_KEY
    )
    gene_sequences = materialize(
        copies.join(genes, "operon_name")
        .join(best_proteins, [*OPERON_COPY_KEYS, "gene_name"], "left")
        .select(
            *OPERON_COPY_KEYS,
            "n_found",
            "gene_name",
            "query_name",
            "n_positions",
            "residues",
        )
        .withColumn("residues", normalize_residues("residues"))
    )

    def align(block: _SequenceBlock) -> dict:
        rows = zip(block.sequences.to_pylist(), block.paths().tolist())
        return {
            "residues": block.sequences,
            "aligned": [
                "".join(map(f"{seq}-".__getitem__, path)) for seq, path in rows
            ],
        }

    blocks = _group_into_blocks(gene_sequences).join(
        models.where("size(unreadable) = 0"), "query_name"
    )
    aligned_sequences = _map_blocks(blocks, align, "residues string, aligned string")
    aligned_genes = gene_sequences.join(
        aligned_sequences, ["query_name", "residues"], "left"
    )
    segment_sql = (
        "struct(gene_name, coalesce(aligned, repeat('-', n_positions)) AS part)"
    )
    alignment = F.expr(
        f"array_join(sort_array(collect_list({segment_sql})).part, '') AS alignment"
    )
    return aligned_genes.groupBy(*OPERON_COPY_KEYS, F.expr("n_found AS n_genes")).agg(
        alignment
    )


def build_profiles(
    families: DataFrame, proteins: DataFrame, min_members: int = 5, n_rounds: int = 2
) -> DataFrame:
    """Build a profile and score cutoff for each family with at least ``min_members`` members.

    Each profile is seeded from the member that shares the most k-mers with the others. Each round runs a gapped
    alignment of the family's distinct sequences to the profile, then re-estimates it from the aligned residues.

    Returns:
        The family columns, a whitespace-free ``query_name``, ``scores`` in millibits by position and residue, and
        ``min_score``, the cutoff in bits that best separates ungapped scores of members and their reversed sequences.
    """
    query_name = F.concat_ws("|", *map(F.url_encode, FAMILY_KEYS)).alias("query_name")
    members = materialize(
        families.where(F.col("family_size") >= min_members).select("*", query_name)
    )
    sequences = members.join(
        prefilter_by_keys(proteins, members, PROTEIN_KEY), PROTEIN_KEY
    )
    blocks = _group_into_blocks(
        sequences.withColumn("residues", normalize_residues("residues"))
    )

    def count_residues(block: _SequenceBlock) -> dict:
        paths = block.paths()
        rows, positions = np.nonzero(paths >= 0)
        counts = np.zeros((paths.shape[1], len(RESIDUES) + 1), np.int64)
        np.add.at(
            counts,
            (positions, block.codes[block.starts[rows] + paths[rows, positions]]),
            1,
        )
        return {"pos": np.arange(len(counts)), "counts": list(counts[:, :-1])}

    profiles = _estimate_scores(_seed_counts(blocks))
    transition_scores = F.lit(
        [round(-MILLIBITS * cost / np.log(2)) for cost in DEFAULT_TRANSITIONS]
    )
    for _ in range(n_rounds):
        models = profiles.withColumn(
            "transitions", F.array_repeat(transition_scores, F.size("scores"))
        )
        profiles = _estimate_scores(
            _map_blocks(
                blocks.join(models, "query_name"),
                count_residues,
                "pos long, counts array<long>",
            )
        )
    family_info = members.select(*FAMILY_KEYS, "family_size", "query_name").distinct()
    return family_info.join(profiles, "query_name").join(
        _estimate_cutoffs(blocks.join(profiles, "query_name")), "query_name"
    )


def _seed_counts(blocks: DataFrame) -> DataFrame:
    """One-hot encode each family's most central sequence, chosen among those of at least half the median length."""

    def find_most_central(block: _SequenceBlock) -> dict:
        kmers = distinct_kmers(block.plain, KMER_LENGTH)
        _, kmer_ids, counts = np.unique(
            kmers.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        centrality = np.bincount(
            kmers.value_parent_indices().to_numpy(), counts[kmer_ids] - 1, len(kmers)
        ) / len(kmers)
        centrality[2 * block.lengths < block.row["median_length"][0].as_py()] = -1
        return {
            "centrality": [centrality.max()],
            "residues": block.plain.take([centrality.argmax()]),
        }

    candidates = _map_blocks(
        blocks, find_most_central, "centrality double, residues string"
    )
    seeds = candidates.groupBy("query_name").agg(
        F.expr("max(struct(centrality, residues)).residues AS residues")
    )
    seed_residues = seeds.selectExpr("query_name", "posexplode(split(residues, ''))")
    return seed_residues.withColumn(
        "counts", F.expr(f"transform(split('{RESIDUES}', ''), one -> int(one = col))")
    )


def _estimate_scores(counts: DataFrame) -> DataFrame:
    """Compute log-odds ``scores`` from the summed residue ``counts`` at each position."""
    alphabet_size = len(RESIDUES)
    totals = counts.groupBy("query_name", "pos").agg(
        F.expr(
            f"array({', '.join(f'sum(counts[{i}])' for i in range(alphabet_size))}) AS counts"
        ),
        F.expr("sum(aggregate(counts, 0L, (total, count) -> total + count)) AS total"),
    )
    odds = (
        f"({alphabet_size} * count + {PRIOR_SEQUENCES}D) / (total + {PRIOR_SEQUENCES}D)"
    )
    scored = totals.selectExpr(
        "*",
        f"transform(counts, count -> int(rint({MILLIBITS} * log2({odds})))) AS scores",
    )
    ordered_scores = F.expr(
        "sort_array(collect_list(struct(pos, scores))).scores AS scores"
    )
    return materialize(scored.groupBy("query_name").agg(ordered_scores))


def _estimate_cutoffs(blocks: DataFrame) -> DataFrame:
    """Find the midpoint of the score gap (in 0.1-bit bins) that best separates members from reversed decoys."""

    def score(block: _SequenceBlock) -> dict:
        forward = best_ungapped_scores(block.codes, block.lengths, block.match_scores())
        reverse = best_ungapped_scores(
            block.codes[::-1], block.lengths[::-1], block.match_scores()
        )
        return {
            "tenths": np.concatenate([forward, reverse]) // 100,
            "vote": np.repeat([1, -1], len(forward)),
        }

    score_window = Window.partitionBy("query_name").orderBy(F.desc("tenths"))
    histogram = (
        _map_blocks(blocks, score, "tenths long, vote long")
        .groupBy("query_name", "tenths")
        .sum("vote")
    )
    gap_end = F.coalesce(F.lead("tenths").over(score_window) + 1, "tenths")
    # Subtract half a millibit so the cutoff never ties with a score.
    cutoff = ((F.col("tenths") + gap_end) / 20 - 0.5 / MILLIBITS).alias("min_score")
    candidates = histogram.select(
        "query_name", F.sum("sum(vote)").over(score_window).alias("margin"), cutoff
    )
    return first_per_group(
        candidates, ["query_name"], [F.desc("margin"), "min_score"]
    ).drop("margin")


def explode_profile_scores(profiles: DataFrame) -> DataFrame:
    """Explode the ``scores`` of built profiles into one ``score`` row per ``pos`` (1-based) and ``residue``."""
    passthrough = profiles.drop("scores").columns
    return (
        profiles.selectExpr(*passthrough, "posexplode(scores) AS (place, by_residue)")
        .selectExpr(
            *passthrough,
            "place + 1 AS pos",
            "posexplode(by_residue) AS (letter, score)",
        )
        .selectExpr(
            *passthrough,
            "pos",
            f"substr('{RESIDUES}', letter + 1, 1) AS residue",
            "score",
        )
    )
