"""A self-training gene caller that fits a separate model to each genome.

It follows the approach of Hyatt et al. (BMC Bioinformatics 11:119, 2010): call genes, train a genome-specific
model on those calls, and call again. The model covers codon usage, start codon usage, the bases upstream of
the start codon and ribosome-binding site usage.
"""

from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.kernels import gene_model
from nearloci.operators.genes import MIN_ORF_BASES, TILE_GENES, GeneCalls, call_by_tile
from nearloci.operators.tiles import Tiles, split_into_tiles
from nearloci.workspace import materialize


def _join_model_counts(tiles: DataFrame, models: DataFrame | None) -> DataFrame:
    if models is None:
        return tiles.withColumn(
            "counts", F.array_repeat(F.lit(0.0), gene_model.N_COUNTS)
        )
    return tiles.join(models, "genome").select(*tiles.columns, "counts")


def train_gene_models(materialized_tiles: Tiles, n_passes: int) -> DataFrame:
    """Train the model ``counts`` for each ``genome``. The first pass assumes only that genes have no internal stop codon.

    Features are counted per tile and then summed, so training runs in parallel for a genome of any size.
    """
    tiles = materialized_tiles.whole.union(materialized_tiles.pieces)
    total_counts = vector_to_array(
        Summarizer.sum(array_to_vector(F.col("counts")))
    ).alias("counts")
    models = None
    for _ in range(n_passes):
        tile_counts = _join_model_counts(tiles, models).mapInArrow(
            gene_model.count_gene_features, "genome string, counts array<double>"
        )
        models = materialize(tile_counts.groupBy("genome").agg(total_counts))
    return models


def call_self_trained(
    records: DataFrame, min_bases: int = MIN_ORF_BASES, n_passes: int = 3
) -> GeneCalls:
    """Compute :func:`self_trained_genes` from one scan of the DNA records; each pass reuses the materialized tiles."""
    materialized_tiles = split_into_tiles(records).stored()
    models = train_gene_models(materialized_tiles, n_passes)
    kernel = partial(gene_model.call_genes, min_bases=min_bases)
    schema = f"{TILE_GENES}, residues string, has_start boolean, has_stop boolean, score double"
    genes = call_by_tile(
        materialized_tiles,
        lambda tiles: _join_model_counts(tiles, models).mapInArrow(kernel, schema),
    )
    output_exprs = {
        "residues": "IF(has_start, 'M' || substr(residues, 2), residues)",
        "partial_left": "NOT IF(strand = 1, has_start, has_stop)",
        "partial_right": "NOT IF(strand = 1, has_stop, has_start)",
    }
    return GeneCalls(
        genes.withColumns({name: F.expr(sql) for name, sql in output_exprs.items()}),
        materialized_tiles.rows,
    )


def self_trained_genes(
    scaffolds: DataFrame, min_bases: int = MIN_ORF_BASES, n_passes: int = 3
) -> DataFrame:
    """Call genes with minimal overlap, each with its best start codon (ATG, GTG or TTG) and a ``score`` in bits.

    A gene may extend past the edge of its scaffold, in which case ``has_start`` or ``has_stop`` is false, and
    ``partial_left`` or ``partial_right`` is true. No gene spans an ambiguous base. Every genome is trained for the
    same ``n_passes`` over all its DNA, so that its genes don't depend on how quickly other genomes converge.
    """
    return call_self_trained(scaffolds, min_bases, n_passes).genes


def orfs_with_coding_evidence(
    scaffolds: DataFrame, min_bases: int = MIN_ORF_BASES, n_passes: int = 1
) -> DataFrame:
    """Return six-frame ORFs with their ``shadowed`` fraction, and ``coding_bits`` after ``n_passes`` of training."""
    materialized_tiles = split_into_tiles(scaffolds).stored()
    models = train_gene_models(materialized_tiles, n_passes)
    kernel = partial(gene_model.compute_orf_features, min_bases=min_bases)
    schema = f"{TILE_GENES}, coding_bits double, shadowed double"
    return call_by_tile(
        materialized_tiles,
        lambda tiles: _join_model_counts(tiles, models).mapInArrow(kernel, schema),
    )
