"""Gene calling, translation, and validation of external gene calls."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearloci.functions.names import extract_scaffold
from nearloci.functions.sequences import (
    normalize_residues,
    reverse_complement,
    translate_gene,
    strip_stop_symbol,
)
from nearloci.kernels import orfs as orf_kernels
from nearloci.operators.joins import join_aggregate
from nearloci.operators.ordered import add_running_aggregate
from nearloci.operators.regions import extract_regions
from nearloci.operators.tiles import TILE_KEYS, TILE_COLUMNS, Tiles, split_into_tiles
from nearloci.schemas import COORDINATE_COLUMNS, SCAFFOLD_KEY
from nearloci.session import temporary_conf
from nearloci.workspace import materialize

MIN_ORF_BASES = 90
# Arrow batch size limit for DNA sent to a Python worker, which holds several copies of each batch in memory.
BATCH_BYTES = 2 << 20

TILE_GENES = "genome string, scaffold string, tile_no int, rank bigint, start_pos bigint, end_pos bigint, strand int"


class GeneCalls(NamedTuple):
    """Result of one DNA scan: the called ``genes``, and ``rejected``, a materialized superset of rejected records."""

    genes: DataFrame
    rejected: DataFrame


def _materialize_calls(calls: DataFrame) -> DataFrame:
    """Materialize a gene caller's output with Arrow batches limited to ``BATCH_BYTES``."""
    with temporary_conf(
        calls.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    ):
        return materialize(calls)


def call_by_tile(
    tiles: Tiles,
    caller: Callable[[DataFrame], DataFrame],
    unsplit_calls: DataFrame | None = None,
) -> DataFrame:
    """Run a gene caller once per materialized tile and name the genes ``<scaffold>_<ordinal>``.

    ``caller`` maps tiles to rows whose leading columns match ``TILE_GENES``. Pass ``unsplit_calls`` to reuse existing
    calls for single-tile scaffolds, whose genes are named without a shuffle. Calls for multi-tile scaffolds are
    materialized, then their ordinals are offset by the number of genes in the preceding tiles.
    """
    genes = (
        caller(tiles.whole) if unsplit_calls is None else unsplit_calls
    ).selectExpr("0L AS n_before", "*")
    if tiles.has_pieces():
        split_calls = _materialize_calls(caller(tiles.pieces))
        offsets = add_running_aggregate(
            split_calls.groupBy(*TILE_KEYS).count(),
            SCAFFOLD_KEY,
            "tile_no",
            "sum",
            "count",
            "n_before",
        ).drop("count")
        genes = genes.unionByName(
            split_calls.join(offsets, TILE_KEYS).fillna({"n_before": 0})
        )
    return genes.selectExpr(
        *SCAFFOLD_KEY,
        "n_before + rank AS protein_id",
        "scaffold || '_' || (n_before + rank) AS protein",
        *genes.columns[genes.columns.index("start_pos") :],
    )


def call_six_frames(
    records: DataFrame,
    min_bases: int = MIN_ORF_BASES,
    sequences: Sequence[str] = ("residues",),
) -> GeneCalls:
    """Call ORFs as described in :func:`find_orfs`, scanning the DNA once and without shuffling it.

    A scaffold's ORFs are called by the task that reads it. Only rejected records and the tiles of very long scaffolds
    are deferred; they are materialized in the same table as those ORFs.
    """
    gene_schema = TILE_GENES + "".join(f", {name} string" for name in sequences)
    arrow_schema = to_arrow_schema(StructType.fromDDL(gene_schema))

    def call_orfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return orf_kernels.find_orfs(batches, min_bases, sequences)

    def call_or_defer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deferred = batch.filter(pc.invert(batch["is_whole"])).to_struct_array()
            for genes in call_orfs(
                [batch.select(TILE_COLUMNS).filter(batch["is_whole"])]
            ):
                yield genes.append_column("aside", pa.nulls(len(genes), deferred.type))
            if len(deferred):
                null_columns = {
                    field.name: pa.nulls(len(deferred), field.type)
                    for field in arrow_schema
                }
                yield pa.record_batch(null_columns | {"aside": deferred})

    tiles = split_into_tiles(records).rows
    results = _materialize_calls(
        tiles.mapInArrow(
            call_or_defer, f"{gene_schema}, aside {tiles.schema.simpleString()}"
        )
    )
    deferred = results.where("rank IS NULL").select("aside.*")
    unsplit_calls = results.where("rank IS NOT NULL").drop("aside")
    return GeneCalls(
        call_by_tile(
            Tiles(deferred),
            lambda df: df.mapInArrow(call_orfs, gene_schema),
            unsplit_calls,
        ),
        deferred,
    )


def find_orfs(
    scaffolds: DataFrame, min_bases: int = MIN_ORF_BASES, sequences: Sequence[str] = ()
) -> DataFrame:
    """Find open reading frames in all six frames, each from the first ATG after a break through its stop codon.

    A stop codon or a codon with a non-ACGT base breaks a frame. ORFs are numbered along their scaffold.
    ``sequences`` selects the optional columns ``residues`` (the translation), ``bases`` (the ORF on its coding
    strand) and ``upstream`` (the bases immediately before it).
    """
    return call_six_frames(scaffolds, min_bases, sequences).genes


def predict_genes(scaffolds: DataFrame, min_bases: int = MIN_ORF_BASES) -> DataFrame:
    """Return the six-frame ORFs with their translations."""
    return call_six_frames(scaffolds, min_bases).genes


def translate_orfs(orfs: DataFrame, scaffolds: DataFrame) -> DataFrame:
    """Add ``scaffold_length``, ``gene_bases`` and ``translation`` to materialized gene calls from any source.

    The sequences are null if the scaffold is unknown or the coordinates are out of range. The calls are joined to
    their scaffolds, which are scanned once; see :func:`~nearloci.operators.regions.extract_regions`.
    """
    region_columns = {
        "scaffold": extract_scaffold("protein"),
        "region_start": F.col("start_pos"),
        "region_end": F.col("end_pos"),
    }
    oriented_bases = F.when(
        F.col("strand") == -1, reverse_complement("bases")
    ).otherwise(F.col("bases"))
    gene_bases = F.when(
        F.expr("start_pos >= 1 AND end_pos <= scaffold_length"), oriented_bases
    ).alias("gene_bases")
    regions = extract_regions(orfs.withColumns(region_columns), scaffolds).select(
        *orfs.columns, "scaffold_length", gene_bases
    )
    return regions.withColumn("translation", translate_gene(F.col("gene_bases")))


def verify_gene_calls(
    calls: DataFrame, scaffolds: DataFrame, genomes: DataFrame
) -> DataFrame:
    """Check that the DNA of each call in ``genomes`` translates to the protein sequence supplied with it."""
    selected_calls = materialize(
        join_aggregate(
            calls, genomes.select("genome").distinct(), ["genome"], "left_semi"
        )
    )
    status = (
        F.when(F.col("scaffold_length").isNull(), "no_scaffold")
        .when(F.col("gene_bases").isNull(), "out_of_range")
        .when(
            strip_stop_symbol("translation") == normalize_residues("residues"), "same"
        )
        .otherwise("different")
    )
    translated = translate_orfs(selected_calls, scaffolds)
    return translated.select(
        "genome", "record_no", "protein", "gene_bases", status.alias("status")
    )


def stop_position() -> Column:
    """Return a gene's strand-aware stop coordinate, which gene callers agree on even when their starts differ."""
    return F.expr("IF(strand = 1, end_pos, start_pos)")


def compare_gene_calls(
    internal_calls: DataFrame, external_calls: DataFrame, genomes: DataFrame
) -> DataFrame:
    """For each of ``genomes`` with external calls, count how many of them the internal calls reproduce."""
    call_keys = [*SCAFFOLD_KEY, *COORDINATE_COLUMNS]
    external_calls = (
        external_calls.withColumn("scaffold", extract_scaffold("protein"))
        .select(*call_keys)
        .distinct()
    )
    all_calls = internal_calls.selectExpr(*call_keys, "true AS is_own").union(
        external_calls.selectExpr(*call_keys, "false AS is_own")
    )
    distinct_calls = all_calls.groupBy(*call_keys).agg(
        F.expr("max(is_own) AS is_own"), F.expr("NOT min(is_own) AS is_outside")
    )
    counts_by_stop = distinct_calls.groupBy(
        *SCAFFOLD_KEY, "strand", stop_position()
    ).agg(
        F.expr("count_if(is_own) AS n_own"),
        F.expr("count_if(is_outside) AS n_outside"),
        F.expr("count_if(is_own AND is_outside) AS n_exact"),
    )
    totals = counts_by_stop.groupBy("genome").agg(
        F.expr("sum(n_own) AS n_own"),
        F.expr("sum(n_outside) AS n_outside"),
        F.expr("sum(n_exact) AS n_exact"),
        F.expr("sum(IF(n_own > 0, n_outside, 0)) AS n_same_stop"),
        F.expr("sum(IF(n_outside = 0, n_own, 0)) AS n_own_only"),
    )
    comparison = totals.where("n_outside > 0").join(
        genomes.select("genome").distinct(), "genome", "left_semi"
    )
    return comparison.selectExpr("*", "n_same_stop / n_outside AS recall")
