"""Split scaffolds into tiles so that very long ones can be processed in parallel."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import ascii_only, chunks, prevent_inlining
from nearloci.schemas import SCAFFOLD_KEY
from nearloci.session import repartition_by_source_size, task_count
from nearloci.workspace import materialize

TILE_KEYS = [*SCAFFOLD_KEY, "tile_no"]
TILE_COLUMNS = [*TILE_KEYS, "first_pos", "own_from", "own_to", "bases"]

MAX_WHOLE_BASES = 4_000_000
MARGIN_BASES = 20_000
MARGINS_PER_TILE = 30


def _six_frame_stop_pattern() -> str:
    """Build a regex that matches DNA with a stop or ambiguous codon in each of its six frames."""
    lookaheads = (
        f"(?=.{{{offset}}}(?:...)*?(?:{stop_codons}|(?![ACGT]{{3}})...))"
        for stop_codons in ("TAA|TAG|TGA", "TTA|CTA|TCA")
        for offset in range(3)
    )
    return "(?is)^" + "".join(lookaheads)


@dataclass(frozen=True)
class Tiles:
    """Unsplit scaffolds (``is_whole``), tiles of the long scaffolds, and records with a ``rejection``.

    A tile's ``bases`` begin at ``first_pos``. It owns the genes that start between ``own_from`` and ``own_to``.
    """

    rows: DataFrame

    @property
    def whole(self) -> DataFrame:
        return self.rows.where("is_whole").select(*TILE_COLUMNS)

    @property
    def pieces(self) -> DataFrame:
        """The tiles of the long scaffolds, repartitioned across the cluster."""
        return self._pieces().repartition(
            task_count(self.rows.sparkSession), *TILE_KEYS
        )

    def has_pieces(self) -> bool:
        return not self._pieces().isEmpty()

    def _pieces(self) -> DataFrame:
        return self.rows.where("NOT is_whole AND rejection IS NULL").select(
            *TILE_COLUMNS
        )

    def stored(self) -> "Tiles":
        """Materialize the tiles to avoid recomputing them on every pass."""
        return Tiles(materialize(repartition_by_source_size(self.rows)))


def split_into_tiles(scaffolds: DataFrame) -> Tiles:
    """Split very long scaffolds into tiles with a margin on each side, in the same scan that reads the others.

    A scaffold is split only where both margins terminate every reading frame, so a tile fully contains each ORF
    that it owns, regardless of length. Rows with a ``rejection`` are passed through with empty bases.
    """
    if "rejection" not in scaffolds.columns:
        scaffolds = scaffolds.withColumn(
            "rejection", F.lit(None).cast("struct<reason: string>")
        )
    bases = prevent_inlining(
        F.when(F.isnull("rejection"), F.col("bases")).otherwise("")
    )

    stop_pattern = _six_frame_stop_pattern()
    split_points_sql = f"""
        array_append(
            filter(sequence(0, array_size(margins) - 1, {MARGINS_PER_TILE}),
                   i -> i = 0 OR (margins[i - 1] RLIKE '{stop_pattern}' AND margins[i] RLIKE '{stop_pattern}')),
            array_size(margins))"""
    tiles_sql = f"""
        transform(slice(cuts, 2, array_size(cuts)), (next, i) -> struct(
            i AS tile_no,
            greatest(cuts[i] - 1, 0) * {MARGIN_BASES}L + 1 AS first_pos,
            cuts[i] * {MARGIN_BASES}L + 1 AS own_from,
            next * {MARGIN_BASES}L AS own_to,
            array_join(slice(margins, greatest(cuts[i], 1), next + 2 - greatest(cuts[i], 1)), '') AS bases))"""
    unsplit_sql = "struct(0 AS tile_no, 1L AS first_pos, 1L AS own_from, bigint(octet_length(bases)) AS own_to, bases)"
    return Tiles(
        scaffolds.select(*SCAFFOLD_KEY, "rejection", bases.alias("bases"))
        .withColumn("bases", ascii_only(F.col("bases")))
        .withColumn(
            "margins",
            F.when(
                F.octet_length("bases") > MAX_WHOLE_BASES, chunks("bases", MARGIN_BASES)
            ),
        )
        .selectExpr(
            "*",
            f"{split_points_sql} AS cuts",
            "margins IS NULL AND rejection IS NULL AS is_whole",
        )
        .selectExpr(
            *SCAFFOLD_KEY,
            f"inline(coalesce({tiles_sql}, array({unsplit_sql})))",
            "is_whole",
            "rejection",
        )
    )
