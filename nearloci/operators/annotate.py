"""Annotate hits with genomic coordinates and gene names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import has_ordinal, extract_ordinal, extract_scaffold
from nearloci.operators.joins import prefilter_by_keys
from nearloci.operators.ordered import add_row_numbers, sort_with_salt
from nearloci.schemas import (
    ANNOTATED_COLUMNS,
    GENOMIC_ORDER,
    HIT_KEY,
    ORFS,
    PROTEIN_KEY,
    SCAFFOLD_KEY,
    SCORE_COLUMNS,
)
from nearloci.session import estimate_source_bytes
from nearloci.workspace import materialize

# Up to this size, shuffling the whole ORF table is cheaper than prefiltering it by join key.
MAX_SHUFFLED_ORF_BYTES = 16 << 20


def project_hits(hits: DataFrame) -> DataFrame:
    """Select the hit columns used by the analysis. The protein column may be ``target_name`` or ``protein``."""
    return hits.withColumnRenamed("target_name", "protein").select(
        *HIT_KEY, *SCORE_COLUMNS
    )


def project_metadata(metadata: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the profile metadata columns, renamed to match the output schema."""
    return metadata.selectExpr(
        "hmm_name AS query_name", "gene AS gene_name", "color", *extra_cols
    )


def split_protein_name(rows: DataFrame) -> DataFrame:
    """Add ``scaffold`` and ``protein_id``, dropping the rows that :func:`find_malformed_names` returns."""
    # Avoid a filter: Spark would propagate it to every table joined on protein and evaluate it on all their rows.
    parts = F.struct(
        extract_scaffold("protein").alias("scaffold"),
        extract_ordinal("protein").alias("protein_id"),
    )
    return rows.select("*", F.inline(F.when(has_ordinal("protein"), F.array(parts))))


def scaffolds_with_hits(hits: DataFrame) -> DataFrame:
    return split_protein_name(project_hits(hits)).select(*SCAFFOLD_KEY).distinct()


def find_malformed_names(hits: DataFrame) -> DataFrame:
    """Return hits that cannot be located because the protein name does not match ``<scaffold>_<ordinal>``."""
    return project_hits(hits).where(~F.coalesce(has_ordinal("protein"), F.lit(False)))


def join_orfs(hits: DataFrame, orfs: DataFrame) -> DataFrame:
    """Inner-join hits to their ORF coordinates. Unmatched hits are dropped; duplicate ORFs produce extra rows.

    Most ORFs have no hit, so a large ORF table is prefiltered at the scan, which requires materializing the hits.
    """
    orfs = orfs.select(*ORFS.names)
    if (
        not (hits.isStreaming or orfs.isStreaming)
        and (estimate_source_bytes(orfs) or 0) > MAX_SHUFFLED_ORF_BYTES
    ):
        hits = materialize(hits)
        orfs = prefilter_by_keys(orfs, hits, PROTEIN_KEY)
    return hits.join(orfs, PROTEIN_KEY)


def join_metadata(
    hits: DataFrame, metadata: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add gene name and colour. Profiles without metadata are dropped; a profile listed twice produces two rows."""
    return hits.join(project_metadata(metadata, extra_cols), "query_name")


def annotate_hits(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per hit, matching ORF and matching metadata row, with the metadata's ``extra_cols`` first.

    Hits without profile metadata, often the majority, are dropped before the large ORF join.
    Spark broadcasts the metadata if its measured size allows, and splits skewed keys otherwise.
    """
    hits_with_metadata = project_hits(hits).join(
        project_metadata(metadata), "query_name", "left_semi"
    )
    located_hits = split_protein_name(join_orfs(hits_with_metadata, orfs))
    return join_metadata(located_hits, metadata, extra_cols).select(
        *extra_cols, *ANNOTATED_COLUMNS
    )


def annotate_by_operon(
    hits: DataFrame, orfs: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Annotate hits whose profile belongs to an operon, once per ``operon_name``."""
    return annotate_hits(
        hits, orfs, metadata.where("operon_name IS NOT NULL"), ["operon_name"]
    )


def sort_in_genomic_order(annotated: DataFrame) -> DataFrame:
    """Sort by genome, scaffold and ordinal, with ties broken by all remaining columns."""
    return sort_with_salt(annotated, GENOMIC_ORDER)


def number_in_genomic_order(annotated: DataFrame) -> DataFrame:
    """Prepend a ``row_no`` column that numbers the rows in genomic order."""
    return add_row_numbers(sort_in_genomic_order(annotated), "row_no").select(
        "row_no", *annotated.columns
    )
