"""Select the top-ranked row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearloci.operators.annotate import annotate_hits, project_hits
from nearloci.schemas import GENOMIC_ORDER, HIT_KEY, SCORE_COLUMNS

BEST_HIT_SCOPES = {
    "genome": ["genome", "query_name"],
    "scaffold": ["genome", "scaffold", "query_name"],
    "orf": ["genome", "protein"],
}


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per group. Spark keeps one per input partition before the shuffle, which limits skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def score_or_null() -> Column:
    """Return ``full_score`` with NaN replaced by null."""
    return F.expr("nanvl(full_score, NULL)")


def best_hits(annotated: DataFrame, scope: str) -> DataFrame:
    """Keep the top-scoring hit per profile and ``"genome"``, per profile and ``"scaffold"``, or per ``"orf"``.

    Null and NaN scores rank last, and ties are broken by genomic order.
    """
    if scope not in BEST_HIT_SCOPES:
        raise ValueError(
            f"The scope must be one of {sorted(BEST_HIT_SCOPES)}, not {scope!r}."
        )
    return first_per_group(
        annotated,
        BEST_HIT_SCOPES[scope],
        [score_or_null().desc_nulls_last(), *GENOMIC_ORDER],
    )


def annotate_best_hits(
    hits: DataFrame, orfs: DataFrame, metadata: DataFrame, scope: str
) -> DataFrame:
    """Annotate hits and select the :func:`best_hits`. Hits are deduplicated by best score before the ORF join."""
    deduplicated = first_per_group(
        project_hits(hits), HIT_KEY, [score_or_null().desc_nulls_last(), *SCORE_COLUMNS]
    )
    return best_hits(annotate_hits(deduplicated, orfs, metadata), scope)


def get_latest_hits(hits: DataFrame) -> DataFrame:
    """Return the latest version of each hit by search time, regardless of load order."""
    order_by = [
        "searched_at",
        "loaded_at",
        "full_score",
        "dom_score",
        "full_evalue",
        "dom_evalue",
    ]
    versions = hits.withColumnRenamed("target_name", "protein").select(
        *HIT_KEY, *SCORE_COLUMNS, "searched_at", "loaded_at"
    )
    return first_per_group(
        versions, HIT_KEY, [F.desc_nulls_last(name) for name in order_by]
    )
