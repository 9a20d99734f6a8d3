"""Remove genomes from an output folder, e.g. when they are contaminated or no longer in the collection.

To support batch processing, a run retains the files of genomes that are not in its input. Those genomes therefore
remain visible to consumers of the folder's per-genome tables until they are withdrawn.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.plans.gene_calls import calling_stage, catalog_stage
from nearloci.plans.hit_search import conversion_stage, list_search_stages
from nearloci.workspace import materialize

_REPORT_SCHEMA = "genome string, file_name string, owner string, n_bytes long"


def withdraw_genomes(genomes: DataFrame, output: str) -> DataFrame:
    """Retire the files and stored rows of each listed ``genome``, across all stages and libraries.

    The genomes are marked incomplete, so a later run that includes them reprocesses them. Null, duplicate and unknown
    names are ignored, and an interrupted call can be safely retried. Output left by an interrupted run is also
    retired. Summaries and gene maps still include the genomes until their analysis is rerun.

    Returns:
        The ``genome``, ``file_name``, ``owner`` and ``n_bytes`` of every file that belonged to the listed genomes.
    """
    return _withdraw(_names(genomes), output, "left_semi")


def withdraw_absent(current_genomes: DataFrame, output: str) -> DataFrame:
    """Apply :func:`withdraw_genomes` to all but ``current_genomes``. Empty input is rejected as a likely mistake."""
    current_genomes = _names(current_genomes)
    if current_genomes.isEmpty():
        raise ValueError("No genome is present, so all would be withdrawn.")
    return _withdraw(current_genomes, output, "left_anti")


def _names(genomes: DataFrame) -> DataFrame:
    return materialize(genomes.select("genome").dropna().distinct())


def _withdraw(genomes: DataFrame, output: str, join_type: str) -> DataFrame:
    """Withdraw hits before genes, so that an interruption never leaves a hit table without its ORF table."""
    spark = genomes.sparkSession
    other_stages = (
        factory(spark, output)
        for factory in (conversion_stage, calling_stage, catalog_stage)
    )
    reports = [spark.createDataFrame([], _REPORT_SCHEMA)]
    for stage in (*list_search_stages(spark, output), *other_stages):
        if (
            files := stage.withdraw(lambda df: df.join(genomes, "genome", join_type))
        ) is not None:
            reports.append(
                files.select(
                    "genome", "file_name", F.lit(f"stages/{stage.name}"), "n_bytes"
                )
            )
    return reduce(DataFrame.union, reports)
