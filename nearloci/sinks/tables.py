"""Parquet writer for result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nearloci.operators.ordered import sort_with_salt
from nearloci.sinks.manifests import staged_overwrite
from nearloci.workspace import read_exact_parquet


def write_table(rows: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Write a result table, replacing any previous run's output, and return it as read back from storage.

    With ``sort_by``, files and row groups cover disjoint ranges of those columns, which enables
    data skipping for filters on the first sort column.
    """
    ordered = sort_with_salt(rows, sort_by) if sort_by else rows
    with staged_overwrite(rows.sparkSession, path) as target:
        ordered.write.parquet(target)
    return read_exact_parquet(rows.sparkSession, path, rows.schema)
