"""Parsers for a profile search tool's space-aligned result files, named ``STEM_cleaned_LIBRARY.hmmtbl``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import (
    genome_from_result_path,
    is_result_file,
    library_from_result_path,
)
from nearloci.functions.text import DECIMAL, matches, split_aligned_fields, trim_space
from nearloci.schemas import HIT_FIELDS
from nearloci.sources.files import TextFiles

EXTENSION = ".hmmtbl"
COMPLETION_MARKER = "# [ok]"

# Four names, seven decimal numbers, seven counts and a free-text description.
_HIT_LINE_PATTERN = (
    rf"(?:\S++\s++){{4}}(?:{DECIMAL}\s++){{7}}(?:[0-9]{{1,9}}\s++){{7}}\S.*"
)


def _label_columns() -> list[Column]:
    return [
        genome_from_result_path("file_path", EXTENSION).alias("genome"),
        library_from_result_path("file_path", EXTENSION).alias("library"),
    ]


def latest_per_library(files: TextFiles) -> DataFrame:
    """Return ``arrived_at`` and ``file_path`` of the latest result file for each ``genome`` and ``library``."""
    return files.where(is_result_file("file_path", EXTENSION)).latest(*_label_columns())


def filter_latest_results(files: TextFiles) -> TextFiles:
    """Keep the latest result file for each genome and library, dropping files that don't match the naming pattern."""
    return files.only(latest_per_library(files))


def result_lines(files: TextFiles) -> DataFrame:
    """Return the trimmed, non-empty lines, with ``kind`` set to ``hit``, ``comment`` or ``invalid``."""
    lines = (
        files.lines(*_label_columns())
        .withColumn("line", trim_space("line"))
        .where("line != ''")
    )
    kind = F.when(F.startswith("line", F.lit("#")), "comment").when(
        matches("line", _HIT_LINE_PATTERN), "hit"
    )
    return lines.withColumn("kind", kind.otherwise("invalid"))


def parse_raw_hit_fields(lines: DataFrame) -> DataFrame:
    """Return ``file_path``, ``genome``, ``library``, ``line_no`` and the 19 raw string fields of each hit line."""
    split_lines = lines.where("kind = 'hit'").withColumn(
        "fields", split_aligned_fields("line", len(HIT_FIELDS))
    )
    fields = (
        f"fields[{index}] AS {name}" for index, name in enumerate(HIT_FIELDS.names)
    )
    return split_lines.selectExpr("file_path", "genome", "library", "line_no", *fields)


def parse_hits(lines: DataFrame) -> DataFrame:
    """Return ``genome``, ``library``, ``line_no`` and the 19 typed fields of each hit line."""
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in HIT_FIELDS
    )
    return parse_raw_hit_fields(lines).selectExpr(
        "genome", "library", "line_no", *cast_exprs
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    return lines.where("kind = 'invalid'").drop("kind")
