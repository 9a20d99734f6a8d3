"""Read TSV tables, resolving columns by name from each file's header.

Spark's CSV reader applies an explicit schema by position, which would misalign files with different
column orders. Fields are neither quoted nor trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.functions.names import genome_from_result_path, is_result_file
from nearloci.functions.text import prevent_inlining, parse_field, remove_suffix
from nearloci.schemas import HIT_FIELDS, ORFS, PROFILE_METADATA, TSV_COLUMN_NAMES
from nearloci.sources.files import TextFiles
from nearloci.sources.named_files import read_lines
from nearloci.workspace import SharedPath, materialize

ORF_TABLE_SUFFIX = "_orf_summary.tsv"
HIT_TABLE_EXTENSION = ".cleaned.tsv"


def header_line(columns: Sequence[str]) -> str:
    return "\t".join(TSV_COLUMN_NAMES.get(name, name) for name in columns)


def read_tsv(files: TextFiles, schema: StructType, *extra_cols: Column) -> DataFrame:
    """Parse each non-empty line after the header into ``file_path``, ``extra_cols`` and the ``schema`` columns.

    Missing columns, empty fields and malformed numbers become null. Columns not in the schema are ignored.
    """
    lines = files.lines(*extra_cols, _column_positions(F.col("first_line"), schema))
    return _parse_lines(lines.where("line_no > 1").drop("line_no"), schema)


def read_merged_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one table from a file or a folder of part files sharing a single header, parsing as in :func:`read_tsv`.

    Line numbers are not needed, so the table is scanned directly regardless of size. Duplicate headers are skipped.
    """
    parts = (
        name for name in SharedPath(spark, path).children() if name.startswith("part-")
    )
    first_part = min((f"{path}/{name}" for name in parts), default=path)
    header_row = (
        spark.read.text(first_part, lineSep="\n")
        .where("_metadata.file_block_start = 0")
        .first()
    )
    header = F.lit(header_row["value"] if header_row else "")
    lines = spark.read.text(path, lineSep="\n").where(F.col("value") != header)
    return _parse_lines(
        lines.select(F.col("value").alias("line"), _column_positions(header, schema)),
        schema,
    )


def _column_positions(header: Column, schema: StructType) -> Column:
    names = F.split(remove_suffix(header, "\r"), "\t")
    expected_names = header_line(schema.names).split("\t")
    return (
        F.array(*(F.array_position(names, name) for name in expected_names))
        .cast("array<int>")
        .alias("_places")
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    fields = prevent_inlining(F.split(remove_suffix("line", "\r"), "\t"))
    df = lines.where(r"line NOT IN ('', '\r')").withColumn("_fields", fields)
    typed_cols = {
        field.name: parse_field(
            F.expr(f"get(_fields, _places[{index}] - 1)"), field.dataType
        )
        for index, field in enumerate(schema)
    }
    return df.withColumns(typed_cols).drop("_places", "_fields", "line")


def is_exchange_table() -> Column:
    """Check whether ``file_path`` matches the naming pattern of a genome's ORF table or hit table."""
    return F.endswith("file_path", F.lit(ORF_TABLE_SUFFIX)) | is_result_file(
        "file_path", HIT_TABLE_EXTENSION
    )


def read_orf_tables(files: TextFiles) -> DataFrame:
    """Read all ``*_orf_summary.tsv`` files into one ORF table, keeping each row's source ``file_path``."""
    return read_tsv(files.where(F.endswith("file_path", F.lit(ORF_TABLE_SUFFIX))), ORFS)


def read_hit_tables(files: TextFiles) -> DataFrame:
    """Read all ``STEM_cleaned_LIBRARY.cleaned.tsv`` files into one hit table, taking the genome from the file name."""
    genome = genome_from_result_path("file_path", HIT_TABLE_EXTENSION).alias("genome")
    return read_tsv(
        files.where(is_result_file("file_path", HIT_TABLE_EXTENSION)),
        HIT_FIELDS,
        genome,
    ).drop("file_path")


def read_metadata(files: TextFiles) -> DataFrame:
    """Read the manually curated table of ``hmm_name``, ``gene``, ``color`` and optional ``operon_name``.

    The result is materialized so that the planner has accurate size statistics for this small table.
    """
    return materialize(read_tsv(files, PROFILE_METADATA).drop("file_path"))


def read_exported_tsv(
    file_names: DataFrame, folder: str, schema: StructType
) -> DataFrame:
    """Read files that the TSV sink wrote with ``schema``, including each row's ``file_name``."""
    df = (
        read_lines(file_names, folder)
        .where("line_no > 1")
        .withColumn("fields", F.split("line_text", "\t"))
    )
    cast_exprs = (
        f"CAST(nullif(fields[{index}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(schema)
    )
    return df.selectExpr("file_name", *cast_exprs)
