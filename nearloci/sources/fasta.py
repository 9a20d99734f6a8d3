"""Parsers for DNA and protein FASTA files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import (
    HEADER_SEPARATOR,
    genome_from_path,
    split_orf_header,
)
from nearloci.functions.text import prevent_inlining, first_word, rtrim_space
from nearloci.schemas import COORDINATE_COLUMNS, SCAFFOLD_KEY
from nearloci.sources.files import TextFiles


def genome_label() -> Column:
    return genome_from_path("file_path").alias("genome")


def latest_per_genome(files: TextFiles) -> DataFrame:
    """Return ``genome``, ``arrived_at`` and ``file_path`` for each genome's latest file."""
    return files.latest(genome_label())


def filter_latest_fasta(files: TextFiles) -> TextFiles:
    """Keep only the most recently delivered file for each genome."""
    return files.only(latest_per_genome(files))


def parse_fasta_sections(files: TextFiles, mark_repeats: bool = False) -> DataFrame:
    """Parse like :func:`parse_fasta_records`, but include the text before a file's first record as record 0."""
    lines = F.split("section", "\n")
    sequence_lines = F.transform(
        lines, lambda line, index: F.when(index > 0, rtrim_space(line))
    )
    return files.sections(">", genome_label(), mark_repeats=mark_repeats).select(
        "file_path",
        "genome",
        F.col("section_no").alias("record_no"),
        rtrim_space(F.substring_index("section", "\n", 1)).alias("header"),
        F.concat_ws("", sequence_lines).alias("sequence"),
        *(["is_repeat"] if mark_repeats else []),
    )


def parse_fasta_records(files: TextFiles) -> DataFrame:
    """Return one row per record with ``file_path``, ``genome``, ``record_no``, ``header`` and ``sequence``.

    Line width, blank lines, CRLF and trailing whitespace do not affect the result. Case is preserved.
    """
    return parse_fasta_sections(files).where("record_no > 0")


def dna_records(files: TextFiles) -> DataFrame:
    """Parse one file per genome into ``genome``, ``scaffold``, ``record_no`` and ``bases`` in a single scan.

    The scaffold name is the first word of the header. A record whose name is missing or duplicates an earlier one
    gets a ``rejection`` struct with its record number, file path, header and reason (``unnamed`` or ``repeated``).
    """
    records = parse_fasta_sections(files, mark_repeats=True).where("record_no > 0")
    records = records.withColumn("scaffold", first_word("header"))
    details = "struct(record_no, file_path, header, IF(scaffold = '', 'unnamed', 'repeated') AS reason)"
    rejection = f"IF(scaffold = '' OR is_repeat, {details}, NULL) AS rejection"
    return records.selectExpr(
        *SCAFFOLD_KEY, "record_no", "sequence AS bases", rejection
    )


def scaffolds(records: DataFrame) -> DataFrame:
    """Return the valid records from :func:`dna_records`."""
    return records.where("rejection IS NULL").drop("rejection")


def rejected_scaffolds(records: DataFrame) -> DataFrame:
    """Return ``genome`` and the rejection fields for each record rejected by :func:`dna_records`."""
    return records.where("rejection IS NOT NULL").select("genome", "rejection.*")


def parse_gene_calls(records: DataFrame) -> DataFrame:
    """Parse a gene caller's protein records, extracting the header coordinates into columns."""
    calls = records.withColumn(
        "call", prevent_inlining(split_orf_header("header"))
    ).where("call IS NOT NULL")
    return calls.selectExpr("genome", "record_no", "call.*", "sequence AS residues")


def parse_raw_gene_calls(records: DataFrame) -> DataFrame:
    """Return ``genome``, ``record_no``, and the name and coordinates of :func:`parse_gene_calls` as raw strings."""
    fields = F.split("header", HEADER_SEPARATOR)
    raw_columns = (
        fields[index].alias(name)
        for index, name in enumerate(["protein", *COORDINATE_COLUMNS])
    )
    return records.where(split_orf_header("header").isNotNull()).select(
        "genome", "record_no", *raw_columns
    )


def invalid_gene_calls(records: DataFrame) -> DataFrame:
    """Return the protein records whose header cannot be parsed into a name, coordinates and strand."""
    return records.where(split_orf_header("header").isNull()).select(
        "file_path", "genome", "record_no", "header"
    )
