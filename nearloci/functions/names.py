"""Helpers for building and parsing file names, and for parsing protein names and gene-call headers."""

import re
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearloci.functions.text import matches, remove_suffix

# Naming conventions for genome files and the files derived from them.
GENOME_SUFFIX = "_genomic"
LIBRARY_SEPARATOR = "_cleaned_"
HEADER_SEPARATOR = " # "

# Limit to 18 digits so the value always fits in a 64-bit integer.
_DIGITS = "[0-9]{1,18}"


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def stem_from_path(path: Column | str) -> Column:
    """Strip a trailing ``.gz`` and then one extension from the file name. Derived files are named after this stem."""
    return F.regexp_replace(
        F.regexp_replace(file_name(path), r"\.gz\z", ""), r"\.[^.]*\z", ""
    )


def genome_from_path(path: Column | str) -> Column:
    """Extract the genome name from a FASTA path, e.g. ``GCF_1.2`` from ``batch/GCF_1.2_genomic.fna.gz``."""
    return F.substring_index(stem_from_path(path), GENOME_SUFFIX, 1)


def encode_file_name(key: Column | str, extension: str) -> Column:
    """Build a file name from any string, percent-encoding characters that are invalid or would hide the file."""
    name = F.concat(key, F.lit(extension))
    for char in "%/:\0\t\n\r":
        name = F.replace(name, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.regexp_replace(F.regexp_replace(name, r"\A\.", "%2E"), r"\A_", "%5F")


def decode_file_name(name: Column | str, extension: str) -> Column:
    """Recover the key from a file name built by :func:`encode_file_name`."""
    return remove_suffix(percent_decode(name), extension)


def percent_decode(text: Column | str) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def escape_name_part(name: str) -> str:
    """Escape an operon or library name for use in a file name, avoiding hidden files and name collisions."""
    reserved_pattern = r"\A[._]|\Ao(?=rf\Z)|_(?=filtered\Z)|c(?=leaned_)"
    return (
        re.sub(
            reserved_pattern,
            lambda match: f"%{ord(match[0]):02X}",
            quote(name, safe=" +"),
        )
        or "%"
    )


def is_result_file(path: Column | str, extension: str) -> Column:
    """Check whether a file is named ``STEM_cleaned_LIBRARY`` followed by ``extension``."""
    return F.rlike(file_name(path), F.lit(_result_file_pattern(extension)))


def genome_from_result_path(path: Column | str, extension: str) -> Column:
    stem = F.regexp_extract(file_name(path), _result_file_pattern(extension), 1)
    return F.substring_index(stem, GENOME_SUFFIX, 1)


def library_from_result_path(path: Column | str, extension: str) -> Column:
    return F.regexp_extract(file_name(path), _result_file_pattern(extension), 2)


def _result_file_pattern(extension: str) -> str:
    return rf"(?s)\A(.*){LIBRARY_SEPARATOR}(.*){re.escape(extension)}\z"


def has_ordinal(protein: str) -> Column:
    """Check whether a protein name has the form ``<scaffold>_<ordinal>``."""
    suffix = _last_part(protein)
    return matches(suffix, _DIGITS) & (
        F.octet_length(protein) > F.octet_length(suffix) + 1
    )


def extract_scaffold(protein: str) -> Column:
    """Return the protein name up to its last underscore, or the full name if it has no underscore."""
    # Slice by bytes to avoid counting characters.
    n_bytes = F.octet_length(protein) - F.octet_length(_last_part(protein)) - 1
    prefix = F.substring(F.col(protein).cast("binary"), 1, n_bytes).cast("string")
    return F.when(F.col(protein).contains("_"), prefix).otherwise(F.col(protein))


def extract_ordinal(protein: str) -> Column:
    """Extract the gene's ordinal on its scaffold. The name must satisfy :func:`has_ordinal`."""
    return _last_part(protein).try_cast("bigint")


def _last_part(protein: str) -> Column:
    return F.substring_index(protein, "_", -1)


def split_orf_header(header: Column | str) -> Column:
    """Parse ``protein # start # end # strand # ...`` into a struct, or return null if the header is malformed."""
    fields = F.split(header, HEADER_SEPARATOR, 5)
    protein, start, end, strand = (F.get(fields, i) for i in range(4))
    return F.when(
        (protein != "")
        & matches(start, _DIGITS)
        & matches(end, _DIGITS)
        & strand.isin("1", "-1"),
        F.struct(
            protein.alias("protein"),
            start.try_cast("bigint").alias("start_pos"),
            end.try_cast("bigint").alias("end_pos"),
            strand.try_cast("int").alias("strand"),
        ),
    )
