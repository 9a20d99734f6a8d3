"""Column expressions for DNA and protein sequences."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nearloci.functions.text import ascii_only, ascii_upper, chunks, remove_suffix
from nearloci.kernels import codons

FASTA_LINE_WIDTH = 75


def wrap_sequence(sequence: Column | str, width: int = FASTA_LINE_WIDTH) -> Column:
    """Wrap a sequence into FASTA lines. A null or empty sequence produces an empty array."""
    return chunks(F.coalesce(sequence, F.lit("")), width)


def reverse_complement(bases: Column | str) -> Column:
    """Return the reverse complement of uppercase DNA. Non-ACGT characters are reversed but not complemented."""
    return F.translate(F.reverse(bases), "ACGT", "TGCA")


def strip_stop_symbol(residues: Column | str) -> Column:
    return remove_suffix(residues, "*")


def normalize_residues(residues: Column | str) -> Column:
    """Normalize a protein sequence for searching: strip the trailing ``*`` and convert to uppercase."""
    return ascii_upper(strip_stop_symbol(residues))


@F.arrow_udf(StringType())
def _translate_genes(genes: pa.Array) -> pa.Array:
    return codons.translate_genes(genes)


@F.arrow_udf(StringType())
def _translate_frames(frames: pa.Array) -> pa.Array:
    return codons.translate_genes(frames, has_start=False)


def base_counts(bases: Column) -> Column:
    """Return a struct of case-insensitive counts: ``n_bases``, ``n_gc`` and ``n_ambiguous`` (non-ACGT characters)."""
    without_gc = reduce(lambda acc, base: F.replace(acc, F.lit(base)), "GCgc", bases)
    counts = {
        "n_bases": F.length(bases),
        "n_gc": F.octet_length(bases) - F.octet_length(without_gc),
        "n_ambiguous": F.length(F.regexp_replace(bases, "[ACGTacgt]+", "")),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def translate_frame(bases: Column) -> Column:
    """Translate all complete codons in an ASCII sequence, with no special handling of the first codon."""
    return _translate_frames(bases)


def translate_gene(bases: Column) -> Column:
    """Translate a gene's complete codons, using ``M`` for its start codon, ``*`` for stops and ``X`` if ambiguous."""
    return _translate_genes(ascii_only(bases))
