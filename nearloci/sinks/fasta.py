"""Writer for line-wrapped FASTA."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.sequences import FASTA_LINE_WIDTH, wrap_sequence
from nearloci.sinks.text import write_text


def strip_line_breaks(text: Column | str) -> Column:
    """Remove line breaks from ``text``, since they would corrupt a record. Null becomes an empty string."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\r")), F.lit("\n"))


def format_record(
    header: Column | str, sequence: Column | str, width: int = FASTA_LINE_WIDTH
) -> Column:
    """Format a FASTA record. The header and sequence must not contain newlines."""
    return F.concat_ws(
        "\n", F.concat(F.lit(">"), header), wrap_sequence(sequence, width)
    )


def write_fasta(
    df: DataFrame,
    path: str,
    header_col: str,
    sequence_col: str,
    order_by: Sequence[str] = (),
    width: int = FASTA_LINE_WIDTH,
) -> None:
    """Write one FASTA record per row, using the ``header_col`` and ``sequence_col`` columns."""
    write_text(
        df,
        format_record(
            strip_line_breaks(header_col), strip_line_breaks(sequence_col), width
        ),
        path,
        order_by,
    )
