"""TSV writers. Output has a header, no quoting and no row index; nulls are written as empty fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.sinks.named_files import write_files
from nearloci.sinks.text import write_text
from nearloci.sources.tsv import header_line


def _tsv_line(rows: DataFrame, columns: Sequence[str]) -> Column:
    types = dict(rows.dtypes)
    fields = (
        (
            rf"regexp_replace(`{name}`, '[\t\r\n]', ' ')"
            if types[name] == "string"
            else f"string(`{name}`)"
        )
        for name in columns
    )
    return F.expr(rf"array_join(array({', '.join(fields)}), '\t', '')")


def write_tsv(
    rows: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write all columns as one table with a single header; see :mod:`nearloci.sinks.text`."""
    write_text(
        rows,
        _tsv_line(rows, rows.columns),
        path,
        order,
        header_line(rows.columns),
        single_file,
    )


def write_tsv_files(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str],
    order: Sequence[Column | str] = (),
    also: DataFrame | None = None,
    keep_former: bool = False,
) -> DataFrame:
    """Write ``columns`` to one TSV file per ``file_name``; see :func:`~nearloci.sinks.named_files.write_files`."""
    return write_files(
        rows,
        _tsv_line(rows, columns),
        folder,
        order,
        header_line(columns),
        also,
        keep_former,
    )
