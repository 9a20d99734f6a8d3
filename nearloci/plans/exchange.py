"""Per-genome output files for downstream tools and later runs, each named after its source file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import LIBRARY_SEPARATOR, escape_name_part, stem_from_path
from nearloci.sources.tsv import HIT_TABLE_EXTENSION, ORF_TABLE_SUFFIX


@dataclass(frozen=True)
class ExchangeFiles:
    """An output file type, defined by its ``folder`` and the ``suffix`` appended to the source file's stem."""

    folder: str
    suffix: str

    def name(self) -> Column:
        """Derive the output ``file_name`` from a row's ``file_path``."""
        return F.concat(stem_from_path("file_path"), F.lit(self.suffix)).alias(
            "file_name"
        )

    def path(self) -> Column:
        """Return the file's path relative to the output folder."""
        return F.concat(F.lit(f"{self.folder}/"), self.name())

    def names(self, inputs: DataFrame) -> DataFrame:
        return inputs.select("genome", self.name())


PROTEIN_FILES = ExchangeFiles("proteins", "_cleaned.faa")
ORF_TABLES = ExchangeFiles("orf_tables", ORF_TABLE_SUFFIX)
CONVERTED_HITS = ExchangeFiles("cleaned_hit_tables", HIT_TABLE_EXTENSION)


def hit_tables_for_library(library: str) -> ExchangeFiles:
    return ExchangeFiles(
        "hit_tables",
        f"{LIBRARY_SEPARATOR}{escape_name_part(library)}{HIT_TABLE_EXTENSION}",
    )
