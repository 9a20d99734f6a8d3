"""Read the Parquet tables of a genome collection."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nearloci import schemas
from nearloci.sources.files import DeliveredFiles

TABLE_SCHEMAS = {
    "genome_files": schemas.DELIVERED_FILES,
    "protein_files": schemas.DELIVERED_FILES,
    "hit_files": schemas.DELIVERED_FILES,
    "tsv_files": schemas.DELIVERED_FILES,
    "profile_files": schemas.DELIVERED_FILES,
    "orfs": schemas.ORFS,
    "raw_hits": schemas.RAW_HITS,
    "proteins": schemas.PROTEINS,
    "pair_labels": schemas.PAIR_LABELS,
    "run_manifest": schemas.RUN_MANIFEST,
    "profile_metadata": schemas.PROFILE_METADATA,
    "cutoffs": schemas.CUTOFFS,
}

# Maps each base table to a table of additional genomes or profiles with the same schema.
SUPPLEMENTARY_TABLES = {
    "genome_files": "isolate_genome_files",
    "protein_files": "isolate_protein_files",
    "proteins": "remote_proteins",
    "profile_files": "remote_profile_files",
}


def _table(name: str) -> cached_property:
    return cached_property(lambda self: self.read(name))


def _files(name: str) -> cached_property:
    return cached_property(lambda self: DeliveredFiles(self.read(name)))


class Collection:
    """A folder with one ``<table>.parquet`` file or folder for each entry of ``TABLE_SCHEMAS``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_with_supplement(self, name: str) -> DataFrame:
        """Read the union of a table and its counterpart in ``SUPPLEMENTARY_TABLES``."""
        paths = (
            f"{self.folder}/{table}.parquet"
            for table in (name, SUPPLEMENTARY_TABLES[name])
        )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read a table as a stream that picks up newly added Parquet files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    genome_files = _files("genome_files")
    protein_files = _files("protein_files")
    hit_files = _files("hit_files")
    tsv_files = _files("tsv_files")
    profile_files = _files("profile_files")
    orfs = _table("orfs")
    raw_hits = _table("raw_hits")
    proteins = _table("proteins")
    pair_labels = _table("pair_labels")
    run_manifest = _table("run_manifest")
    profile_metadata = _table("profile_metadata")
    cutoffs = _table("cutoffs")
