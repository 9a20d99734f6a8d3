"""Default settings and the intermediate DataFrames shared by many analyses."""

from functools import cached_property

from pyspark.sql import DataFrame

from nearloci.operators.annotate import annotate_hits
from nearloci.operators.clusters import find_clusters
from nearloci.operators.library import ProfileLibrary
from nearloci.operators.proximity import colocated_hits
from nearloci.operators.sites import colocated_proteins, matched_proteins, matched_sites
from nearloci.plans.operons import OperonSettings
from nearloci.schemas import SCORE_COLUMNS
from nearloci.sources import fasta, hit_tables
from nearloci.sources.files import TextFiles
from nearloci.sources.profiles import read_profiles
from nearloci.sources.tables import Collection
from nearloci.workspace import new_scratch_path

SETTINGS = OperonSettings(name="qlx", anchor="qlxA", threshold=20)
OPERON_GENES = ["qlxA", "qlxB", "qlxC", "qlxD", "qlxE", "qlxF", "qlxG", "qlxH"]

# Identifies the current settings in the collection's run manifest.
CONFIG_HASH = "c7e1a9d4"


class Analysis(Collection):
    """A collection and its derived DataFrames, whose query plans are built lazily on first access."""

    @cached_property
    def output(self) -> str:
        return new_scratch_path(self.spark, "output")

    @property
    def archive(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Hits, ORFs and profile metadata, in the argument order the operators expect."""
        return self.raw_hits, self.orfs, self.profile_metadata

    @cached_property
    def annotated(self) -> DataFrame:
        return annotate_hits(*self.archive)

    @cached_property
    def summary(self) -> DataFrame:
        return colocated_hits(self.annotated, SETTINGS.threshold)

    @cached_property
    def kept_features(self) -> DataFrame:
        """The summary rows with the score columns dropped to make sorting cheaper."""
        return colocated_hits(self.annotated.drop(*SCORE_COLUMNS), SETTINGS.threshold)

    @cached_property
    def kept_proteins(self) -> DataFrame:
        return colocated_proteins(matched_proteins(*self.archive), SETTINGS.threshold)

    @cached_property
    def sites(self) -> DataFrame:
        return matched_sites(*self.archive)

    @cached_property
    def clusters(self) -> DataFrame:
        return find_clusters(self.sites, SETTINGS.threshold)

    @cached_property
    def current_genomes(self) -> TextFiles:
        return fasta.filter_latest_fasta(self.genome_files)

    @cached_property
    def dna_records(self) -> DataFrame:
        return fasta.parse_fasta_records(self.current_genomes)

    @cached_property
    def scaffolds(self) -> DataFrame:
        return fasta.scaffolds(fasta.dna_records(self.current_genomes))

    @cached_property
    def protein_records(self) -> DataFrame:
        return fasta.parse_fasta_records(fasta.filter_latest_fasta(self.protein_files))

    @cached_property
    def outside_calls(self) -> DataFrame:
        return fasta.parse_gene_calls(self.protein_records)

    @cached_property
    def result_lines(self) -> DataFrame:
        return hit_tables.result_lines(hit_tables.filter_latest_results(self.hit_files))

    @cached_property
    def outside_hits(self) -> DataFrame:
        return hit_tables.parse_hits(self.result_lines)

    @cached_property
    def profiles(self) -> DataFrame:
        return read_profiles(self.profile_files)

    @cached_property
    def library_with_cutoffs(self) -> ProfileLibrary:
        return ProfileLibrary.ungapped(self.profiles, self.cutoffs)
