"""Incrementally update the stored ORFs, hits and summary without rewriting unchanged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.functions.names import extract_scaffold
from nearloci.operators.annotate import project_hits, scaffolds_with_hits
from nearloci.operators.audits import resolve_genomes
from nearloci.operators.orf_index import orf_index, find_invalid_orfs
from nearloci.operators.ranking import get_latest_hits
from nearloci.plans.operons import OperonSettings
from nearloci.schemas import HIT_KEY, ORFS, SCAFFOLD_KEY, SUMMARY_COLUMNS
from nearloci.session import run_concurrently
from nearloci.sinks.store import KeyedStore
from nearloci.sinks.tables import write_table
from nearloci.sources import fasta
from nearloci.sources.files import TextFiles
from nearloci.workspace import materialize


class OrfArchive:
    """An archive of gene calls in which each genome is replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._store = KeyedStore(spark, f"{path}/orfs", ["genome"])

    def load(self, orfs: DataFrame) -> DataFrame:
        """Overwrite all rows of the genomes in ``orfs``. Returns each genome's ``origin``: added or replaced."""
        self._store.size_for(orfs)
        transaction = self._store.begin()
        genomes = (
            transaction.write("orfs", orfs.select(*ORFS.names))
            .select("genome")
            .distinct()
        )
        existing_genomes = (
            genomes.limit(0) if self._store.is_empty() else self._store.entries(genomes)
        )
        origins = genomes.join(
            existing_genomes.selectExpr("genome", "'replaced' AS origin"),
            "genome",
            "left",
        )
        entries = transaction.write_entries(origins.fillna({"origin": "added"}))
        transaction.commit()
        return entries

    def merge(self, protein_files: TextFiles) -> DataFrame:
        """Upsert a batch of gene calls by genome. A file without a valid record deletes nothing.

        Returns the whole archive, with ``origin`` set to ``kept`` for genomes that the batch did not affect.
        """
        records = fasta.parse_fasta_records(fasta.filter_latest_fasta(protein_files))
        loaded_genomes, _ = run_concurrently(
            protein_files.spark,
            lambda: self.load(fasta.parse_gene_calls(records)),
            lambda: write_table(
                fasta.invalid_gene_calls(records), f"{self._path}/quarantine/records"
            ),
        )
        return (
            self.read()
            .join(loaded_genomes, "genome", "left")
            .fillna({"origin": "kept"})
        )

    def read(self) -> DataFrame:
        return self._store.read("orfs")


class HitArchive:
    """An archive of the latest version of every hit. Merges are idempotent and independent of order and batching."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = KeyedStore(spark, path, HIT_KEY)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of hits, keeping the most recently searched version of each."""
        self._store.size_for(batch)
        latest_hits = get_latest_hits(batch)
        if not self._store.is_empty():
            latest_hits = materialize(latest_hits)
            latest_hits = get_latest_hits(
                latest_hits.unionByName(self._store.entries(among=latest_hits))
            )
        self._store.replace(latest_hits)

    def read(self) -> DataFrame:
        return self._store.entries().drop("loaded_at")


class StoredSummary:
    """A summary that is refreshed incrementally with late-arriving hits.

    Distances never cross scaffolds, so only the affected scaffolds are recomputed.
    """

    def __init__(
        self, path: str, orfs: DataFrame, metadata: DataFrame, settings: OperonSettings
    ):
        if settings.best_per == "genome":
            raise ValueError(
                "A genome's best hit can move between scaffolds, so such a summary can't be refreshed."
            )
        self._store = KeyedStore(orfs.sparkSession, path, SCAFFOLD_KEY)
        self._orfs = orfs
        self._metadata = metadata
        self._settings = settings

    def refresh(self, all_hits: DataFrame, new_hits: DataFrame) -> DataFrame:
        """Recompute the scaffolds that have ``new_hits`` from ``all_hits``. The first call computes all scaffolds.

        Returns each summary row whose occurrence count changed, with the difference as ``delta``.
        """
        self._store.size_for(all_hits)
        is_initial_load = self._store.is_empty()
        transaction = self._store.begin()
        hits = project_hits(all_hits)
        affected_scaffolds = transaction.write_entries(
            scaffolds_with_hits(hits if is_initial_load else new_hits)
        )
        if not is_initial_load:
            hits = hits.withColumn("scaffold", extract_scaffold("protein")).join(
                affected_scaffolds, SCAFFOLD_KEY, "left_semi"
            )
        new_summary = transaction.write(
            "summary", self._settings.summarize(hits, self._orfs, self._metadata)
        )
        old_summary = (
            new_summary.limit(0)
            if is_initial_load
            else self._store.read("summary", affected_scaffolds)
        )
        transaction.commit()
        deltas = new_summary.selectExpr("*", "1 AS delta").unionByName(
            old_summary.selectExpr("*", "-1 AS delta")
        )
        return (
            deltas.groupBy(*SUMMARY_COLUMNS)
            .agg(F.sum("delta").alias("delta"))
            .where("delta != 0")
        )

    def read(self) -> DataFrame:
        return self._store.read("summary")


def index_orfs(orfs: DataFrame, output_dir: str) -> DataFrame:
    """Write the ORF index in genomic order, and quarantine invalid rows."""
    index, _ = run_concurrently(
        orfs.sparkSession,
        lambda: write_table(orf_index(orfs), f"{output_dir}/orf_index", ["row_no"]),
        lambda: write_table(find_invalid_orfs(orfs), f"{output_dir}/quarantine/orfs"),
    )
    return index


def resolve_hit_genomes(hits: DataFrame, orfs: DataFrame, output_dir: str) -> DataFrame:
    """Assign a genome to each hit in a merged table whose protein name occurs in exactly one genome.

    Any existing ``genome`` column is ignored. Writes the resolved hits, quarantines the others with their
    ``status``, and returns the resolution for each protein name.
    """
    hits = hits.drop("genome")
    resolutions = write_table(
        resolve_genomes(hits, orfs), f"{output_dir}/protein_names"
    )
    with_status = hits.join(
        resolutions.selectExpr("protein AS target_name", "status", "genome"),
        "target_name",
    )
    resolved = with_status.where("status = 'unique'").select("genome", *hits.columns)
    run_concurrently(
        hits.sparkSession,
        lambda: write_table(resolved, f"{output_dir}/resolved_hits"),
        lambda: write_table(
            with_status.where("status != 'unique'").drop("genome"),
            f"{output_dir}/quarantine/hits",
        ),
    )
    return resolutions
