"""Streaming jobs over delivered files. Rows from a newer file replace those of the file it supersedes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.operators.annotate import annotate_hits
from nearloci.operators.clusters import cluster_summary, find_clusters
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.ranking import first_per_group
from nearloci.operators.sites import hit_sites
from nearloci.plans.genome_search import store_genes_and_hits
from nearloci.plans.hit_search import Searcher
from nearloci.schemas import COORDINATE_COLUMNS, PROTEIN_KEY
from nearloci.session import run_concurrently
from nearloci.sinks.store import Transaction
from nearloci.sources import fasta, hit_tables
from nearloci.sources.files import DeliveredFiles
from nearloci.streaming.job import StreamJob


def _get_latest_files(
    incoming: DataFrame, existing: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Return the latest incoming or existing file per key, flagging incoming files with ``is_new``."""
    files = incoming.withColumn("is_new", F.lit(True))
    if existing is None:
        return files
    files = files.unionByName(existing.withColumn("is_new", F.lit(False)))
    return first_per_group(
        files, keys, [F.desc("arrived_at"), F.desc("file_path"), "is_new"]
    )


class GenomeSearch(StreamJob):
    """Analyses each genome file on arrival and stores the clusters from each genome's latest file."""

    def __init__(
        self,
        genome_files: DataFrame,
        searcher: Searcher,
        metadata: DataFrame,
        folder: str,
        threshold: int = DEFAULT_THRESHOLD,
    ):
        # Lookups only use the small entries table, so use a single bucket to avoid shuffling the genes.
        super().__init__(genome_files, folder, ["genome"], n_buckets=1)
        self._searcher = searcher
        self._metadata = metadata
        self._threshold = threshold

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        files = DeliveredFiles(batch)
        incoming = fasta.latest_per_genome(files)
        existing = None if self.store.is_empty() else self.store.entries(among=incoming)
        updates = txn.write_entries(
            _get_latest_files(incoming, existing, ["genome"])
            .where("is_new")
            .drop("is_new")
        )
        genes, hits = store_genes_and_hits(files.only(updates), self._searcher, txn)
        sites = hit_sites(annotate_hits(hits, genes, self._metadata))
        clusters = cluster_summary(find_clusters(sites, self._threshold))
        txn.write(
            "clusters",
            clusters.drop("cluster_id", "n_hits").join(
                updates.drop("arrived_at"), "genome"
            ),
        )

    def table(self) -> DataFrame:
        return self.store.read("clusters")


class ToolOutputPairing(StreamJob):
    """Joins hits to their coordinates, whether the protein file or the result file arrives first.

    A stream-stream join could neither wait indefinitely nor retract rows, so parsed files are staged in the
    store and the join is recomputed for the genomes affected by each batch.
    """

    def __init__(self, protein_files: DataFrame, hit_files: DataFrame, folder: str):
        tagged = protein_files.withColumn("is_result", F.lit(False))
        super().__init__(
            tagged.unionByName(hit_files.withColumn("is_result", F.lit(True))),
            folder,
            ["genome"],
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        proteins = DeliveredFiles(batch.where("NOT is_result"))
        results = DeliveredFiles(batch.where("is_result"))

        # A genome's protein file is stored with a null library key.
        incoming = hit_tables.latest_per_library(results).unionByName(
            fasta.latest_per_genome(proteins), allowMissingColumns=True
        )
        affected_genomes = txn.write_entries(incoming.select("genome").distinct())
        existing = (
            None
            if self.store.is_empty()
            else self.store.read("files", affected_genomes)
        )
        latest = txn.write(
            "files", _get_latest_files(incoming, existing, ["genome", "library"])
        )
        latest_proteins = latest.where("library IS NULL")
        latest_results = latest.where("library IS NOT NULL")

        def upsert(table: str, df: DataFrame, files: DataFrame) -> DataFrame:
            """Write the new files' rows together with the existing rows of files that have not been superseded."""
            if existing is not None:
                keys = [key for key in ("genome", "library") if key in df.columns]
                unchanged = self.store.read(table, affected_genomes).join(
                    files.where("NOT is_new"), keys, "left_semi"
                )
                df = df.unionByName(unchanged)
            return txn.write(table, df)

        records = fasta.parse_fasta_records(
            proteins.only(latest_proteins.where("is_new"))
        )
        lines = hit_tables.result_lines(results.only(latest_results.where("is_new")))
        calls, hits, _, _ = run_concurrently(
            batch.sparkSession,
            lambda: upsert(
                "calls",
                fasta.parse_gene_calls(records).drop("residues"),
                latest_proteins,
            ),
            lambda: upsert("hits", hit_tables.parse_hits(lines), latest_results),
            lambda: upsert(
                "invalid_records", fasta.invalid_gene_calls(records), latest_proteins
            ),
            lambda: upsert(
                "invalid_lines", hit_tables.invalid_lines(lines), latest_results
            ),
        )
        located_hits = hits.withColumnRenamed("target_name", "protein").join(
            calls, PROTEIN_KEY
        )
        provenance_cols = ["genome", "library", "line_no", "record_no"]
        hit_cols = [
            "protein",
            *COORDINATE_COLUMNS,
            "query_name",
            "full_evalue",
            "full_score",
        ]
        txn.write("located", located_hits.select(*provenance_cols, *hit_cols))

    def table(self) -> DataFrame:
        return self.store.read("located")
