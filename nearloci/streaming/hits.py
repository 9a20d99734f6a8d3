"""Streaming jobs over hits. Results are independent of row order and micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.times import DAY_MICROS, utc_day
from nearloci.operators.annotate import scaffolds_with_hits
from nearloci.operators.clusters import find_clusters
from nearloci.operators.named_operons import expected_genes, operon_members
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.ranking import score_or_null
from nearloci.operators.sites import matched_sites, site_aggregates
from nearloci.schemas import SCAFFOLD_KEY, SITE_KEY
from nearloci.sinks.store import Transaction
from nearloci.streaming.job import AggregateJob, StreamJob
from nearloci.workspace import materialize, new_scratch_path

_PROFILE_DAY_KEY = ["search_day", "query_name"]


def best_hits(hits: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks the top-scoring hit per genome and profile, and when it was first found."""
    keys = ["genome", "query_name"]
    top_hits = (
        hits.where(score_or_null().isNotNull())
        .groupBy(*keys)
        .agg(
            F.expr(
                "min(struct(-full_score, target_name, searched_at, full_score)) AS best"
            )
        )
        .selectExpr(
            *keys,
            "best.target_name AS protein",
            "best.full_score",
            "best.searched_at AS first_searched_at",
        )
    )
    return AggregateJob(top_hits, folder, keys)


class DailyHits(StreamJob):
    """Counts hits, distinct proteins and hits loaded over a day late, per UTC search day and profile.

    No state is held in memory between batches. The store's entries are the proteins seen so far, bucketed by day, and
    daily totals use an empty protein key. Each batch is pre-aggregated, then merged with only the days it affects.
    """

    rereads_batch = False

    def __init__(self, hits: DataFrame, folder: str):
        super().__init__(hits, folder, [*_PROFILE_DAY_KEY, "protein"])

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        is_late = F.unix_micros("loaded_at") - F.unix_micros("searched_at") > DAY_MICROS
        aggs = materialize(
            batch.groupBy(
                utc_day("searched_at"),
                "query_name",
                F.to_json(F.array("genome", "target_name")),
            )
            .agg(F.count("*"), F.count_if(is_late), F.max(score_or_null()))
            .toDF(*self.store.keys, "n_rows", "n_late", "max_score")
        )
        unseen = aggs.select(*self.store.keys)
        day_keys = aggs.selectExpr(*_PROFILE_DAY_KEY, "'' AS protein").distinct()
        if not self.store.is_empty():
            unseen = unseen.join(
                self.store.entries(among=unseen), self.store.keys, "left_anti"
            )
            aggs = aggs.unionByName(
                self.store.read("counts", day_keys), allowMissingColumns=True
            )
        inserted = (
            txn.write_entries(unseen.union(day_keys))
            .where("protein != ''")
            .withColumn("n_proteins", F.lit(1))
        )
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_proteins", "n_late"))
        grouped = aggs.unionByName(inserted, allowMissingColumns=True).groupBy(
            *_PROFILE_DAY_KEY
        )
        txn.write(
            "counts",
            grouped.agg(
                *sums, F.max("max_score").alias("max_score"), F.lit("").alias("protein")
            ),
        )

    def table(self) -> DataFrame:
        return self.store.read("counts").where("protein = ''").drop("protein")


def operon_alerts(hits: DataFrame, metadata: DataFrame, folder: str) -> StreamJob:
    """Build a job that emits one alert per genome and operon as soon as the loaded hits cover all of its genes.

    The state has one slot per gene of the operon, holding the earliest load time of a hit for that gene.
    """
    slots = materialize(
        operon_members(metadata)
        .join(expected_genes(metadata), "operon_name")
        .selectExpr(
            "hmm_name AS query_name",
            "operon_name",
            "array_position(expected, gene) AS slot",
            "bigint(size(expected)) AS n_genes",
        )
    )
    n_slots = slots.agg(F.max("slot")).first()[0] or 1
    first_seen_sql = ", ".join(
        f"min(IF(slot = {slot}, loaded_at, NULL))" for slot in range(1, n_slots + 1)
    )
    alerts = (
        hits.join(slots, "query_name")
        .groupBy("genome", "operon_name", "n_genes")
        .agg(F.expr(f"array({first_seen_sql}) AS shown_at"))
        .where("size(array_compact(shown_at)) = n_genes")
        .selectExpr(
            "genome", "operon_name", "n_genes", "array_max(shown_at) AS completed_at"
        )
    )
    return AggregateJob(alerts, folder, ["genome", "operon_name"])


class IncrementalClusters(StreamJob):
    """Incrementally extends and merges clusters as hits arrive.

    The store holds each scaffold's matched sites. Each batch merges in its sites and reclusters only the affected
    scaffolds, replacing all of their previous clusters. The ORFs are bucketed by genome when the job is created,
    so that a batch reads only the ORFs of its own genomes.
    """

    def __init__(
        self,
        hits: DataFrame,
        orfs: DataFrame,
        metadata: DataFrame,
        folder: str,
        threshold: int = DEFAULT_THRESHOLD,
    ):
        super().__init__(hits, folder, SCAFFOLD_KEY)
        self._metadata = metadata
        self._threshold = threshold
        self.store.size_for(orfs)
        self._orfs = self.store.write_in_buckets(
            orfs, new_scratch_path(orfs.sparkSession, "orfs")
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        scaffolds = txn.write_entries(scaffolds_with_hits(batch))
        sites = matched_sites(
            batch, self.store.around(self._orfs, scaffolds), self._metadata
        )
        if not self.store.is_empty():
            sites = (
                sites.unionByName(self.store.read("sites", scaffolds))
                .groupBy(*SITE_KEY)
                .agg(*site_aggregates())
            )
        clusters = find_clusters(txn.write("sites", sites), self._threshold)
        txn.write(
            "clusters",
            clusters.select(*SCAFFOLD_KEY, "first_id", "last_id", "n_hits", "n_orfs"),
        )

    def table(self) -> DataFrame:
        return self.store.read("clusters")
