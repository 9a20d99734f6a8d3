"""Physical plan checks: scans, shuffles and skew handling."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nearloci.kernels.orfs import find_orfs
from nearloci.operators import joins
from nearloci.operators.clusters import find_clusters, tandem_duplications
from nearloci.operators.genes import TILE_GENES, call_by_tile
from nearloci.operators.joins import (
    broadcast_if_small,
    join_aggregate,
    join_in_blocks,
    prefilter_by_keys,
)
from nearloci.operators.proximity import neighbor_distances
from nearloci.operators.ranking import annotate_best_hits
from nearloci.operators.sites import hit_sites, matched_sites
from nearloci.operators.tiles import split_into_tiles
from nearloci.plans.gene_calls import GENE_CALLERS, store_genes
from nearloci.queries import clusters, colocation, genes, patterns
from nearloci.queries.standard import Analysis
from nearloci.schemas import PROFILE_METADATA, SCORE_COLUMNS
from nearloci.session import (
    run_concurrently,
    temporary_conf,
    repartition_by_source_size,
)
from nearloci.sinks.store import KeyedStore
from nearloci.sources import fasta
from nearloci.sources.files import DeliveredFiles
from nearloci.workspace import (
    SharedPath,
    scoped_scratch,
    materialize,
    get_shared_folder,
)
from tests.support import to_multiset, make_df


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "analysis",
    [
        colocation.proximity_filter,
        colocation.best_hit_per_orf,
        clusters.threshold_sweep,
        clusters.operon_calls,
        genes.overlapping_orfs,
        patterns.gene_cooccurrence,
    ],
)
def test_table_analyses_avoid_python_udfs_and_use_equi_joins(
    spark, small_folder, analysis
):
    plan = get_executed_plan(analysis(spark, small_folder))
    assert not [
        operator
        for operator in ("Python", "InArrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


def test_hit_scan_prunes_unused_columns(spark, small_folder):
    plan = get_executed_plan(
        tandem_duplications(hit_sites(colocation.annotate_hits(spark, small_folder)))
    )
    assert (
        "ReadSchema: struct<genome:string,target_name:string,query_name:string>" in plan
    )


def genomes_with_read_counter(spark, folder):
    """Return the latest genome files, their count, and an accumulator that counts reads of their text."""
    latest_files = fasta.latest_per_genome(Analysis(spark, folder).genome_files)
    n_reads = spark.sparkContext.accumulator(0)
    files_df = materialize(
        Analysis(spark, folder)
        .read("genome_files")
        .join(latest_files, "file_path", "left_semi")
    )
    instrumented_text = F.udf(lambda text: n_reads.add(1) or text)("file_text")
    return (
        DeliveredFiles(files_df.withColumn("file_text", instrumented_text)),
        files_df.count(),
        n_reads,
    )


def test_orfs_are_found_in_one_scan_without_a_shuffle(
    spark, awkward_folder, stored_plans
):
    final_plan = get_executed_plan(genes.find_orfs(spark, awkward_folder))
    plans = "".join([*stored_plans, final_plan])
    assert plans.count("file_text:string") == plans.count("MapInArrow") == 1
    assert "Sort " not in plans and plans.count("Exchange") == plans.count(
        "BroadcastExchange"
    )


@pytest.mark.parametrize("caller", GENE_CALLERS)
def test_genes_tiles_and_quarantine_share_one_scan(
    spark, awkward_folder, tmp_path, tiny_limits, caller
):
    files, n_files, n_reads = genomes_with_read_counter(spark, awkward_folder)
    store = KeyedStore(spark, str(tmp_path), ["genome"])
    transaction = store.begin()
    assert store_genes(files, transaction, caller).where("end_pos > 600").count() > 0
    assert n_reads.value == n_files
    quarantine = spark.read.parquet(f"{tmp_path}/{transaction.folder}/quarantine")
    assert (
        to_multiset(quarantine)
        == to_multiset(fasta.rejected_scaffolds(fasta.dna_records(files)))
        != to_multiset([])
    )


def test_translation_scans_scaffolds_once_without_shuffling_them(
    spark, awkward_folder, stored_plans
):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        final_plan = get_executed_plan(genes.translate_orfs(spark, awkward_folder))
    (extraction_plan,) = (
        plan for plan in [*stored_plans, final_plan] if "is_repeat" in plan
    )
    assert extraction_plan.count("file_text:string") == 1
    assert (
        "Exchange hashpartitioning"
        not in extraction_plan.partition("file_text:string")[0]
    )


@pytest.mark.parametrize("n_wanted", [2, 2000], ids=["keys", "filter"])
def test_prefilter_drops_unmatched_rows_before_any_shuffle(
    spark, tiny_limits, n_wanted
):
    keys_df = spark.range(n_wanted).selectExpr("string(7 * id) AS key")
    filtered_df = prefilter_by_keys(
        spark.range(50_000).selectExpr("string(id) AS key"), keys_df, ["key"]
    )
    retained_keys = {key for (key,) in filtered_df.collect()}
    assert {str(7 * i) for i in range(n_wanted)} <= retained_keys and len(
        retained_keys
    ) <= n_wanted + 100
    assert (
        "Exchange" not in get_executed_plan(filtered_df).partition("Range (0, 50000")[0]
    )


def test_gene_calling_runs_once_per_tile(spark, awkward_folder, tiny_limits):
    tiles = split_into_tiles(Analysis(spark, awkward_folder).scaffolds).stored()
    n_calls = spark.sparkContext.accumulator(0)

    def find_orfs_with_counter(batches):
        for batch in batches:
            n_calls.add(len(batch))
            yield from find_orfs([batch], 30, ())

    assert call_by_tile(
        tiles, lambda df: df.mapInArrow(find_orfs_with_counter, TILE_GENES)
    ).collect()
    assert (
        n_calls.value
        == tiles.whole.count() + tiles.pieces.count()
        > tiles.whole.count()
    )


def test_search_partition_count_scales_with_input_size(spark, large_folder):
    proteins = Analysis(spark, large_folder).proteins
    assert (
        repartition_by_source_size(proteins).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        assert (
            repartition_by_source_size(proteins) is proteins
            and proteins.rdd.getNumPartitions() > 12
        )


def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    left, right = (
        spark.range(600).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    pairs = join_in_blocks(left, "a", right, "b", ["key"])
    partition_sizes = (
        pairs.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes)
        == pairs.distinct().count()
        == 600**2
        > 2 * max(size for _, size in partition_sizes)
    )


@pytest.mark.parametrize(
    "ordinal", ["id * 50", "7L"], ids=["one long scaffold", "one gene"]
)
def test_skewed_hit_group_is_spread_across_partitions(spark, ordinal):
    site_exprs = ["'g' AS genome", "'s' AS scaffold", f"{ordinal} AS protein_id"]
    hits = spark.range(40_000).selectExpr(*site_exprs, "id AS full_score")
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        partition_sizes = (
            neighbor_distances(hits)
            .select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 24_000


def test_duplicate_keys_on_both_sides_are_counted_without_join_explosion(spark):
    duplicates = spark.range(400_000).selectExpr(
        "'g' AS genome", "'s_' || (id % 2) AS protein", "id"
    )
    hits = duplicates.selectExpr(
        "*", "'P' AS query_name", *(f"double(id) AS {name}" for name in SCORE_COLUMNS)
    )
    orfs = duplicates.selectExpr(
        "*", "id + 1 AS start_pos", "id + 90 AS end_pos", "1 AS strand"
    )
    metadata = make_df(spark, [("P", "p", None, None)], PROFILE_METADATA)
    assert (
        find_clusters(matched_sites(hits, orfs, metadata)).first().n_hits
        == 2 * 200_000**2
    )
    best_hit = annotate_best_hits(hits, orfs, metadata, "genome").first()
    assert (best_hit.protein, best_hit.start_pos, best_hit.full_score) == (
        "s_1",
        2,
        399_999,
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    key_expr = "IF(id % 3 = 0, id % 300, 0) AS key"
    df = spark.range(60_000, numPartitions=6).selectExpr(
        key_expr, "md5(string(id)) AS text"
    )
    with (
        temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        temporary_conf(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        temporary_conf(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"
        ),
    ):
        assert "skew=true" in get_executed_plan(
            join_aggregate(df, df.groupBy("key").count(), ["key"])
        )


def test_broadcast_respects_row_limit(spark):
    assert broadcast_if_small(spark.range(joins.MAX_BROADCAST_ROWS + 1)) is None
    assert broadcast_if_small(spark.range(3)).count() == 3


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scoped_scratch_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scoped_scratch(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(spark.range(3)).inputFiles()
        )
    assert not SharedPath(spark, scoped_files[0]).exists()
    assert outer_df.count() == 3


def test_shared_folder_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
