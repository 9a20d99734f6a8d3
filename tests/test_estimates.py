"""Validate sketches against exact counts and trained models against held-out labels."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearloci.learning import classifier, coding_orfs, same_operon
from nearloci.operators.audits import profile_prevalence
from nearloci.queries import models, quality
from nearloci.queries.standard import Analysis
from nearloci.schemas import CLUSTER_KEY, PROTEIN_KEY, SCORE_COLUMNS
from tests.support import to_multiset, run_sql, run_statement


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_prevalence_is_exact_for_small_counts(spark, awkward_folder):
    exact_sql = "SELECT query_name, count(*), count(DISTINCT genome), count(DISTINCT (genome, target_name)) FROM raw_hits"
    estimated_df = quality.approx_profile_prevalence(spark, awkward_folder)
    assert to_multiset(estimated_df) == to_multiset(
        run_sql(awkward_folder, f"{exact_sql} GROUP BY 1")
    )


def test_prevalence_approximates_large_counts_and_ignores_duplicates(spark):
    key_exprs = [
        "string(id div 4) AS genome",
        "string(id % 4) AS target_name",
        "'P' AS query_name",
    ]
    hits = spark.range(200_000, numPartitions=1).selectExpr(
        *key_exprs, *(f"0D AS {name}" for name in SCORE_COLUMNS)
    )
    baseline, duplicated = (
        profile_prevalence(df).first() for df in (hits, hits.union(hits).repartition(7))
    )
    assert (baseline.n_genomes, baseline.n_proteins) == (
        duplicated.n_genomes,
        duplicated.n_proteins,
    )
    assert (baseline.n_genomes, baseline.n_proteins) == pytest.approx(
        (50_000, 200_000), rel=0.03
    )


@pytest.mark.parametrize("collection", ["awkward_folder", "sample_folder"])
def test_quantile_rank_error_is_within_tolerance(spark, request, collection):
    folder = request.getfixturevalue(collection)
    scores = run_sql(
        folder,
        "SELECT query_name, full_score FROM raw_hits WHERE NOT isnan(full_score)",
    ).to_pandas()
    rows = quality.approx_score_quantiles(spark, folder).collect()
    assert len(rows) == scores.query_name.nunique()
    for row in rows:
        profile_scores = scores.full_score[scores.query_name == row.query_name]
        assert (row.n_scores, row.min_score, row.max_score) == (
            len(profile_scores),
            profile_scores.min(),
            profile_scores.max(),
        )
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (profile_scores == value).any()
            assert (
                (profile_scores < value).mean() - 0.01
                <= quantile
                <= (profile_scores <= value).mean() + 0.01
            )


def test_pair_model_predicts_held_out_labels_without_leakage(
    spark, sample_folder, tmp_path
):
    data = Analysis(spark, sample_folder)
    model_path = f"{tmp_path}/model"
    scored_df = same_operon.learn_same_operon(data.pair_labels, data.orfs, model_path)
    held_out_pdf = scored_df.join(
        data.pair_labels.where("held_out AND same_operon IS NOT NULL"), "label_id"
    ).toPandas()
    assert area_under_curve(held_out_pdf.same_operon, held_out_pdf.probability) >= 0.91

    rescored_df = same_operon.score_pairs(
        data.pair_labels, data.orfs, classifier.load(model_path)
    )
    assert to_multiset(rescored_df.select(scored_df.columns)) == to_multiset(scored_df)
    flipped_labels = data.pair_labels.withColumn(
        "same_operon", F.col("same_operon") != F.col("held_out")
    )
    assert to_multiset(
        same_operon.learn_same_operon(flipped_labels, data.orfs, model_path)
    ) == to_multiset(scored_df)


def test_orf_model_scores_genomes_without_label_leakage(spark, sample_folder, tmp_path):
    data = Analysis(spark, sample_folder)
    model_path = f"{tmp_path}/model"
    scored_df = coding_orfs.learn_coding_orfs(
        data.scaffolds, data.outside_calls, model_path
    )
    assert to_multiset(scored_df.select(PROTEIN_KEY)) == to_multiset(
        run_statement(sample_folder, "find_orfs").select(PROTEIN_KEY)
    )
    labelled_pdf = scored_df.where("is_called IS NOT NULL").toPandas()
    assert area_under_curve(labelled_pdf.is_called, labelled_pdf.probability) >= 0.97

    rescored_pdf = labelled_pdf.merge(
        coding_orfs.score_orfs(data.scaffolds, classifier.load(model_path)).toPandas(),
        on=PROTEIN_KEY,
    )
    assert area_under_curve(rescored_pdf.is_called, rescored_pdf.probability_y) >= 0.97
    is_held_out = F.col("genome") == labelled_pdf.genome.min()
    retrained_df = coding_orfs.learn_coding_orfs(
        data.scaffolds, data.outside_calls.where(~is_held_out), model_path
    )
    assert to_multiset(retrained_df.where(is_held_out)) == to_multiset(
        scored_df.where(is_held_out).withColumn(
            "is_called", F.lit(None).cast("boolean")
        )
    )


def test_cluster_types_meet_minimum_explained_variance(spark, sample_folder):
    cluster_types = (
        models.assign_cluster_types(spark, sample_folder)
        .toPandas()
        .set_index(CLUSTER_KEY)
        .cluster_type
    )
    members = run_statement(sample_folder, "cluster_members").to_pandas()
    vectors = (
        members.assign(one=1.0)
        .pivot(index=CLUSTER_KEY, columns="gene_name", values="one")
        .fillna(0)
    )
    assert len(cluster_types) == len(vectors) and cluster_types.between(1, 12).all()
    within_sum_of_squares = (
        ((vectors - vectors.groupby(cluster_types).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_sum_of_squares
        <= 0.65 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )


def test_pair_features_cover_exactly_indexed_pairs_on_same_scaffold(
    spark, awkward_folder
):
    data = Analysis(spark, awkward_folder)
    index = run_statement(awkward_folder, "orf_index").select(
        [*PROTEIN_KEY, "scaffold"]
    )
    scaffold_by_protein = {
        (genome, protein): scaffold for genome, protein, scaffold in to_multiset(index)
    }
    expected = [
        (pair.label_id,)
        for pair in data.pair_labels.collect()
        if scaffold_by_protein.get((pair.genome, pair.protein_a), "")
        == scaffold_by_protein.get((pair.genome, pair.protein_b))
    ]
    assert to_multiset(
        same_operon.add_pair_features(data.pair_labels, data.orfs).select("label_id")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "learn", [models.predict_same_operon, models.predict_coding_orfs]
)
def test_edge_case_rows_have_valid_probabilities(spark, awkward_folder, learn):
    probabilities = learn(spark, awkward_folder).toPandas().probability
    assert len(probabilities) and probabilities.between(0, 1).all()
