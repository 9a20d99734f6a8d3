"""Train a classifier on curated gene pairs to predict which genes are co-transcribed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import has_ordinal, extract_ordinal, extract_scaffold
from nearloci.learning import classifier
from nearloci.operators.annotate import split_protein_name
from nearloci.operators.orf_index import lookup_genes
from nearloci.schemas import COORDINATE_COLUMNS, PROTEIN_KEY, SITE_KEY
from nearloci.workspace import materialize

# Spacing matters only between genes on the same strand, and its effect differs for adjacent and non-adjacent genes.
FEATURES = [
    "same_strand",
    "is_divergent",
    "n_between = 0",
    "same_strand AND n_between = 0",
    "ln(1 + least(n_between, 30))",
    "IF(same_strand, least(n_between, 7), 0)",
    "IF(same_strand AND n_between = 0, least(gap, 100), 0)",
    "IF(same_strand AND n_between = 0, least(gap, 250), 0)",
    "IF(same_strand AND n_between = 0, ln(1 + gap), 0)",
    "IF(NOT same_strand AND n_between = 0, least(gap, 100), 0)",
    "IF(NOT same_strand AND n_between = 0, ln(1 + gap), 0)",
    "IF(n_between > 0, ln(1 + gap / n_between), 0)",
]


def _join_gene(pairs: DataFrame, genes: DataFrame, side: str) -> DataFrame:
    """Join the gene named by ``protein_<side>`` as the struct column ``side``. The pairs are shuffled, not the genes."""
    protein_col = f"protein_{side}"
    join_keys = ["genome", "_scaffold", "_ordinal"]
    genes = genes.select(
        *SITE_KEY, "protein", F.struct("protein_id", *COORDINATE_COLUMNS)
    ).toDF(*join_keys, "_protein", side)
    keyed_pairs = pairs.withColumns(
        {
            "_scaffold": extract_scaffold(protein_col),
            "_ordinal": extract_ordinal(protein_col),
        }
    )
    # An equality predicate would become an extra join key and make Spark reshuffle the genes.
    same_name = F.col("_protein").between(F.col(protein_col), F.col(protein_col))
    return (
        keyed_pairs.join(genes.hint("merge"), join_keys)
        .where(same_name)
        .select(*pairs.columns, side)
    )


def add_pair_features(pairs: DataFrame, orfs: DataFrame) -> DataFrame:
    """Add spacing and strand features to the pairs whose ``protein_a`` and ``protein_b`` are on the same scaffold.

    Both genes are looked up by position, so both joins reuse the shuffle that selected each position's gene.
    """
    proteins = split_protein_name(
        pairs.selectExpr("genome", "explode(array(protein_a, protein_b)) AS protein")
    )
    genes = lookup_genes(proteins, orfs)
    return (
        pairs.where(extract_scaffold("protein_a") == extract_scaffold("protein_b"))
        .transform(_join_gene, genes, "a")
        .transform(_join_gene, genes, "b")
        .selectExpr(
            *pairs.columns,
            "a.strand = b.strand AS same_strand",
            "least(a, b).strand < greatest(a, b).strand AS is_divergent",
            "greatest(abs(a.protein_id - b.protein_id) - 1, 0) AS n_between",
            "greatest(greatest(a.start_pos, b.start_pos) - least(a.end_pos, b.end_pos) - 1, 0) AS gap",
        )
    )


def score_pairs(
    pairs: DataFrame, orfs: DataFrame, model: classifier.Model
) -> DataFrame:
    """Add the ``probability`` that each pair is co-transcribed."""
    probability = classifier.probability(model, FEATURES).alias("probability")
    return add_pair_features(pairs, orfs).select(*pairs.columns, probability)


def learn_same_operon(labels: DataFrame, orfs: DataFrame, model_path: str) -> DataFrame:
    """Train a model on the labels that aren't held out, save it, and score every labelled pair with it."""
    pair_features = materialize(
        add_pair_features(labels, orfs).drop("genome", "protein_a", "protein_b")
    )
    model = classifier.fit(pair_features.where("NOT held_out"), FEATURES, "same_operon")
    classifier.save(labels.sparkSession, model, model_path)
    return pair_features.select(
        "label_id",
        "held_out",
        classifier.probability(model, FEATURES).alias("probability"),
    )


def tune_distance_threshold(
    labels: DataFrame, matched: DataFrame, max_threshold: int = 50
) -> DataFrame:
    """Compute each distance threshold's F1 score on the training labels of ``matched`` proteins, and flag the best."""
    same_scaffold = extract_scaffold("protein_a") == extract_scaffold("protein_b")
    distance = F.least(
        F.abs(extract_ordinal("protein_a") - extract_ordinal("protein_b")),
        F.lit(max_threshold + 1),
    )
    histogram = (
        labels.where("NOT held_out AND same_operon IS NOT NULL")
        .where(has_ordinal("protein_a") & has_ordinal("protein_b") & same_scaffold)
        .withColumns(
            {
                "distance": distance,
                "protein": F.expr("explode(array(protein_a, protein_b))"),
            }
        )
        .join(matched, PROTEIN_KEY, "left_semi")
        .groupBy("label_id", "same_operon", "distance")
        .count()
        .where("count = 2")
        .groupBy("distance")
        .agg(
            F.expr("count_if(same_operon) AS n_true"),
            F.expr("count_if(NOT same_operon) AS n_false"),
        )
    )
    # Add an empty bin so every threshold appears even if there are no usable labels.
    metrics = (
        histogram.union(labels.sparkSession.range(1).selectExpr("id", "id", "id"))
        .selectExpr("*", f"explode(sequence(1, {max_threshold})) AS threshold")
        .groupBy("threshold")
        .agg(
            F.expr("sum(IF(distance <= threshold, n_true, 0)) AS n_tp"),
            F.expr("sum(IF(distance <= threshold, n_false, 0)) AS n_fp"),
            F.expr("sum(IF(distance > threshold, n_true, 0)) AS n_fn"),
        )
        .selectExpr(
            "*", "coalesce(try_divide(2 * n_tp, 2 * n_tp + n_fp + n_fn), 0) AS f1"
        )
    )
    best_threshold = F.expr("max_by(threshold, struct(f1, -threshold))")
    return (
        metrics.agg(
            F.expr("collect_list(struct(*)) AS rated"), best_threshold.alias("best")
        )
        .selectExpr("inline(rated)", "best")
        .selectExpr(*metrics.columns, "threshold = best AS is_best")
    )
