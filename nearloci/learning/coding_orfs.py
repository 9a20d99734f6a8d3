"""Train a classifier on external gene calls to predict which six-frame ORFs are real genes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.names import extract_scaffold
from nearloci.learning import classifier
from nearloci.operators.genes import stop_position
from nearloci.operators.joins import join_aggregate
from nearloci.operators.self_training import orfs_with_coding_evidence
from nearloci.schemas import PROTEIN_KEY, SCAFFOLD_KEY
from nearloci.session import run_concurrently
from nearloci.workspace import materialize

FEATURES = [
    "ln(n_bases)",
    "coding_bits / n_bases",
    "asinh(coding_bits / 10)",
    "shadowed",
    "shadowed = 0",
]


def _build_orf_features(scaffolds: DataFrame) -> DataFrame:
    return orfs_with_coding_evidence(scaffolds).selectExpr(
        "*", "end_pos - start_pos + 1 AS n_bases"
    )


def score_orfs(scaffolds: DataFrame, model: classifier.Model) -> DataFrame:
    """Predict the ``probability`` that each six-frame ORF in new genomes is a gene."""
    return _build_orf_features(scaffolds).select(
        *PROTEIN_KEY, classifier.probability(model, FEATURES).alias("probability")
    )


def learn_coding_orfs(
    scaffolds: DataFrame, calls: DataFrame, model_path: str, n_folds: int = 3
) -> DataFrame:
    """Return out-of-fold predictions for every six-frame ORF, and save a model trained on all labels.

    An ORF ``is_called`` if an external gene call ends at its stop; the label is null in genomes without calls. Genomes
    are hashed by name into ``n_folds`` folds, and each fold is scored by a model trained on the others.
    """
    join_keys = [*SCAFFOLD_KEY, "strand", "stop"]
    stops = (
        calls.withColumns(
            {"scaffold": extract_scaffold("protein"), "stop": stop_position()}
        )
        .select(*join_keys)
        .distinct()
    )
    orf_features, stops = run_concurrently(
        calls.sparkSession,
        partial(_build_orf_features, scaffolds),
        partial(materialize, stops),
    )
    flagged = orf_features.withColumn("stop", stop_position()).join(
        stops.selectExpr("*", "true AS hit"), join_keys, "left"
    )
    orfs = materialize(
        join_aggregate(
            flagged,
            stops.selectExpr("genome", "false AS miss").distinct(),
            ["genome"],
            "left",
        ).selectExpr(
            *PROTEIN_KEY,
            "coalesce(hit, miss) AS is_called",
            "n_bases",
            "coding_bits",
            "shadowed",
            f"int(pmod(xxhash64(genome), {n_folds})) AS fold",
        )
    )

    def fit_excluding_fold(fold: int) -> classifier.Model:
        return classifier.fit(orfs.where(F.col("fold") != fold), FEATURES, "is_called")

    def fit_and_save() -> None:
        classifier.save(
            orfs.sparkSession, classifier.fit(orfs, FEATURES, "is_called"), model_path
        )

    *models, _ = run_concurrently(
        orfs.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in range(n_folds)),
        fit_and_save,
    )
    fold_probabilities = F.array(
        *(classifier.probability(model, FEATURES) for model in models)
    )
    return orfs.select(
        *PROTEIN_KEY,
        "is_called",
        F.get(fold_probabilities, "fold").alias("probability"),
    )
