"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables. All
stages except the last preserve the input columns. Extra columns pass through regardless of name, every column is
nullable, very long texts are processed without truncation, and empty input produces empty output.
"""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.llm.decontamination import decontaminate
from nearloci.llm.documents import WORD_PATTERN, limit_arrow_batch_size, exclude_by_key
from nearloci.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    apply_language_labels,
    train_text_model,
)
from nearloci.llm.line_dedup import find_edited_copies, remove_repeated_lines
from nearloci.llm.mixing import document_sizes, plan_mix
from nearloci.llm.queries import read_table, source_weights
from nearloci.llm.simhash import drop_near_duplicates
from nearloci.workspace import materialize


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Keep documents confidently identified as a known language and set ``lang`` to the predicted language.

    The model is trained on the labels in ``examples``, which defaults to the corpus itself. Predictions override
    incorrect or null labels. Texts that are null, empty or have no letters are dropped, and duplicate rows are kept
    or dropped together. If there are no labels to train on, the input is returned unchanged with a warning.
    """
    label = F.col("lang")
    with limit_arrow_batch_size(spark):
        model = train_text_model(docs if examples is None else examples)
        if model.languages == (UNDETERMINED,):
            warnings.warn(
                "No text has a language tag, so none is identified; pass tagged examples.",
                stacklevel=2,
            )
            return docs
        training_label = label if examples is None else None
        predictions = identify_languages(
            docs,
            model,
            label,
            F.col("source"),
            carry=["lang"],
            trained_as=training_label,
        )
    return apply_language_labels(docs, predictions)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents this leaves without words.

    Edited copies of an earlier document are dropped entirely, because the next stage could not match their remaining
    text. ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged, and duplicate
    rows produce identical results.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("others")
    cleaned = remove_repeated_lines(
        exclude_by_key(
            docs.select("doc_id", "text", metadata), find_edited_copies(docs)
        )
    )
    is_changed = F.col("n_lines_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("others.n_chars"))
    row = F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        cleaned.where(~is_changed | F.col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group.

    Duplicate rows are reduced to a single row, as are texts with no words.
    """
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that appear in the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    with limit_arrow_batch_size(spark):
        return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch``, ``shard`` and ``taken`` word count.

    These three columns overwrite input columns of the same name. Texts with no words are excluded, duplicate rows
    are counted separately, and a null source sorts last.
    """
    sizes = document_sizes(docs)
    mixed = plan_mix(sizes, source_weights(sizes)).apply(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
