"""Queries that run the corpus operators with standard settings on full tables in a folder of Parquet tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). See each operator for how it handles nulls,
duplicate rows and empty tables.
"""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.llm import web
from nearloci.llm.centroid_clustering import cluster_embeddings
from nearloci.llm.decontamination import find_contamination
from nearloci.llm.documents import text_or_empty
from nearloci.llm.importance_resampling import draw, fit_importance, importance_weights
from nearloci.llm.jaccard_join import JaccardJoin
from nearloci.llm.language_id import identify_languages, train_text_model
from nearloci.llm.line_dedup import remove_repeated_lines
from nearloci.llm.mixing import document_sizes, plan_mix
from nearloci.llm.positional_index import PositionalIndex
from nearloci.llm.quality_classifier import score_quality, train_quality_model
from nearloci.llm.quality_rules import apply_quality_rules
from nearloci.llm.simhash import near_duplicate_groups
from nearloci.llm.spans import covered_length
from nearloci.llm.substring_dedup import remove_repeated_passages
from nearloci.llm.token_counts import count_tokens
from nearloci.llm.warc import resolve_revisits, read_archives, write_archives
from nearloci.operators.ordered import add_row_numbers
from nearloci.workspace import new_scratch_path

N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, nulls last."""
    ranked = add_row_numbers(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source")), "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a subword classifier trained on the quality labels that are not held out."""
    docs = read_table(spark, folder, "documents")
    labels = (
        read_table(spark, folder, "labels")
        .where(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scores = score_quality(docs, train_quality_model(docs, labels))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the three-line windows that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines_removed",
        F.size("removed_lines").cast("long").alias("n_spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every page and document; each row has either a ``page_id`` or a ``doc_id``.

    The text model is trained on the documents' language tags. Pages are classified by visible text, markup
    and URL; documents by tag, source, and text scored with a leave-one-out model.
    """
    docs = read_table(spark, folder, "documents")
    pages = read_table(spark, folder, "pages")
    pages_and_docs = pages.select(
        "page_id",
        web.extract_visible_text(F.col("html")).alias("text"),
        web.extract_html_language(F.col("html")).alias("lang"),
        web.extract_host(F.col("url")).alias("source"),
    ).unionByName(
        docs.selectExpr("doc_id", "text", "lang", "source", "lang AS label"),
        allowMissingColumns=True,
    )
    signal_cols = {
        "declared": F.col("lang"),
        "host": F.col("source"),
        "trained_as": F.col("label"),
    }
    predictions = identify_languages(
        pages_and_docs, train_text_model(docs), **signal_cols, carry=["page_id"]
    )
    return predictions.drop("text_hash")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts, distances from its language's distributions, and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, folder, "documents")).drop("text_hash")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document; the tokenizer is loaded from ``$TOKENIZER_DIR`` by default."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, folder, "documents"), path)
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a maximum Hamming distance of 2."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read back each page's metadata."""
    archives = write_archives(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    pages = resolve_revisits(read_archives(archives, with_payloads=False))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's remaining text and removal statistics.

    The digest covers the retained bytes; in ``text``, a character split by a removal becomes the replacement
    character. A passage of over 50 words can be shorter than 400 bytes, so such repeated passages are also reported.
    """
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window=400, passage_words=51
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        covered_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
        covered_length(F.col("repeated_words")).alias("n_repeated_words"),
        (F.size("repeated_words") > 0).alias("has_repeated_passage"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, using each at most three times."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    usage = plan_mix(sizes, source_weights(sizes)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    index = PositionalIndex.build(read_table(spark, folder, "documents"))
    contamination = find_contamination(index, read_table(spark, folder, "benchmark"))
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(item_ids, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign 64-dimensional embeddings to 40 clusters in five iterations, reporting inertia and centroid hashes."""
    embeddings = read_table(spark, folder, "embeddings")
    assignments, clusters = cluster_embeddings(
        embeddings, n_dimensions=64, n_clusters=40, n_rounds=5, seed=2
    )
    (inertia,) = clusters.agg(F.sum("inertia")).first()
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct three-word shingle count and its group at a Jaccard threshold of 0.9."""
    join = JaccardJoin.build(
        read_table(spark, folder, "documents"),
        shingle_words=3,
        threshold=Fraction(9, 10),
    )
    return join.groups().drop("text_hash")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight every document by similarity to the benchmark, and rank those selected in a 25% weighted sample."""
    docs = read_table(spark, folder, "documents")
    weights = importance_weights(
        docs, fit_importance(docs, read_table(spark, folder, "benchmark"))
    )
    return draw(weights, Fraction(1, 4), seed=7).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
