"""The document schema shared by all corpus operators, and helpers for joining their results back to the documents.

A document table has an integer ``doc_id`` and a string ``text``; both are nullable, and ids need not be unique.
The document key is the id plus a hash of the text, so only rows that match on both are *duplicate rows*.
Operators work on narrow tables with that key. Other columns are never read, and an input column with the same
name as a result column is overwritten.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearloci.kernels.arrays import slice_batch
from nearloci.operators.joins import broadcast_if_small, prefilter_by_keys
from nearloci.session import temporary_conf
from nearloci.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\x0c\r"

BATCH_BYTES = 3 << 20
WORD_BLOCK_BYTES = 1 << 18
_REST_OF_WORD = re.compile(rb"\S*")

KEY = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_key_and_bytes(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key and the text as UTF-8 bytes, the input format that tasks expect."""
    return docs.select(
        *key_columns(), text_or_empty().cast("binary").alias("text"), *extra_columns
    )


def seeded_digest(seed: int, id_column: str) -> Column:
    """Return the hex SHA-256 of ``SEED:ID``, for deterministic sampling. A null id is treated as an empty string."""
    return F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256
    )


def corpus_order() -> list[Column]:
    """Return the sort columns for keyed documents: id (nulls last), then text hash."""
    return [F.isnull("doc_id").alias("has_no_id"), F.col("doc_id"), F.col("text_hash")]


def with_columns_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimizer would inline a plain alias into every filter and lambda that references it, re-evaluating it for
    each array element. A generator acts as an optimization barrier.
    """
    record = F.struct(*(value.alias(name) for name, value in values.items()))
    return rows.select("*", F.inline_outer(F.array(record)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func`` to it; the expression-level form of :func:`with_columns_once`."""
    return F.transform(F.array(value), func)[0]


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
    is_narrow: bool = False,
) -> DataFrame:
    """Add or replace columns of ``docs`` using keyed ``results``, which have at most one row per document.

    ``derive_columns`` receives that row as a struct (null if unmatched) and returns the columns by name. Results grow
    with the corpus, so they are joined to the texts with a sort-merge join, which can spill. They are broadcast only
    if their row width is bounded (``is_narrow``) and their row count turns out to be small.
    """
    key_col = unused_column_name(docs, "key")
    result_col = unused_column_name(docs, "found")
    value_cols = [name for name in results.columns if name not in KEY]
    packed_results = results.select(
        F.struct(*KEY).alias(key_col), F.struct(*value_cols).alias(result_col)
    )
    broadcast_results = broadcast_if_small(packed_results) if is_narrow else None
    keyed_docs = docs.withColumn(key_col, F.struct(*key_columns()))
    joined = keyed_docs.join(
        (
            packed_results.hint("merge")
            if broadcast_results is None
            else broadcast_results
        ),
        key_col,
        "left",
    )
    return joined.withColumns(derive_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def exclude_by_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` by key. Texts are shuffled only if the key set is too large to broadcast."""
    key_col = unused_column_name(docs, "key")
    keys = materialize(excluded.select(F.struct(*KEY).alias(key_col)))
    broadcast_keys = broadcast_if_small(keys)
    return (
        docs.withColumn(key_col, F.struct(*key_columns()))
        .join(keys if broadcast_keys is None else broadcast_keys, key_col, "left_anti")
        .drop(key_col)
    )


def select_distinct_by_key(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key appears in ``wanted``, deduplicated by key."""
    key_col = unused_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, join_key(key_columns(), KEY_SCHEMA))
    return (
        keyed_docs.join(
            wanted.select(F.struct(*KEY).alias(key_col)), key_col, "left_semi"
        )
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def join_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add the UTF-8 ``text`` to ``wanted``, which has one row per key.

    Texts without a matching key are filtered out in the scan stage.
    """
    wanted = materialize(wanted.withColumn("key", F.struct(*KEY)))
    texts = docs.select(
        join_key(key_columns(), KEY_SCHEMA).alias("key"),
        text_or_empty().cast("binary").alias("text"),
    )
    return (
        prefilter_by_keys(texts, wanted, ["key"])
        .dropDuplicates(["key"])
        .join(wanted.hint("merge"), "key")
        .drop("key")
    )


def join_key(fields: Sequence[Column], schema: str) -> Column:
    """Build a struct join key with all fields nullable. Otherwise the join would cast it, preventing shuffle reuse."""
    return F.struct(*fields).cast(StructType.fromDDL(schema))


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``rows``."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name
        for name in (f"_{base_name}{suffix}" for suffix in range(len(existing) + 1))
        if name not in existing
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to ``BATCH_BYTES``.

    By default a batch has 10,000 rows regardless of their size, and both the JVM and Python hold several off-heap
    copies of it.
    """
    return temporary_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``text``; a single text is never split."""
    for batch in batches:
        yield from slice_batch(batch, "text", size)


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode non-null UTF-8 values, substituting the replacement character for invalid bytes."""
    return (text.as_py().decode(errors="replace") for text in texts)


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Yield all words of a text in lists of about ``WORD_BLOCK_BYTES`` bytes."""
    start = 0
    while start < len(text):
        end = _REST_OF_WORD.match(text, start + WORD_BLOCK_BYTES).end()
        yield text[start:end].split()
        start = end


def replace_text(text_batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """Drop the ``text`` column from the batch and append ``columns``."""
    return pa.record_batch(
        {name: text_batch[name] for name in text_batch.schema.names if name != "text"}
        | columns
    )
