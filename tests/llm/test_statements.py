"""Compare query results with their reference SQL run in DuckDB."""

import random

import duckdb
import pyarrow as pa
import pytest

from nearloci.llm import queries
from nearloci.llm.statements import load_sql
from tests.llm.corpus import (
    documents,
    make_embeddings_df,
    make_edge_case_rows,
    make_edge_case_vectors,
    make_prose,
    write_tables,
)
from tests.support import to_multiset

QUERIES_BY_STATEMENT = {
    "line_dedup": queries.line_dedup,
    "base_quality_counts": queries.quality_rules,
    "warc_round_trip": queries.warc_round_trip,
    "benchmark_contamination": queries.benchmark_contamination,
    "centroid_clusters": queries.centroid_clusters,
    "jaccard_groups": queries.jaccard_groups,
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    rows = [(i, *row[1:]) for i, row in enumerate(make_edge_case_rows(long_words=2000))]
    texts = [row[1] for row in rows]
    benchmark_texts = [
        *(text and text[:250] for text in texts[20:]),
        make_prose(random.Random(1), 30),
        "of the",
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, rows).toArrow(),
        pages=pa.table(
            {
                "page_id": range(2 * len(texts)),
                "url": texts[::-1] * 2,
                "html": texts * 2,
            }
        ),
        benchmark=pa.table(
            {"item_id": range(len(benchmark_texts)), "text": benchmark_texts}
        ),
        embeddings=make_embeddings_df(
            spark, [(i, row[1]) for i, row in enumerate(make_edge_case_vectors(64))]
        ).toArrow(),
    )


@pytest.mark.parametrize("tables", ["sample_folder", "odd_folder"])
@pytest.mark.parametrize("name", QUERIES_BY_STATEMENT)
def test_query_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(load_sql(name)).to_arrow_table()
    result = (
        QUERIES_BY_STATEMENT[name](spark, folder)
        .toArrow()
        .select(range(expected.num_columns))
    )
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert to_multiset(result) == to_multiset(expected)
