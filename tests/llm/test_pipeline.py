import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from nearloci.session import temporary_conf
from nearloci.workspace import materialize
from tests.llm.corpus import (
    CLASHING_NAMES,
    LANGUAGES,
    documents,
    make_multilingual_rows,
    make_edge_case_rows,
    make_prose,
    read_rows,
    words,
    write_tables,
)
from tests.support import to_multiset

# IDs that each stage drops when applied directly to the edge-case rows.
DROPPED_EDGE_CASE_IDS = {
    "language_id": [30, 31, 32, 34, 35, None, 2**63 - 1],
    "line_dedup": [37, None],
    "simhash_near_dedup": [31, 32, 35, 37, 40, None, None],
    "decontamination": [],
}


def test_each_stage_drops_its_injected_rows(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (100 + n, make_prose(rng, 150, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*LANGUAGES] * 12)
    ]
    benchmark_text = make_prose(rng, 40)
    single_line = make_prose(rng, 400, line_words=400)
    unique_text = make_prose(rng, 60)
    injected_rows = [
        (1, "12 345 !?"),
        (2, "Жил был ёж, и он шёл через тёмный лес", None),
        (200, rows[0][1]),
    ]
    injected_rows += [
        (201, f"{unique_text}\n{rows[3][1]}"),
        (5, single_line),
        (6, single_line.upper()),
        (7, f"{make_prose(rng, 99)} {benchmark_text}"),
    ]
    docs = documents(spark, rows + injected_rows)
    folder = write_tables(
        tmp_path,
        documents=docs.toArrow(),
        benchmark=pa.table({"item_id": [1], "text": [benchmark_text]}),
    )

    texts, dropped_ids, dtypes = (
        dict(row[:2] for row in rows + injected_rows),
        [],
        docs.dtypes,
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        output_rows = docs.collect()
        assert docs.dtypes == dtypes and all(
            row.n_chars == len(row.text) for row in output_rows
        )
        dropped_ids.append(texts.keys() - {row.doc_id for row in output_rows})
        texts = {row.doc_id: row.text for row in output_rows}
    assert dropped_ids == [{1, 2}, {200}, {6}, {7}]
    assert texts == {**dict(row[:2] for row in rows), 201: unique_text, 5: single_line}

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(texts[row.doc_id].startswith(row.text) for row in mixed_rows)
    words_per_source = [
        sum(len(words(row.text)) for row in mixed_rows if row.source == f"s{i}")
        for i in range(4)
    ]
    assert [count / words_per_source[2] for count in words_per_source] == pytest.approx(
        [5, 2, 1, 5], rel=0.01
    )


def test_retains_all_languages_and_corrects_wrong_tags(spark):
    rows = make_multilingual_rows(140)
    tagged = [
        (doc_id, text, {0: None, 1: rows[-1][2]}.get(doc_id, tag))
        for doc_id, text, tag in rows
    ]
    filtered_df = corpus_pipeline.filter_known_languages(
        spark, documents(spark, tagged), ""
    )
    assert to_multiset(filtered_df.select("doc_id", "text", "lang")) == to_multiset(
        rows
    )


def test_untagged_corpus_passes_through_with_warning_or_is_tagged_from_examples(spark):
    rows = make_multilingual_rows(3)
    untagged_df = documents(spark, [(*row[:2], None) for row in rows[::2]])
    with pytest.warns(UserWarning, match="No text has a language tag"):
        assert to_multiset(
            corpus_pipeline.filter_known_languages(spark, untagged_df, "")
        ) == to_multiset(untagged_df)
    filtered_df = corpus_pipeline.filter_known_languages(
        spark, untagged_df, "", examples=documents(spark, rows[1::2])
    )
    assert to_multiset(filtered_df.select("doc_id", "text", "lang")) == to_multiset(
        rows[::2]
    )


def test_line_and_simhash_dedup_drop_near_duplicates_and_keep_originals(
    spark, sample_folder
):
    rng, texts = random.Random(2), [
        row[1] for row in read_rows(sample_folder, "documents")
    ]
    doc_frequency = Counter(line for text in texts for line in set(text.split("\n")))
    texts = [
        text
        for text in texts
        if text.count("\n") >= 3
        and all(doc_frequency[line] == 1 for line in text.split("\n"))
    ]
    originals = list(enumerate(texts[:300]))
    near_duplicates = []
    for doc_id, text in originals:
        word = rng.choice(list(re.finditer(r"\S+", text)))
        near_duplicates.append(
            (1000 + doc_id, f"{text[: word.start()]}changed{text[word.end() :]}")
        )

    line_deduplicated_df = materialize(
        corpus_pipeline.deduplicate_lines(
            spark, documents(spark, originals + near_duplicates), ""
        )
    )
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.deduplicate_by_simhash(
            spark, line_deduplicated_df, ""
        ).collect()
    }
    assert len(originals) > 100 and sum(
        doc_id >= 1000 for doc_id in retained_ids
    ) <= 0.1 * len(near_duplicates)
    assert {doc_id for doc_id, _ in originals} <= retained_ids


@pytest.mark.filterwarnings("ignore:No text has a language tag")
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_shuffles_text_at_most_once(
    spark, small_folder, odd_docs, no_docs, name, stage
):
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        stage_df = stage(spark, odd_docs, small_folder)
        plan = spark._jvm.PythonSQLUtils.explainString(
            stage_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) <= 1
    result = stage_df.toArrow()
    assert result.column_names[: len(odd_docs.columns)] == odd_docs.columns
    assert set(to_multiset(result.select(CLASHING_NAMES))) == {
        ("extra",) * len(CLASHING_NAMES)
    }
    if name in DROPPED_EDGE_CASE_IDS:
        assert result.num_columns == len(odd_docs.columns)
        assert to_multiset(result.select(["doc_id"])) + to_multiset(
            zip(DROPPED_EDGE_CASE_IDS[name])
        ) == to_multiset(row[:1] for row in make_edge_case_rows())
    else:
        assert sum(result["taken"].to_pylist()) == sum(
            len(words(row[1])) for row in make_edge_case_rows()
        )
    assert stage(spark, no_docs, small_folder).isEmpty()
