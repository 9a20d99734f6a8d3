import random
import re

import pytest

from nearloci.llm import positional_index, queries
from nearloci.llm.decontamination import decontaminate, find_contamination
from nearloci.llm.positional_index import TERM_PATTERN, PositionalIndex
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, read_rows
from tests.support import to_multiset, make_df

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def match_phrase(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        end = start + 1
        for term in phrase[1:]:
            end = [*words, term].index(term, min(end, len(words))) + 1
        if end <= len(words) and end - start <= len(phrase) + slop:
            yield start, end


def naive_contamination(rows, items):
    items_by_ngram = {}
    for item_id, words in ((item_id, extract_terms(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, words in ((row[0], extract_terms(row[1])) for row in rows):
        hit_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        yield doc_id, len(words), len(hit_positions), sorted(item_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def collect_contamination(docs, items, **kwargs):
    result = find_contamination(
        PositionalIndex.build(docs),
        make_df(docs.sparkSession, items, BENCHMARK_SCHEMA),
        **kwargs,
    )
    return to_multiset(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_search_matches_full_scan(
    spark, tmp_path, monkeypatch, tiny_limits, slop
):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(positional_index, "MAX_FILTER_BITS", 128)
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aaabbcdé", k=rng.randint(0, 30)))) for n in range(80)
    ]
    phrases = [
        (bytes([n]), rng.choices("aabbcdéz", k=rng.randint(1, 5))) for n in range(40)
    ]
    PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"))
    phrases_df = make_df(
        spark, [*phrases, (b"none", [])], "phrase_id binary, terms array<string>"
    )
    result = PositionalIndex(spark, str(tmp_path / "index")).search(phrases_df, slop)
    assert to_multiset(result.drop("text_hash")) == to_multiset(
        (n, key, *span)
        for n, text in rows
        for key, phrase in phrases
        for span in match_phrase(extract_terms(text), phrase, slop)
    )


def test_batch_phrase_search_uses_three_scans_and_prunes_segments(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 20_000)
    rng = random.Random(2)
    candidate_counts = []
    original_matches = PositionalIndex._matches
    monkeypatch.setattr(
        PositionalIndex,
        "_matches",
        lambda *args: candidate_counts.append(args[1].count())
        or original_matches(*args),
    )
    rows = [(doc_id, make_prose(rng, 500)) for doc_id in range(200)]
    items = [(item_id, make_prose(rng, 100)) for item_id in range(300)] + [
        (300, rows[7][1][:300])
    ]
    assert collect_contamination(documents(spark, rows), items) == to_multiset(
        naive_contamination(rows, items)
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*\bterm#[^\]]*\b(?:n|positions)#",
                "".join(stored_plans),
            )
        )
        == 3
    )
    assert 30 < candidate_counts[0] < 300


def test_document_is_contaminated_at_five_percent_word_overlap(spark):
    item = " ".join(f"w{i}" for i in range(13))
    prefix, last_word = item.rsplit(" ", 1)
    rows = [
        (1, "x " * 247 + item),
        (2, "x " * 248 + item),
        (3, item.upper().replace(" ", "_,\n")),
    ]
    rows += [(4, prefix), (5, last_word)]
    matched = [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (3, 13, 13, [7], True),
    ]
    unmatched = [(4, 12, 0, [], False), (5, 1, 0, [], False)]
    assert collect_contamination(
        documents(spark, rows).coalesce(1), [(7, item)]
    ) == to_multiset(matched + unmatched)


def test_proximity_search_matches_phrase_with_inserted_word(spark):
    item = make_prose(random.Random(1), 13)
    docs = documents(spark, [(1, item.replace(" ", " indeed ", 1))])
    assert collect_contamination(docs, [(7, item)], slop=1) == to_multiset(
        [(1, 14, 14, [7], True)]
    )


def test_edge_case_rows_and_items_match_brute_force(spark, odd_docs):
    texts = {row[0]: row[1] for row in make_edge_case_rows()}
    items = [
        (9, texts[36]),
        (9, texts[36]),
        (10, texts[36][:200]),
        (None, texts[40]),
        (3, texts[50][900:1200]),
    ]
    items += [(4, None), (5, "..."), (6, "ONE"), (7, "of the"), (8, "😀")]
    expected = list(naive_contamination(make_edge_case_rows(), items))
    assert collect_contamination(odd_docs, items) == to_multiset(expected)
    clean_docs = decontaminate(odd_docs, make_df(spark, items, BENCHMARK_SCHEMA))
    assert clean_docs.columns == odd_docs.columns
    expected_clean = (
        row[:2]
        for row, (*_, is_contaminated) in zip(make_edge_case_rows(), expected)
        if not is_contaminated
    )
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(
        expected_clean
    )


def test_handles_empty_inputs_and_null_text(spark, no_docs):
    assert not collect_contamination(no_docs, [(1, "some words")])
    assert collect_contamination(
        documents(spark, [(1, "a b"), (2, None)]), []
    ) == to_multiset([(1, 2, 0, [], False), (2, 0, 0, [], False)])


def test_query_matches_brute_force(spark, sample_folder):
    expected = naive_contamination(
        read_rows(sample_folder, "documents"), read_rows(sample_folder, "benchmark")
    )
    result = queries.benchmark_contamination(spark, sample_folder).drop("items_sha256")
    assert to_multiset(result) == to_multiset(
        (*fields, len(item_ids), is_contaminated)
        for *fields, item_ids, is_contaminated in expected
    )
