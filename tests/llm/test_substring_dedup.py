import hashlib
import os
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearloci.llm import collection_bwt, queries, substring_dedup, window_pieces
from nearloci.llm.collection_bwt import build_index
from nearloci.llm.substring_dedup import remove_repeated_passages
from nearloci.llm.window_pieces import Window, split_into_pieces, find_duplicate_windows
from nearloci.storage import TaskFolder
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, read_rows
from tests.support import to_multiset, random_text


def naive_substring_dedup(rows, window):
    """Yield each row's ID, removed spans and kept bytes by counting every window."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[hash(text[pos : pos + window])] > 1:
                mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        yield row[0], spans, bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )


def repeated_words(rows, size):
    """Count the words in each row covered by a duplicated n-gram of ``size`` words."""
    texts = [(row[1] or "").encode().split() for row in rows]
    ngram_hashes = [
        [hash(tuple(words[pos : pos + size])) for pos in range(len(words) - size + 1)]
        for words in texts
    ]
    counts = Counter(ngram for hashes in ngram_hashes for ngram in hashes)
    return [
        len(
            {
                pos + n
                for pos, ngram in enumerate(hashes)
                if counts[ngram] > 1
                for n in range(size)
            }
        )
        for hashes in ngram_hashes
    ]


def collect_deduplicated(docs, window):
    rows = (
        remove_repeated_passages(docs, window)
        .select("doc_id", "removed_spans", "kept_bytes")
        .collect()
    )
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@settings(deadline=None)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_bwt_index_matches_sorted_suffixes(tmp_path_factory, strings):
    folder = tmp_path_factory.mktemp("rounds")
    symbols = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(string) for string in strings])
    index = build_index(symbols, lengths, TaskFolder(folder.as_uri()))
    positions = list(zip(*index.suffix_array()))
    suffixes = [strings[string_id][offset:] for string_id, offset in positions]
    assert sorted(positions) == [
        (string_id, pos)
        for string_id, string in enumerate(strings)
        for pos in range(len(string) + 1)
    ]
    assert suffixes == sorted(suffixes)
    assert list(index.common_prefixes) == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)),
    ]
    assert all(
        byte == strings[string_id][offset - 1]
        for byte, (string_id, offset) in zip(index.transform, positions)
        if offset
    )
    assert not any(folder.iterdir())


def find_indexed_duplicates(texts, window, folder):
    """Index all pieces as one shard and return the text index and start of each duplicate window."""
    slack = window.slack(0.5)
    width = window.unit_bytes
    pieces = split_into_pieces(texts, window, slack, 0)
    parts = []
    for text_idx, start, size, anchor_pos in zip(
        pieces.text_no, pieces.start, pieces.size, pieces.anchor_at
    ):
        piece_bytes = texts[text_idx][start * width : (start + size) * width]
        parts.append(
            piece_bytes[: anchor_pos * width]
            + piece_bytes[(anchor_pos + window.size - slack) * width :]
        )
    table = pa.table(
        pieces._asdict() | {"text": parts, "is_repeated": pieces.reach > pieces.size}
    )
    return {
        (pieces.text_no[row], pieces.start[row] + offset)
        for row, first, end in zip(
            *find_duplicate_windows(table, window, slack, TaskFolder(folder.as_uri()))
        )
        for offset in range(
            first, end + pieces.reach[row] - pieces.size[row] - window.size + 1
        )
    }


@pytest.mark.parametrize(
    "window",
    [Window(17), Window(35), Window(70), Window(5, "words"), Window(18, "words")],
)
def test_indexed_duplicate_windows_match_brute_force(tmp_path, window):
    rng = random.Random(window.size)
    width = window.unit_bytes
    source = random_text(rng, "ab\0 ", 900)
    spans = [sorted(rng.sample(range(900), 2)) for _ in range(8)]
    texts = [
        "".join(char if rng.random() < 0.98 else "b" for char in source[a:b])
        for a, b in spans
    ] + ["ab " * 99]
    texts = [
        text
        for text in (window.encode(text.encode()) for text in texts)
        if len(text) >= window.size * width
    ]
    windows = {
        (text_idx, pos): text[pos * width : (pos + window.size) * width]
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) // width - window.size + 1)
    }
    counts = Counter(windows.values())
    assert find_indexed_duplicates(texts, window, tmp_path) == {
        position for position, content in windows.items() if counts[content] > 1
    }


def test_shard_pieces_share_one_file_per_index_round(tmp_path, monkeypatch):
    writes = []
    round_file_cls = collection_bwt._RoundFile
    monkeypatch.setattr(
        collection_bwt,
        "_RoundFile",
        lambda *arrays: writes.append(1) or round_file_cls(*arrays),
    )
    text = make_prose(random.Random(3), 20_000).encode()
    assert len(find_indexed_duplicates([text, text], Window(400), tmp_path)) == 2 * (
        len(text) - 399
    )
    assert len(writes) <= 400 // window_pieces.SYMBOL_BYTES + 2


def test_empty_index_removes_nothing(spark, monkeypatch):
    def build_empty_index(symbols, lengths, folder):
        index = build_index(symbols, lengths, folder)
        return replace(
            index, **{name: values[:0] for name, values in vars(index).items()}
        )

    monkeypatch.setattr(window_pieces, "build_index", build_empty_index)
    rows = [(doc_id, make_prose(random.Random(4), 300)) for doc_id in range(3)] + [
        (3, "x" * 900)
    ]
    assert all(
        spans == () for _, spans, _ in collect_deduplicated(documents(spark, rows), 400)
    )


def test_minimum_duplicate_length_equals_window_size(spark):
    rng = random.Random(1)
    too_short = random_text(rng, "abcdefgh", 399)
    full_window = random_text(rng, "abcdefgh", 400)
    rows = [
        (1, f"1{too_short}1"),
        (2, f"2{too_short}2"),
        (3, f"33{full_window}"),
        (4, f"{full_window}4"),
    ]
    rows += [(5, full_window[:200]), (6, full_window[200:])]
    results = {
        doc_id: rest
        for doc_id, *rest in collect_deduplicated(documents(spark, rows), 400)
    }
    assert results.pop(3) == [((2, 402),), b"33"] and results.pop(4) == [
        ((0, 400),),
        b"4",
    ]
    assert all(spans == () for spans, _ in results.values())


@pytest.mark.parametrize("window", [1, 9, 20, 56])
def test_dense_duplicates_match_brute_force_when_groups_exceed_shard_size(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "SHARD_PIECES", 5)
    monkeypatch.setattr(substring_dedup, "MAX_GROUP_PIECES", 5)
    monkeypatch.setattr(substring_dedup, "PART_BYTES", 64)
    monkeypatch.setattr(window_pieces, "WINDOWS_AT_ONCE", 16)
    rng = random.Random(window)
    shared = random_text(rng, "abé", max(14, window * 7 // 10))
    texts = [
        random_text(rng, "abé", rng.randint(0, 9)) + shared + random_text(rng, "abé", 9)
        for _ in range(150)
    ]
    texts += [
        random_text(rng, "ab", 300),
        "c" * 20,
        "d" * 21,
        "xyz" * 40 + "q",
        "0123456789" * 3,
    ]
    rows = list(enumerate(texts))
    assert collect_deduplicated(documents(spark, rows), window) == Counter(
        naive_substring_dedup(rows, window)
    )


def test_high_frequency_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP_PIECES", 64)
    rng = random.Random(2)
    passages = [make_prose(rng, 200)[:size] for size in (380, 900)]
    rows = [
        (n, make_prose(rng, 20) + passages[n % 2] + make_prose(rng, 20))
        for n in range(400)
    ]
    assert collect_deduplicated(documents(spark, rows), 400) == Counter(
        naive_substring_dedup(rows, 400)
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_deduplicated(odd_docs, 400) == Counter(
        naive_substring_dedup(make_edge_case_rows(), 400)
    )


def test_reports_repeated_words_below_window_size_ignoring_whitespace(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP_PIECES", 2)
    rng = random.Random(5)
    passage = [random_text(rng, "abc", 3) for _ in range(51)]
    rows = [
        (n, " \t"[n % 2].join([*[f"w{n}"] * n, *passage[: 50 + (n > 3)], f"end{n}"]))
        for n in range(9)
    ]
    rows.append((9, None))
    results = (
        remove_repeated_passages(documents(spark, rows), passage_words=51)
        .orderBy("doc_id")
        .collect()
    )
    assert [[*map(tuple, row.repeated_words)] for row in results] == [
        [(n, n + 51)] * (3 < n < 9) for n in range(10)
    ]
    assert not any(row.removed_spans for row in results)


def test_empty_input_returns_empty_result(no_docs):
    result = remove_repeated_passages(no_docs)
    assert (
        result.columns == [*no_docs.columns, "removed_spans", "kept_bytes"]
        and result.isEmpty()
    )


def test_query_matches_brute_force(spark, sample_folder):
    rows = read_rows(sample_folder, "documents")
    expected = []
    for (doc_id, spans, kept_bytes), n_words in zip(
        naive_substring_dedup(rows, 400), repeated_words(rows, 51)
    ):
        n_removed = sum(end - start for start, end in spans)
        sizes = (len(kept_bytes) + n_removed, n_removed, len(spans))
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                *sizes,
                digest,
                kept_bytes.decode(errors="replace"),
                n_words,
                n_words > 0,
            )
        )
    assert to_multiset(queries.substring_dedup(spark, sample_folder)) == to_multiset(
        expected
    )
