import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from nearloci.llm import queries
from nearloci.llm.encoders import TokenCountCache
from nearloci.llm.token_counts import count_tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    read_rows,
    tokenizer_path,
)
from tests.support import to_multiset

WORD_LEVEL_TOKENIZER = queries.TOKENIZER_FILE

# Fragments that tokenize differently if a chunk boundary falls inside or between them.
EDGE_CASE_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "<|",
        "'s",
        "'ll",
        "'",
        "don't",
        "12345",
        "!!!",
        "…",
    ),
    *("é", "́", "İ", "ΟΔΟΣ", "각", "क़", "😀", "中文", "▁", "\x00", "word", "ing"),
    *(" ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\x85", " ", " " * 40),
]


def naive_token_ids(rows, name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(tokenizer_path(name)).encode(
            [row[1] or "" for row in rows]
        )
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in rows
    ]


def naive_token_counts(rows, name):
    return [
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, naive_token_ids(rows, name))
    ]


def collect_token_counts(docs, name, **chunk_options):
    return to_multiset(
        count_tokens(docs, tokenizer_path(name), **chunk_options).select(
            "doc_id", "n_bytes", "n_tokens"
        )
    )


@pytest.mark.parametrize(
    "name", [WORD_LEVEL_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_merged_chunks_match_unchunked_tokenization(spark, name):
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([3, 30, 120, 400]))))
        for n in range(600)
    ]
    assert collect_token_counts(
        documents(spark, rows), name, chunk_chars=170, overlap=80
    ) == to_multiset(naive_token_counts(rows, name))
    rows += [(600, None)]
    encoded_df = count_tokens(
        documents(spark, rows), tokenizer_path(name), 170, 80, with_ids=True
    )
    assert to_multiset(encoded_df.select("doc_id", "token_ids")) == to_multiset(
        enumerate(naive_token_ids(rows, name))
    )


def test_overlap_increases_only_when_alignment_fails(spark):
    rng = random.Random(6)
    rows = [
        (1, make_prose(rng, 3000)),
        (2, make_prose(rng, 900) + "ab" * 330 + make_prose(rng, 900)),
        (3, "ab" * 3000),
    ]
    counts = (
        count_tokens(
            documents(spark, rows), tokenizer_path(WORD_LEVEL_TOKENIZER), 400, 128
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.doc_id, row.n_bytes, row.n_tokens) for row in counts
    ] == naive_token_counts(rows, WORD_LEVEL_TOKENIZER)
    assert [(row.overlap, row.n_chunks > 1) for row in counts] == [
        (128, True),
        (1024, True),
        (8192, False),
    ]


def test_edge_case_rows_match_unchunked_counts(odd_docs):
    expected = to_multiset(
        naive_token_counts(make_edge_case_rows(), WORD_LEVEL_TOKENIZER)
    )
    assert collect_token_counts(odd_docs, WORD_LEVEL_TOKENIZER) == expected
    assert (
        collect_token_counts(
            odd_docs, WORD_LEVEL_TOKENIZER, chunk_chars=300, overlap=100
        )
        == expected
    )


def test_words_are_reencoded_only_after_cache_eviction():
    encoded_batches = []

    def count_letters(words):
        encoded_batches.append(words.to_pylist())
        return np.array([len(word) for word in encoded_batches[-1]], np.int32)

    cache = TokenCountCache(count_letters, max_bytes=32)
    for batch in (
        [b"a", b"bb"],
        [b"ccc", b"a"],
        [],
        [b"dddd"],
        [b"bb", b"a", b"ccc"],
        [b"x" * 99, b""],
    ):
        assert cache.count(pa.array(batch, pa.binary())).tolist() == [
            len(word) for word in batch
        ]
    assert encoded_batches == [
        [b"a", b"bb"],
        [b"ccc"],
        [],
        [b"dddd"],
        [b"bb"],
        [b"x" * 99, b""],
    ]


def test_empty_input_returns_empty_result(no_docs):
    assert not collect_token_counts(no_docs, WORD_LEVEL_TOKENIZER)


def test_rejects_unsupported_tokenizer_format(no_docs):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(no_docs, "vocabulary.txt")


def test_query_matches_unchunked_counts(spark, sample_folder):
    expected = naive_token_counts(
        read_rows(sample_folder, "documents"), WORD_LEVEL_TOKENIZER
    )
    result = queries.token_counts(spark, sample_folder).drop("n_chunks")
    assert to_multiset(result) == to_multiset((*row, row[2] > 2048) for row in expected)
