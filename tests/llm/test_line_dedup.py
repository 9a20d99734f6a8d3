import random

import pytest

from nearloci.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_edge_case_rows,
    get_executed_plan,
)
from tests.support import to_multiset


def naive_line_dedup(rows, window_size=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows if row[1]}, key=lambda row: (row[0] is None, row)
    ):
        lines = text.split("\n")
        non_blank = [
            (line_number, content)
            for line_number, line in enumerate(lines)
            if (content := line.encode().strip())
        ]
        removed = set()
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, contents = zip(*non_blank[start : start + window_size])
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        results[doc_id, text] = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        ), len(removed)
    return to_multiset((row[0], *results.get(row[:2], (row[1], 0))) for row in rows)


def collect_deduplicated(docs, window_size=3):
    return to_multiset(
        remove_repeated_lines(docs, window_size).select(
            "doc_id", "text", "n_lines_removed"
        )
    )


def test_removes_later_duplicate_windows_and_merges_spans(spark, stored_plans):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, " a\r\n\nb \nc\n\nend"),
        (5, "p\nq\nr\ns\np\nq\nr"),
        (6, "a\nb\nc\nd"),
    ]
    result = remove_repeated_lines(documents(spark, rows[::-1]))
    assert {
        row.doc_id: (row.text, [tuple(span) for span in row.removed_lines])
        for row in result.collect()
    } == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [(1, 5), (6, 9)]),
        3: ("a\nb\nz\nc\nd", []),
        4: ("\nend", [(0, 4)]),
        5: ("p\nq\nr\ns", [(4, 7)]),
        6: ("", [(0, 4)]),
    }
    assert not any(
        node_name in plan
        for plan in (*stored_plans, get_executed_plan(result))
        for node_name in ("Python", "InArrow")
    )


@pytest.mark.parametrize("size", [1, 3])
def test_random_lines_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [
        (n, "\n".join(rng.choices([*"abcdefgh", "", " ", " a"], k=rng.randint(0, 12))))
        for n in range(200)
    ]
    assert collect_deduplicated(documents(spark, rows), size) == naive_line_dedup(
        rows, size
    )


def test_edge_case_rows_match_brute_force_and_preserve_columns(odd_docs):
    result = remove_repeated_lines(odd_docs).toArrow()
    assert to_multiset(
        result.select(["doc_id", "text", "n_lines_removed"])
    ) == naive_line_dedup(make_edge_case_rows())
    assert set(to_multiset(result.select(CLASHING_NAMES))) == {
        ("extra",) * len(CLASHING_NAMES)
    }


def test_document_with_many_lines_matches_brute_force(spark):
    rows = [(1, "".join(f"{i}\na\nb\nc\n" for i in range(30_000)))]
    assert collect_deduplicated(documents(spark, rows)) == naive_line_dedup(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert not collect_deduplicated(no_docs)
