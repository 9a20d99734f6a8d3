"""Test block-wise window operations against plain Python implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from nearloci.operators.ordered import (
    merge_chains,
    concat_in_order,
    add_row_numbers,
    rank_by_count,
    add_running_aggregate,
    sort_with_salt,
)
from nearloci.session import temporary_conf
from tests.support import to_multiset, make_df

SCHEMA = "key string, at bigint, value bigint"


def random_rows(density):
    rng = random.Random(3)
    return [
        (key, pos, rng.randrange(50))
        for key in "ab"
        for pos in range(150)
        if rng.random() < density
    ]


@pytest.mark.parametrize("density", [0.05, 0.5, 1.0])
def test_chains_merge_across_any_number_of_blocks(spark, tiny_limits, density):
    rows, expected = random_rows(density), []
    for key, group in groupby(rows, lambda row: row[0]):
        runs = groupby(
            enumerate(group), lambda indexed_row: indexed_row[1][1] - indexed_row[0]
        )
        for chain_id, run in enumerate(([row for _, row in run] for _, run in runs), 1):
            expected.append(
                (key, run[0][1], run[-1][1], [row[2] for row in run], chain_id)
            )
    chains_df = merge_chains(
        make_df(spark, rows, SCHEMA).withColumn("items", F.array("value")),
        ["key"],
        "at",
        linked=lambda previous: F.col("first_at") - previous("last_at") == 1,
        merge=[concat_in_order("items")],
    )
    assert to_multiset(chains_df) == to_multiset(expected)


@pytest.mark.parametrize(("aggregate", "fold"), [("sum", None), ("max", max)])
def test_running_aggregates_continue_across_blocks(spark, tiny_limits, aggregate, fold):
    rows, expected = random_rows(0.4), []
    for group in (list(group) for _, group in groupby(rows, lambda row: row[0])):
        preceding_totals = [None, *accumulate((row[2] for row in group), fold)]
        expected += [(*row, total) for row, total in zip(group, preceding_totals)]
    assert to_multiset(
        add_running_aggregate(
            make_df(spark, rows, SCHEMA), ["key"], "at", aggregate, "value", "total"
        )
    ) == to_multiset(expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = sorted(random_rows(0.5) + [("a", 70, 0)] * 60)
    sorted_df = sort_with_salt(
        make_df(spark, rows, SCHEMA).repartition(5), ["key", "at", "value"]
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        global_df = add_row_numbers(sorted_df, "n")
        per_key_df = add_row_numbers(sorted_df, "n", ["key"], value=F.max)
    assert to_multiset(global_df) == to_multiset(
        (*row, n) for n, row in enumerate(rows, 1)
    )
    groups = [list(group) for _, group in groupby(rows, lambda row: row[0])]
    assert to_multiset(per_key_df) == to_multiset(
        (key, pos, max(row[2] for row in group), n)
        for group in groups
        for n, (key, pos, _) in enumerate(group, 1)
    )


def test_ties_share_a_rank(spark):
    counts_df = make_df(spark, [(5,), (9,), (5,), (1,)], "n bigint")
    assert to_multiset(
        rank_by_count(counts_df, "n", "rank", descending=True)
    ) == to_multiset([(9, 1), (5, 2), (5, 2), (1, 4)])
