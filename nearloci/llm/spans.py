"""Utilities for document spans in bytes, words or lines: ``start`` is zero-based and ``end`` is exclusive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import KEY, bind_once


def merge_spans(spans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array, grouped by the key and ``by`` columns."""
    endpoints = spans.groupBy(*KEY, *by).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    starts = F.expr(
        "filter(starts, (place, i) -> coalesce(place > get(ends, i - 1), true))"
    ).alias("start")
    ends = F.expr(
        "filter(ends, (place, i) -> coalesce(get(starts, i + 1) > place, true))"
    ).alias("end")
    return endpoints.select(*KEY, *by, F.arrays_zip(starts, ends).alias("spans"))


def spans_or_empty(spans: Column) -> Column:
    """Replace null with an empty span array."""
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def covered_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def parts_outside_spans(
    column: Column,
    spans: Column,
    length_fn: Callable[[Column], Column],
    slice_fn: Callable[[Column, Column, Column], Column],
) -> Column:
    """Return a value's slices outside merged spans; ``length_fn`` and ``slice_fn`` are Spark functions for its type."""

    def extract_gaps(value: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], length_fn(value))
        return F.zip_with(
            starts, ends, lambda start, end: slice_fn(value, start + 1, end - start)
        )

    return bind_once(column, extract_gaps)
