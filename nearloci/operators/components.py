"""Connected components for edge lists and set-similarity graphs."""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.kernels.postings import (
    POSTING_LISTS_SCHEMA,
    PACKED_POSTINGS_SCHEMA,
    build_posting_lists,
    pack_postings,
)
from nearloci.kernels.sets import label_components
from nearloci.operators.joins import join_aggregate, join_in_blocks
from nearloci.session import run_concurrently, task_count
from nearloci.workspace import materialize

MAX_EDGES_IN_ONE_TASK = 2_000_000
MAX_SUBSETS = 1200
MAX_PIVOT_ROUNDS = 4
# A token is rare if it occurs in at most this many sets, and common otherwise.
MAX_RARE_HOLDERS = 32
BUCKET_TOKENS = 1_000_000
BUCKETS_PER_TASK = 16


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for each endpoint of the edges ``a`` to ``b``.

    The graph is contracted until it fits in one task: each node merges into its minimum-hash neighbour,
    which removes a constant fraction of the nodes regardless of path length (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    if edges.count() <= MAX_EDGES_IN_ONE_TASK:
        node_type = edges.dtypes[0][1]
        return materialize(
            edges.coalesce(1).mapInArrow(
                _label_partition, f"node {node_type}, component {node_type}"
            )
        )

    neighbours = edges.selectExpr(
        "explode(array(a, b)) AS node", "array(a, b) AS ends"
    ).selectExpr("node", "explode(ends) AS neighbour")
    min_hash_neighbour = F.min(
        F.struct(F.xxhash64("neighbour", F.lit(seed)), "neighbour")
    )["neighbour"]
    node_groups = materialize(
        neighbours.groupBy("node").agg(min_hash_neighbour.alias("group"))
    )
    contracted = (
        edges.join(node_groups.toDF("a", "group_a"), "a")
        .join(node_groups.toDF("b", "group_b"), "b")
        .where("group_a != group_b")
        .selectExpr("least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b")
    )
    components = connected_components(contracted.distinct(), seed + 1)
    return materialize(
        with_component(node_groups, "group", components).select("node", "component")
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        yield from label_components(pa.Table.from_batches(edges)).to_batches()


def with_component(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the ``node`` column. A node without edges is its own component."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", F.coalesce("component", node))


def similar_set_components(
    sets: DataFrame, min_jaccard: Fraction, parts: DataFrame | None = None
) -> DataFrame:
    """Compute an exact single-linkage clustering of sets at a Jaccard similarity of at least ``min_jaccard``.

    ``sets`` is scanned several times and has a unique integer ``id`` and an array of distinct ``tokens``. ``parts``
    supplies additional sets, each the union of all its rows with the same ``id``. Returns ``node`` and
    ``component`` for at least the sets that have a match; see :func:`with_component`.

    Rare-token overlap is counted for every pair of sets that share one. This takes bounded work per token and resolves
    all sets without common tokens. Pairs that could still reach the threshold are verified on their common tokens.

    The remaining pairs share only common tokens and use prefix filtering: similar sets must share one of their rarest
    tokens (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). To avoid enumerating all
    pairs in a large near-duplicate group, each set is first compared with one pivot per token, which connects such
    groups in linear time. This repeats with new pivots until nothing merges, for at most ``MAX_PIVOT_ROUNDS`` rounds.
    Each set is then compared with all sets in other components that are indexed under one of its tokens. If many
    remain, as in a group just below the threshold, a block join distributes the comparisons across tasks.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()

    def can_match_sql(overlap: str) -> str:
        """Build a SQL predicate for whether ``overlap`` could make a set of ``size`` similar to any other set."""
        return f"{denominator}L * {overlap} >= {numerator}L * size"

    def is_similar_sql(overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the Jaccard threshold for sets of these sizes."""
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size} + {other_size})"

    def verify_pairs(candidates: DataFrame, n_rare: str = "0") -> DataFrame:
        """Keep the candidate edges ``a`` to ``b`` whose sets ``id`` and ``other`` meet the Jaccard threshold."""
        return (
            candidates.selectExpr("id", "other", "a", "b", f"{n_rare} AS n_rare")
            .distinct()
            .repartition(task_count(sets.sparkSession))
            .join(common.toDF("other", "other_size", "other_tokens"), "other")
            .join(common, "id")
            .where(
                is_similar_sql(
                    "(n_rare + size(array_intersect(tokens, other_tokens)))",
                    "size",
                    "other_size",
                )
            )
        )

    def relabel(labels: DataFrame, components: DataFrame) -> DataFrame:
        relabelled = with_component(
            labels.withColumnRenamed("component", "group"), "group", components
        )
        return relabelled.select("node", "component")

    sizes, overlaps, common = _compute_token_overlap(sets, parts)
    pairs = materialize(
        overlaps.join(sizes, "id")
        .where(can_match_sql("(n_rare + n_common)"))
        .join(sizes.toDF("other", "other_size", "other_common"), "other")
        .where(
            is_similar_sql(
                "(n_rare + least(n_common, other_common))", "size", "other_size"
            )
        )
        .selectExpr(
            "id",
            "other",
            "n_rare",
            f"{is_similar_sql('n_rare', 'size', 'other_size')} AS is_link",
        )
    )
    labels = connected_components(
        pairs.where("is_link").selectExpr("id AS a", "other AS b")
    )
    if common.isEmpty():
        return labels

    labels = labels.union(
        common.selectExpr("id AS node", "id AS component").join(
            labels, "node", "left_anti"
        )
    )
    unverified = (
        pairs.where("NOT is_link")
        .join(labels.toDF("id", "a"), "id")
        .join(labels.toDF("other", "b"), "other")
    )
    labels = materialize(
        relabel(
            labels,
            connected_components(verify_pairs(unverified.where("a != b"), "n_rare")),
        )
    )

    # Each set probes for matches no larger than itself. ``rest`` bounds their overlap if this is their rarest
    # shared token. The smaller set must share a larger fraction of its tokens, so it is indexed under fewer.
    eligible = common.where(can_match_sql("size(tokens)"))
    probes = eligible.selectExpr("id", "size", "posexplode(tokens)").selectExpr(
        "*", "col AS token", "pos + 1 AS rest"
    )
    probes = probes.where(can_match_sql("rest"))
    is_indexed = is_similar_sql("rest", "size", "size")

    for round_no in range(MAX_PIVOT_ROUNDS):
        labelled = with_component(probes, "id", labels)
        sort_key = f"xxhash64(id, {round_no})" if round_no else "size"
        pivot = F.expr(f"min(struct({sort_key} AS draw, id, size, component)) AS pivot")
        pivots = labelled.where(is_indexed).groupBy("token").agg(pivot)
        candidates = (
            join_aggregate(labelled, pivots, ["token"])
            .where(
                f"component != pivot.component AND {is_similar_sql('rest', 'size', 'pivot.size')}"
            )
            .selectExpr(
                "id", "pivot.id AS other", "component AS a", "pivot.component AS b"
            )
        )
        components = connected_components(verify_pairs(candidates))
        if components.isEmpty():
            break
        labels = materialize(relabel(labels, components))

    probes = with_component(probes, "id", labels).selectExpr(
        "token", "component AS a", "id", "size", "rest"
    )
    postings = materialize(
        probes.where(is_indexed).toDF("token", "b", "other", "other_size", "other_rest")
    )
    component_bounds = postings.groupBy("token", "b").agg(
        F.min("other_size").alias("least_size"), F.max("other_rest").alias("most_rest")
    )
    candidate_components = join_in_blocks(
        probes, "id", materialize(component_bounds), "b", ["token"]
    ).where(
        f"a != b AND least_size <= size AND {is_similar_sql('least(rest, most_rest)', 'size', 'least_size')}"
    )
    candidates = (
        join_in_blocks(candidate_components, "id", postings, "other", ["token", "b"])
        .where("other_size < size OR (other_size = size AND other < id)")
        .where(is_similar_sql("least(rest, other_rest)", "size", "other_size"))
    )
    return relabel(labels, connected_components(verify_pairs(candidates)))


def _compute_token_overlap(
    sets: DataFrame, parts: DataFrame | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute overlap statistics for the sets with a single shuffle of their tokens.

    Returns:
        Each set's ``size`` and ``n_common``; ``n_rare`` for each ``id`` and ``other`` that share rare tokens; and the
        ``size`` and common ``tokens``, most frequent first, of each set that has any.
    """
    rows = sets.selectExpr("bigint(id) AS id", "tokens")
    if parts is not None:
        part_tokens = materialize(
            parts.selectExpr("id", "explode(tokens) AS token").distinct()
        )
        rows = rows.union(part_tokens.selectExpr("id", "array(token)"))
    sizes = materialize(
        rows.groupBy("id").agg(F.expr("sum(array_size(tokens)) AS size"))
    )
    n_buckets = (sizes.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS + 1
    n_tasks = max(task_count(sets.sparkSession), n_buckets // BUCKETS_PER_TASK)
    rare_cutoff = MAX_RARE_HOLDERS

    packed = _encode_tokens(rows).mapInArrow(
        partial(pack_postings, n_buckets=n_buckets), PACKED_POSTINGS_SCHEMA
    )
    buckets = packed.repartition(n_tasks, "bucket").groupBy("bucket")
    index = materialize(
        buckets.applyInArrow(
            lambda bucket: build_posting_lists(bucket, rare_cutoff),
            POSTING_LISTS_SCHEMA,
        )
    )

    # Repartition by minimum set ID so that the posting lists of similar sets land in few tasks,
    # which partially aggregate the pair counts before the shuffle.
    overlaps = (
        index.where("token IS NULL")
        .selectExpr("sort_array(holders) AS holders")
        .repartition(n_tasks, F.col("holders")[0])
        .selectExpr("holders", "posexplode(holders) AS (place, id)")
        .selectExpr("id", "explode(slice(holders, 1, place)) AS other")
        .groupBy("id", "other")
        .agg(F.count("*").alias("n_rare"))
    )
    postings = index.where("token IS NOT NULL").selectExpr(
        "token", "count", "explode(holders) AS id"
    )
    tokens = F.expr(
        "sort_array(collect_list(struct(count, token)), false).token AS tokens"
    )
    common = materialize(sizes.join(postings.groupBy("id").agg(tokens), "id"))
    token_counts = sizes.join(
        common.selectExpr("id", "size(tokens) AS n_common"), "id", "left"
    )
    return token_counts.fillna({"n_common": 0}), overlaps, common


def _encode_tokens(rows: DataFrame) -> DataFrame:
    """Dictionary-encode non-bigint tokens, producing one row per token. Bigint tokens pass through unchanged."""
    if dict(rows.dtypes)["tokens"] == "array<bigint>":
        return rows
    postings = rows.selectExpr("id", "explode(tokens) AS token")
    token_ids = materialize(
        postings.select("token")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    return postings.join(token_ids, "token").selectExpr("id", "array(number) AS tokens")


def near_duplicate_set_components(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Compute :func:`similar_set_components` for a materialized table of small, sorted sets with no rare tokens.

    Each set is indexed by a 128-bit hash of every subset that it could share with a similar set. If a shared subset
    makes two sets similar, it makes both similar to the smallest set containing it, so linking to that set is
    exact and avoids enumerating pairs. Only sets with too many subsets, and those large enough to match them,
    fall back to token comparison.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    masks = _subset_masks(min_jaccard)
    max_size = masks["size"][-1].as_py()

    def link_small_sets() -> DataFrame:
        subsets = (
            sets.repartition(task_count(sets.sparkSession))
            .selectExpr("id", "tokens", "size(tokens) AS size")
            .join(F.broadcast(sets.sparkSession.createDataFrame(masks)), "size")
            .withColumn(
                "subset",
                F.expr("filter(tokens, (token, place) -> getbit(left_out, place) = 0)"),
            )
            .selectExpr(
                "id",
                "size",
                "size(subset) AS overlap",
                "xxhash64(subset) AS h1",
                "xxhash64(1, subset) AS h2",
            )
        )
        smallest = subsets.groupBy("h1", "h2").agg(
            F.expr("min(size) AS least"), F.expr("min_by(id, size) AS b")
        )
        edges = join_aggregate(subsets, smallest, ["h1", "h2"]).where(
            f"id != b AND {numerator + denominator} * overlap >= {numerator} * (size + least)"
        )
        return materialize(edges.selectExpr("id AS a", "b"))

    def link_large_sets() -> DataFrame:
        large_sets = sets.where(
            F.size("tokens") >= math.ceil(min_jaccard * (max_size + 1))
        )
        return similar_set_components(large_sets, min_jaccard).toDF("a", "b")

    small_set_edges, large_set_edges = run_concurrently(
        sets.sparkSession, link_small_sets, link_large_sets
    )
    return connected_components(small_set_edges.union(large_set_edges))


def _subset_masks(min_jaccard: Fraction) -> pa.Table:
    """Build ``left_out`` bitmasks of omittable positions for each ``size`` with at most ``MAX_SUBSETS`` masks."""
    rows = []
    for size in range(1, 64):
        counts = range(math.floor(size * (1 - min_jaccard)) + 1)
        if sum(math.comb(size, count) for count in counts) > MAX_SUBSETS:
            break
        bits = [1 << position for position in range(size)]
        rows += [
            {"size": size, "left_out": sum(omitted)}
            for count in counts
            for omitted in combinations(bits, count)
        ]
    return pa.Table.from_pylist(rows)
