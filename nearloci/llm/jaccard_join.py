"""Exact document similarity join on the Jaccard index of word shingle sets.

Uses the algorithm in :mod:`.segment_signatures`:

1. Deduplicate identical sets, so exact duplicates cost one row each and are never paired.
2. Index each set by its subset in each segment. Prune sets with enough unique subsets to take all their probe steps
   at zero cost. In a real corpus this eliminates most sets.
3. Also index the remaining sets by their one-deletion neighbours. Each set probes the shortest posting lists.
4. Verify the candidate pairs from each posting list by comparing their shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearloci.kernels.arrays import slice_batch
from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    arrow_schema,
    select_key_and_bytes,
    slice_text_batches,
    join_texts,
)
from nearloci.llm.segment_signatures import (
    SKETCH_WORDS,
    SizeBands,
    parity_sketch,
    shingle_set,
)
from nearloci.operators.components import connected_components, with_component
from nearloci.operators.joins import join_aggregate, join_in_blocks
from nearloci.operators.ranking import first_per_group
from nearloci.session import eager_shuffle_cleanup
from nearloci.workspace import materialize

# Compare the remaining pairs directly once there are this few per probe, or after this many pivot rounds.
PAIRS_PER_PROBE = 8
MAX_PIVOT_ROUNDS = 4
# Also stop pivoting once a round leaves more than this fraction of the components matched by probes.
MAX_REMAINING_FRACTION = 0.75
BLOCK_SETS = 2048
SLICE_BYTES = 1 << 20

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_POSTING_LIST_KEY = ["signature", "is_deletion"]
_MEMBERS_SCHEMA = f"{KEY_SCHEMA}, n_shingles long, digest_a long, digest_b long, bounds array<long>, bands array<array<long>>"
_SHINGLES_SCHEMA = "id long, n_shingles long, shingles binary, sketch array<long>"
_POSTINGS_SCHEMA = "id long, is_home boolean, n_spare_steps int, segment int, is_deletion boolean, signature long"
_OVERLAPS_SCHEMA = "a long, b long, n_shared long, n_united long"


@dataclass(frozen=True)
class JaccardJoin:
    """A materialized corpus index for querying similar pairs (links) and their connected components.

    A to Z are lower-cased and words are split on ASCII whitespace. A text with fewer words than a shingle forms a
    single shingle. A null text, or one without words, has an empty set and no links. Long texts are not truncated.
    Shingles are compared by 64-bit hashes and sets by 128-bit hashes. The threshold is inclusive. Duplicate rows are
    treated like any other exact duplicates, extra columns are ignored, and empty input produces empty results.

    Attributes:
        members: one row per input row, with the key, ``n_shingles`` and the digest of its set.
        sets: one row per distinct set, with its digest, ``id``, ``n_copies`` and ``set_id`` (the minimum ``doc_id``).
        shingles: ``shingles`` and ``sketch`` for each candidate set.
        entries: the sets indexed in each posting list (holders) and the sets that probe it (``is_probe``).
        threshold: the minimum Jaccard index for a link.
    """

    members: DataFrame
    sets: DataFrame
    shingles: DataFrame
    entries: DataFrame
    threshold: Fraction

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: Fraction = Fraction(4, 5),
    ) -> "JaccardJoin":
        """Build the index in two scans of ``docs``. Only candidate texts are shuffled."""
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")
        bands = SizeBands(threshold)
        with eager_shuffle_cleanup(docs.sparkSession):
            signatures = _compute_set_signatures(docs, shingle_words, bands)
            members = materialize(
                signatures.withColumn("id", F.monotonically_increasing_id())
            )
            sets = materialize(_distinct_sets(members))
            shingles = materialize(
                _shingle_sets(
                    join_texts(docs, _find_candidate_sets(members, sets)), shingle_words
                )
            )
            entries = materialize(
                _build_index_entries(materialize(_shared_postings(shingles, bands)))
            )
        return cls(
            members.select(*KEY, "n_shingles", *_DIGEST_COLUMNS),
            sets,
            shingles,
            entries,
            threshold,
        )

    def membership(self) -> DataFrame:
        """Return each input row's key, ``n_shingles`` and ``set_id`` (the minimum ``doc_id`` with an identical set)."""
        return self._label_members(self.sets, "set_id")

    def links(self) -> DataFrame:
        """Return all linked pairs of distinct sets as ``set_a`` <= ``set_b``, with ``n_shared`` and ``jaccard``.

        The link count is quadratic in the size of a near-duplicate cluster; :meth:`groups` avoids enumerating them.
        """
        labelled_links = self._all_links().join(
            self.sets.selectExpr("id AS a", "set_id AS one"), "a"
        )
        return labelled_links.join(
            self.sets.selectExpr("id AS b", "set_id AS other"), "b"
        ).selectExpr(
            "IF(one > other, other, one) AS set_a",
            "IF(one > other, one, other) AS set_b",
            "n_shared",
            "n_shared / n_united AS jaccard",
        )

    def link_counts(self) -> DataFrame:
        """Return each input row's key, ``n_shingles`` and ``n_links`` (the number of other rows linked to it).

        Exact duplicates, including duplicate rows, are counted without generating pairs. Distinct sets cost the same
        as in :meth:`links`.
        """
        symmetric_pairs = "inline(array(struct(a AS id, b AS partner), struct(b AS id, a AS partner)))"
        copy_counts = self.sets.selectExpr("id AS partner", "n_copies")
        neighbours = (
            self._all_links().selectExpr(symmetric_pairs).join(copy_counts, "partner")
        )
        neighbour_counts = neighbours.groupBy("id").agg(
            F.sum("n_copies").alias("n_near")
        )
        counts = self.sets.join(neighbour_counts, "id", "left").withColumn(
            "n_links", F.expr("n_copies - 1 + zeroifnull(n_near)")
        )
        return self._label_members(counts, "n_links", if_empty="0")

    def groups(self) -> DataFrame:
        """Return each input row's key, ``n_shingles`` and ``component_id`` (the minimum ``doc_id`` in its component).

        ``component_id`` is null only if every ``doc_id`` in the connected component is null.
        """
        with eager_shuffle_cleanup(self.sets.sparkSession):
            labelled_sets = with_component(self.sets, "id", self._components())
        component_ids = labelled_sets.groupBy("component").agg(
            F.min("set_id").alias("component_id")
        )
        return self._label_members(
            join_aggregate(labelled_sets, component_ids, ["component"]), "component_id"
        )

    def _label_members(
        self, set_labels: DataFrame, label: str, if_empty: str = "doc_id"
    ) -> DataFrame:
        labelled = self.members.join(
            set_labels.select(*_DIGEST_COLUMNS, label), _DIGEST_COLUMNS, "left"
        )
        value = F.when(F.col("n_shingles") == 0, F.expr(if_empty)).otherwise(
            F.col(label)
        )
        return labelled.select(*KEY, "n_shingles", value.alias(label))

    def _all_links(self) -> DataFrame:
        entries = self.entries.withColumn("component", F.col("id"))
        return self._verified(
            self._meetings(
                entries.where("is_probe"),
                entries.where("NOT is_probe"),
                _POSTING_LIST_KEY,
            )
        )

    def _components(self) -> DataFrame:
        """Compute the connected components of the link graph without enumerating the pairs within a cluster.

        Each posting list picks one of its sets as a pivot, and each set is compared with the nearest pivot among the
        lists it probes. This connects a near-duplicate cluster in linear time. Rounds continue only while they reduce
        the components in large posting lists, which fails for clusters below the similarity threshold. Finally, each
        probe is paired with all indexed sets in its list that are still in a different component.
        """
        entries, pairs_per_probe, n_probed_components = _find_active_entries(
            self.entries.withColumn("component", F.col("id")), 0
        )
        links = materialize(self._verified(self._nearest_pivots(entries)))
        for round_no in range(1, MAX_PIVOT_ROUNDS + 1):
            components = connected_components(links)
            relabelled = with_component(
                entries.select(*self.entries.columns), "id", components
            )
            prev_n_probed_components = n_probed_components
            entries, pairs_per_probe, n_probed_components = _find_active_entries(
                relabelled, round_no
            )
            if (
                pairs_per_probe <= PAIRS_PER_PROBE
                or n_probed_components
                > MAX_REMAINING_FRACTION * prev_n_probed_components
                or round_no == MAX_PIVOT_ROUNDS
            ):
                break
            new_links = materialize(self._verified(self._nearest_pivots(entries)))
            if new_links.isEmpty():
                break
            links = links.union(new_links)
        if not pairs_per_probe:
            return components
        return connected_components(
            links.union(self._verified(self._meetings_between_components(entries)))
        )

    def _nearest_pivots(self, entries: DataFrame) -> DataFrame:
        pairs = entries.where("is_probe AND component != pivot.component").selectExpr(
            "id AS a", "pivot.id AS b"
        )
        with_sketches = self._attach(
            self._attach(pairs.distinct(), "b", "sketch"), "a", "sketch"
        )
        return with_sketches.groupBy("a").agg(
            F.min(F.struct(_sketch_difference(), "b"))["b"].alias("b")
        )

    def _meetings_between_components(self, entries: DataFrame) -> DataFrame:
        """Generate cross-component pairs, giving each list's largest component its own join key to avoid its self-join."""
        holders = entries.where("NOT is_probe").withColumn(
            "is_apart", F.expr("component = largest")
        )
        probe_targets = F.expr(
            "explode(IF(component = largest, array(false), array(false, true)))"
        )
        return self._meetings(
            entries.where("is_probe").withColumn("is_apart", probe_targets),
            holders,
            [*_POSTING_LIST_KEY, "is_apart"],
        )

    def _meetings(
        self, probes: DataFrame, holders: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Return distinct cross-component pairs ``a``, ``b`` that share a list and pass the size and sketch filters."""
        numerator, denominator = self.threshold.as_integer_ratio()

        def prepare_join_side(entries: DataFrame, side: str) -> DataFrame:
            aliased = entries.selectExpr(
                *join_keys, f"id AS {side}", f"component AS component_{side}"
            )
            return self._attach(aliased, side, "n_shingles", "sketch")

        min_difference = F.greatest(
            _sketch_difference(), F.expr("abs(n_shingles_a - n_shingles_b)")
        )
        is_candidate = (denominator + numerator) * min_difference <= (
            denominator - numerator
        ) * F.expr("n_shingles_a + n_shingles_b")
        joined = join_in_blocks(
            prepare_join_side(probes, "a"),
            "a",
            materialize(prepare_join_side(holders, "b")),
            "b",
            join_keys,
            BLOCK_SETS,
        )
        pairs = joined.where("component_a != component_b").where(is_candidate)
        return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the Jaccard threshold, with their intersection and union sizes."""

        def compute_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_pairs = list(
                    zip(
                        _decode_shingles(batch["shingles_a"]),
                        _decode_shingles(batch["shingles_b"]),
                    )
                )
                intersection_sizes = np.array(
                    [
                        len(np.intersect1d(*pair, assume_unique=True))
                        for pair in set_pairs
                    ],
                    np.int64,
                )
                union_sizes = (
                    np.array(
                        [len(left) + len(right) for left, right in set_pairs], np.int64
                    )
                    - intersection_sizes
                )
                yield pa.record_batch(
                    [batch["a"], batch["b"], intersection_sizes, union_sizes], schema
                )

        schema, (numerator, denominator) = (
            arrow_schema(_OVERLAPS_SCHEMA),
            self.threshold.as_integer_ratio(),
        )
        with_shingles = self._attach(
            self._attach(pairs, "b", "shingles"), "a", "shingles"
        )
        return with_shingles.mapInArrow(compute_overlaps, _OVERLAPS_SCHEMA).where(
            f"{denominator} * n_shared >= {numerator} * n_united"
        )

    def _attach(self, pairs: DataFrame, side: str, *columns: str) -> DataFrame:
        renamed = (f"{name} AS {name}_{side}" for name in columns)
        return pairs.join(self.shingles.selectExpr(f"id AS {side}", *renamed), side)


def _compute_set_signatures(
    docs: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Compute each row's set size and digest, plus the subset signatures and difference bound for each of its bands."""

    def compute_signatures(text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_words)
        digest = np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64)
        assignments = bands.filings(len(shingles))
        signatures = [
            assignment.subsets(shingles)[1].view(np.int64) for assignment in assignments
        ]
        return (
            len(shingles),
            *digest,
            [assignment.max_difference for assignment in assignments],
            signatures,
        )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches):
            columns = map(
                list, zip(*map(compute_signatures, chunk["text"].to_pylist()))
            )
            yield pa.record_batch([*chunk.select(KEY).columns, *columns], schema)

    schema = arrow_schema(_MEMBERS_SCHEMA)
    return select_key_and_bytes(docs).mapInArrow(
        compute_batch_signatures, _MEMBERS_SCHEMA
    )


def _distinct_sets(members: DataFrame) -> DataFrame:
    representative = F.min(F.struct("id", *KEY, "bounds")).alias("example")
    aggregates = F.min("doc_id").alias("set_id"), F.count("*").alias("n_copies")
    grouped = (
        members.where("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(*aggregates, representative)
    )
    return grouped.select("*", "example.*").drop("example")


def _find_candidate_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the key and ``id`` of sets with too few unique subsets in some band to rule out a match."""
    representatives = members.join(sets.select("id"), "id", "left_semi").selectExpr(
        "id", "posexplode(bands)"
    )
    postings = representatives.selectExpr(
        "2 * id + pos AS filing", "explode(col) AS signature"
    )
    signature_counts = postings.groupBy("signature").agg(
        F.count("*").alias("n"), F.min("filing").alias("filing")
    )
    unique_counts = signature_counts.where("n = 1").groupBy("filing").count()
    assignments = sets.selectExpr(*KEY, "id", "posexplode(bounds)").selectExpr(
        "*", "2 * id + pos AS filing"
    )
    return (
        assignments.join(unique_counts, "filing", "left")
        .where("zeroifnull(count) <= col")
        .select(*KEY, "id")
        .distinct()
    )


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches):
            sets = [
                shingle_set(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            columns = (
                [*map(func, sets)] for func in (len, np.ndarray.tobytes, parity_sketch)
            )
            yield pa.record_batch([chunk["id"], *columns], schema)

    schema = arrow_schema(_SHINGLES_SCHEMA)
    return texts.select("id", "text").mapInArrow(compute_shingles, _SHINGLES_SCHEMA)


def _shared_postings(shingles: DataFrame, bands: SizeBands) -> DataFrame:
    """Return the subset and one-deletion postings that may match another set, with both posting list lengths."""

    def generate_postings(
        set_id: int, shingles: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        for assignment in bands.filings(len(shingles)):
            segments, subsets = assignment.subsets(shingles)
            signatures = np.concatenate([subsets, subsets[segments] - shingles]).view(
                np.int64
            )
            constants = (
                set_id,
                assignment.is_home,
                np.int32(2 * assignment.n_segments - assignment.n_steps),
            )
            yield [
                *(np.full(len(signatures), constant) for constant in constants),
                np.concatenate([np.arange(len(subsets)), segments], dtype=np.int32),
                np.arange(len(signatures)) >= len(subsets),
                signatures,
            ]

    def generate_posting_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "shingles", SLICE_BYTES)
        ):
            sets = zip(chunk["id"].to_pylist(), _decode_shingles(chunk["shingles"]))
            blocks = [block for row in sets for block in generate_postings(*row)]
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*blocks)], schema
            )

    schema = arrow_schema(_POSTINGS_SCHEMA)
    postings = shingles.select("id", "shingles").mapInArrow(
        generate_posting_batches, _POSTINGS_SCHEMA
    )
    # Most neighbours match no subset, so filter them out first. The hint prevents broadcasting a table of unknown size.
    subsets = (
        postings.where("NOT is_deletion")
        .select("signature")
        .distinct()
        .hint("shuffle_hash")
    )
    postings = materialize(
        join_aggregate(postings, subsets, ["signature"], "left_semi")
    )
    list_lengths = postings.groupBy("signature").agg(
        F.expr("count_if(is_home AND NOT is_deletion) AS n_subsets"),
        F.expr("count_if(is_home AND is_deletion) AS n_deletions"),
        F.expr("count(*) > 1 AND NOT min(is_deletion) AS is_shared"),
    )
    return join_aggregate(
        postings, list_lengths.where("is_shared").drop("is_shared"), ["signature"]
    )


def _build_index_entries(postings: DataFrame) -> DataFrame:
    """Build the index entries: the sets indexed in each posting list and the sets that probe it.

    Each segment has two probe steps: identical subsets, then subsets that differ by one shingle. A step's cost is the
    cumulative length of the posting lists probed through that step. Each set skips its ``n_spare_steps`` most
    expensive steps.
    """

    def build_lookup(step: int, is_deletion: bool, length_expr: str) -> Column:
        target = F.lit(is_deletion).alias("is_deletion")
        return F.struct(
            F.lit(step).alias("step"), target, F.expr(length_expr).alias("length")
        )

    subset_lookups = F.array(
        build_lookup(1, False, "n_subsets - int(is_home)"),
        build_lookup(2, True, "n_deletions"),
    )
    lookups = F.when(
        F.col("is_deletion"), F.array(build_lookup(2, False, "n_subsets"))
    ).otherwise(subset_lookups)
    steps = postings.select(
        "id", "is_home", "n_spare_steps", "segment", "signature", F.inline(lookups)
    )
    cumulative_window = Window.partitionBy("id", "is_home", "segment").orderBy("step")
    cost_rank_window = Window.partitionBy("id", "is_home").orderBy(
        F.desc("cost"), "segment", F.desc("step")
    )
    probes = (
        steps.repartition("id")
        .withColumn("cost", F.sum("length").over(cumulative_window))
        .withColumn("place", F.dense_rank().over(cost_rank_window))
        .where("place > n_spare_steps AND length > 0")
    )
    holders = postings.where("is_home").selectExpr(
        *_POSTING_LIST_KEY, "id", "false AS is_probe"
    )
    return holders.union(probes.selectExpr(*_POSTING_LIST_KEY, "id", "true"))


def _find_active_entries(
    entries: DataFrame, seed: int
) -> tuple[DataFrame, float, float]:
    """Return the entries of posting lists where a probe can match a different ``component``.

    Each entry gets its list's ``pivot`` and ``largest`` component. Near-duplicates match in most segments, so lists
    with the same probes and indexed sets are deduplicated by a 128-bit hash. Also returns the average number of
    candidate pairs per probe and the number of matched components summed over all probes.
    """
    pivot_candidate = F.when(
        ~F.col("is_probe"),
        F.struct(F.xxhash64("id", F.lit(seed)).alias("draw"), "id", "component"),
    )
    component_stats = entries.groupBy(*_POSTING_LIST_KEY, "component").agg(
        F.expr("double(count_if(is_probe)) AS n_probes"),
        F.expr("count_if(NOT is_probe) AS n_holders"),
        F.min(pivot_candidate).alias("pivot"),
        *(
            F.bit_xor(F.xxhash64(F.lit(digest_col), "id", "is_probe")).alias(digest_col)
            for digest_col in _DIGEST_COLUMNS
        ),
    )
    list_stats = component_stats.groupBy(*_POSTING_LIST_KEY).agg(
        F.expr("count(*) > 1 AND max(n_probes) > 0 AND max(n_holders) > 0 AS is_open"),
        F.expr(
            "greatest(sum(n_probes) * sum(n_holders) - sum(n_probes * n_holders), 1) AS n_pairs"
        ),
        F.expr("sum(n_probes) AS n_probes"),
        F.expr("max_by(component, n_holders) AS largest"),
        F.expr("sum(n_probes) * count_if(n_holders > 0) AS n_met"),
        F.min("pivot").alias("pivot"),
        *(F.bit_xor(digest_col).alias(digest_col) for digest_col in _DIGEST_COLUMNS),
    )
    list_stats = materialize(
        first_per_group(list_stats.where("is_open"), _DIGEST_COLUMNS, _POSTING_LIST_KEY)
    )
    totals = list_stats.selectExpr(
        "zeroifnull(sum(n_pairs) / sum(n_probes))", "zeroifnull(sum(n_met))"
    ).first()
    return (
        materialize(
            entries.join(
                list_stats.select(*_POSTING_LIST_KEY, "pivot", "largest"),
                _POSTING_LIST_KEY,
            )
        ),
        *totals,
    )


def _sketch_difference() -> Column:
    return F.expr(
        " + ".join(
            f"bit_count(sketch_a[{word}] ^ sketch_b[{word}])"
            for word in range(SKETCH_WORDS)
        )
    )


def _decode_shingles(shingles: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in shingles)
