"""A persistent positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document, as in a search engine: each task indexes its input texts into *segments* of
bounded size, without a shuffle. A segment numbers its words consecutively and stores one sorted posting list per
term, so even the most frequent term never produces a large row or a hot key.

Terms are runs of digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.kernels.arrays import concat_ranges, run_starts, to_string_array
from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    arrow_schema,
    select_key_and_bytes,
    slice_text_batches,
)
from nearloci.operators.joins import prefilter_by_keys
from nearloci.session import task_count
from nearloci.workspace import materialize, new_scratch_path

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 8 << 20
FILTER_BITS_PER_PHRASE = 64
MAX_FILTER_BITS = 1 << 28
CANDIDATES_AT_ONCE = 1 << 20

# Each row is either a term's posting list or a document whose word positions start at ``first_position``.
_ENTRIES_SCHEMA = f"segment long, term string, n int, positions array<int>, {KEY_SCHEMA}, first_position int, n_words int"
_MATCHES_SCHEMA = f"{KEY_SCHEMA}, phrase_id binary, start int, end int"
# Maps each byte to its normalized value, or to zero if it is a term separator.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms using the same rules as the index."""
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(TERM_PATTERN), 0
    )


class PositionalIndex:
    """An index stored in a Parquet directory. Build it once and reuse it for any number of searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = spark.read.schema(_ENTRIES_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index every word of every row into the new directory ``path`` (default: application-scoped scratch space)."""
        path = path or new_scratch_path(docs.sparkSession, "index")
        schema = arrow_schema(_ENTRIES_SCHEMA)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, batch in enumerate(
                slice_text_batches(batches, SEGMENT_BYTES),
                TaskContext.get().partitionId() << 32,
            ):
                for part in _build_inverted_index(batch):
                    columns = {
                        "segment": pa.repeat(segment_id, len(part)),
                        **dict(zip(part.schema.names, part.columns)),
                    }
                    yield pa.record_batch(
                        [
                            columns.get(f.name, pa.nulls(len(part), f.type))
                            for f in schema
                        ],
                        schema,
                    )

        # With dictionary encoding disabled, Parquet v2 stores positions as bit-packed deltas.
        write_options = {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
        }
        select_key_and_bytes(docs).mapInArrow(
            index_partition, _ENTRIES_SCHEMA
        ).write.options(**write_options).parquet(path)
        return cls(docs.sparkSession, path)

    @property
    def documents(self) -> DataFrame:
        """One row per indexed row: ``segment``, the key, ``first_position`` and ``n_words`` (0 for null text)."""
        return self._entries.where("n_words IS NOT NULL").drop("term", "n", "positions")

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``, with its hash ``term_id``, frequency ``n`` and ``positions``."""
        postings = self._entries.where("term IS NOT NULL")
        return postings.select(
            "segment", "term", F.xxhash64("term").alias("term_id"), "n", "positions"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of the phrases, each given as a unique binary ``phrase_id`` and its ``terms``.

        Terms must appear in order, with at most ``slop`` other words between them in total. Only the shortest match
        at each start position is returned. Matches never cross document boundaries, and a phrase without terms
        never matches.

        The index is scanned three times regardless of the number of phrases. The first scan computes term
        frequencies. The second intersects the posting lists of each phrase's two rarest terms to find candidates.
        The third searches each segment using only its candidate phrases and the postings of their terms.

        Returns:
            The key, ``phrase_id``, and the zero-based word offsets ``start`` and ``end`` (exclusive). Duplicate rows
            each produce their own matches.
        """
        phrases = materialize(
            phrases.select("phrase_id", "terms").where(F.size("terms") > 0)
        )
        probes = materialize(self._rarest_pairs(phrases))
        candidates = (
            self._occurring(probes, slop)
            .join(probes, "probe")
            .join(phrases, "phrase_id")
        )
        return materialize(
            self._matches(
                materialize(candidates.select("segment", "phrase_id", "terms")), slop
            )
        )

    def _rarest_pairs(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``rarest`` and ``second`` rarest terms, their ``gap`` and a ``probe`` hash of the three.

        Phrases containing a term that is not in the index are dropped.
        """
        terms = (
            phrases.select("phrase_id", F.posexplode("terms"))
            .withColumn("term_id", F.xxhash64("col"))
            .drop("col")
        )
        postings = prefilter_by_keys(
            self.postings, materialize(terms.select("term_id").distinct()), ["term_id"]
        )
        term_counts = materialize(
            postings.groupBy("term_id").agg(F.sum("n").alias("n"))
        )
        terms_by_frequency = F.expr(
            "sort_array(collect_list(struct(zeroifnull(n) AS n, term_id, pos))) AS ranked"
        )
        return (
            terms.join(term_counts, "term_id", "left")
            .groupBy("phrase_id")
            .agg(terms_by_frequency)
            .selectExpr(
                "phrase_id",
                "ranked[0] AS one",
                "coalesce(get(ranked, 1), ranked[0]) AS two",
            )
            .where("one.n > 0")
            .selectExpr(
                "phrase_id",
                "one.term_id AS rarest",
                "two.term_id AS second",
                "two.pos - one.pos AS gap",
            )
            .withColumn("probe", F.expr("rarest ^ shiftleft(second, 1) ^ gap"))
        )

    def _occurring(self, probes: DataFrame, slop: int) -> DataFrame:
        """Return each ``segment`` and ``probe`` whose two terms occur at the expected gap, with some false positives.

        Each rare term's posting list is shifted once per distinct gap, which checks all of its paired terms at once.
        The cost scales with segment size rather than phrase count, because phrases are reduced to a bitmap filter.
        """
        n_bits = min(
            1 << (FILTER_BITS_PER_PHRASE * (probes.count() + 1)).bit_length(),
            MAX_FILTER_BITS,
        )
        word_index = F.expr(f"pmod(probe, {n_bits}) div 64")
        bitmask = F.expr("bit_or(shiftleft(1L, int(probe & 63)))")
        word_indices, bitmasks = (
            probes.groupBy(word_index).agg(bitmask).toArrow().columns
        )
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
        probe_filter = probes.sparkSession.sparkContext.broadcast(bitmap)

        def intersect_postings(segment_postings: pa.Table) -> pa.Table:
            term_ids, positions, gaps = (
                segment_postings[name].combine_chunks()
                for name in ("term_id", "positions", "gaps")
            )
            term_ids = term_ids.to_numpy()
            flat_positions = positions.flatten().to_numpy()
            sizes = positions.value_lengths().to_numpy()
            term_at = np.zeros(flat_positions.max() + 2, np.int64)
            term_at[flat_positions] = np.repeat(term_ids, sizes)
            starts = np.cumsum(sizes) - sizes
            parent_rows = gaps.value_parent_indices().to_numpy()
            gaps = gaps.flatten()
            matched_hashes = [np.zeros(0, np.int64)]
            for gap in gaps.unique().to_pylist():
                rows = parent_rows[gaps.to_numpy() == gap]
                anchors = flat_positions[concat_ranges(starts[rows], sizes[rows])]
                for shift in {gap + extra * np.sign(gap) for extra in range(slop + 1)}:
                    second_ids = term_at[np.clip(anchors + shift, -1, len(term_at) - 1)]
                    hashes = (term_at[anchors] ^ second_ids << 1 ^ gap)[second_ids != 0]
                    matched_hashes.append(
                        hashes[
                            probe_filter.value[hashes % n_bits >> 6] >> (hashes & 63)
                            & 1
                            == 1
                        ]
                    )
            hashes = np.unique(np.concatenate(matched_hashes))
            return pa.table(
                {
                    "segment": pa.repeat(segment_postings["segment"][0], len(hashes)),
                    "probe": hashes,
                }
            )

        term_gaps = probes.selectExpr("rarest AS term_id", "gap").union(
            probes.selectExpr("second", "NULL")
        )
        terms = materialize(
            term_gaps.groupBy("term_id").agg(F.collect_set("gap").alias("gaps"))
        )
        postings = prefilter_by_keys(
            self.postings.drop("term", "n"), terms, ["term_id"]
        ).join(terms, "term_id")
        return postings.groupBy("segment").applyInArrow(
            intersect_postings, "segment long, probe long"
        )

    def _matches(self, candidates: DataFrame, slop: int) -> DataFrame:
        """Verify candidates. Each task loads a segment's documents and postings, then streams its phrases in batches."""

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_id = None
            entry_batches = []
            segment = None
            for batch in batches:
                for start, end in pairwise(
                    [*run_starts(batch["segment"].to_numpy()), len(batch)]
                ):
                    rows = batch.slice(start, end - start)
                    if rows["segment"][0].as_py() != segment_id:
                        segment_id = rows["segment"][0].as_py()
                        entry_batches = []
                        segment = None
                    if n_entries := rows["terms"].null_count:
                        entry_batches.append(rows.slice(0, n_entries))
                    if n_entries < len(rows):
                        segment = segment or _Segment(
                            pa.Table.from_batches(entry_batches)
                        )
                        yield from segment.search(
                            pa.Table.from_batches([rows.slice(n_entries)]), slop
                        )

        entries = self.postings.drop("term_id", "n")
        for filter_keys in (
            candidates.select("segment"),
            candidates.select(F.explode("terms").alias("term")),
        ):
            entries = prefilter_by_keys(
                entries, materialize(filter_keys.distinct()), filter_keys.columns
            )
        for df in (self.documents, candidates):
            entries = entries.unionByName(df, allowMissingColumns=True)
        partitioned = entries.repartition(task_count(entries.sparkSession), "segment")
        return partitioned.sortWithinPartitions(
            "segment", F.isnotnull("terms")
        ).mapInArrow(search_segments, _MATCHES_SCHEMA)


def _build_inverted_index(
    batch: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Build the document rows and posting lists for one segment."""
    lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
    codes = np.frombuffer(
        b"\0".join([b"", *batch["text"].to_pylist(), b""]).translate(
            _NORMALIZATION_TABLE
        ),
        np.uint8,
    )
    in_term = codes != 0
    starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    doc_starts = np.searchsorted(
        starts, np.cumulative_sum(lengths, include_initial=True)
    ).astype(np.int32)
    documents = {name: batch[name] for name in KEY} | {
        "first_position": doc_starts[:-1],
        "n_words": np.diff(doc_starts),
    }

    terms = to_string_array(codes[in_term], ends - starts).dictionary_encode()
    entries = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(starts))
    )
    offsets = np.append(run_starts(entries >> 32), len(entries)).astype(np.int32)
    positions = pa.ListArray.from_arrays(offsets, entries.astype(np.int32))
    postings = {"term": terms.dictionary, "n": np.diff(offsets), "positions": positions}
    return pa.record_batch(documents), pa.record_batch(postings)


class _Segment:
    """One segment's postings, stored as a sorted array of packed (term index, position) pairs."""

    def __init__(self, entries: pa.Table):
        documents = entries.select([*KEY, "first_position", "n_words"]).filter(
            entries["term"].is_null()
        )
        postings = entries.select(["term", "positions"]).filter(
            entries["term"].is_valid()
        )
        posting_lists = postings["positions"].combine_chunks()
        self._terms = postings["term"].combine_chunks()
        # Reserve an extra term index for terms missing from the segment.
        self._sizes = np.append(posting_lists.value_lengths().to_numpy(), 0)
        self._starts = np.cumulative_sum(self._sizes, include_initial=True)
        packed = (
            np.repeat(np.arange(len(self._sizes)) << 32, self._sizes)
            | posting_lists.flatten().to_numpy()
        )
        self._entries = np.append(packed, np.iinfo(np.int64).max)
        self._documents = documents.sort_by(
            [("first_position", "ascending"), ("n_words", "ascending")]
        )

    def search(self, phrases: pa.Table, slop: int) -> Iterator[pa.RecordBatch]:
        term_lists = phrases["terms"].combine_chunks()
        term_indices = (
            pc.index_in(term_lists.flatten(), self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
            .astype(np.int64)
        )
        lengths = term_lists.value_lengths().to_numpy()
        phrase_offsets = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            phrase_rows = np.flatnonzero(lengths == length)
            terms = term_indices[phrase_offsets[phrase_rows, None] + np.arange(length)]
            split_points = run_starts(
                np.cumsum(self._sizes[terms].min(axis=1))
                * (slop + 1)
                // CANDIDATES_AT_ONCE
            )[1:]
            for batch_rows, batch_terms in zip(
                np.split(phrase_rows, split_points), np.split(terms, split_points)
            ):
                phrase_idx, starts, ends = self._match(batch_terms, slop)
                yield from self._in_documents(
                    phrases["phrase_id"].take(batch_rows[phrase_idx]), starts, ends
                ).to_batches()

    def _match(
        self, terms: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match equal-length phrases, one per row of ``terms``, and return each match's row index, start and end.

        Candidate starts are the rarest term's positions minus its offset in the phrase. The remaining terms filter
        the candidates from rarest to most frequent, so long posting lists are only binary-searched, never scanned.
        """
        offsets = np.argsort(self._sizes[terms], axis=1, kind="stable")
        sorted_terms = np.take_along_axis(terms, offsets, axis=1)
        phrase_idx = np.repeat(np.arange(len(terms)), self._sizes[sorted_terms[:, 0]])
        anchors = (
            self._entries[
                concat_ranges(
                    self._starts[sorted_terms[:, 0]], self._sizes[sorted_terms[:, 0]]
                )
            ]
            & 0xFFFFFFFF
        )
        starts = (anchors - offsets[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.sort((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx, starts = np.divmod(candidates[run_starts(candidates)], 1 << 32)

        for rank in range(1, terms.shape[1]):
            expected_positions = starts + offsets[phrase_idx, rank]
            is_match = (
                self._next(sorted_terms[phrase_idx, rank], expected_positions)
                <= expected_positions + slop
            )
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
        if not slop:
            return phrase_idx, starts, starts + terms.shape[1]

        # Every term is within slop of its expected position. Scan left to right to verify the term order.
        ends = starts
        for offset in range(terms.shape[1]):
            next_positions = self._next(terms[phrase_idx, offset], ends)
            is_match = next_positions <= starts + offset + (slop if offset else 0)
            phrase_idx = phrase_idx[is_match]
            starts = starts[is_match]
            ends = next_positions[is_match] + 1
        return phrase_idx, starts, ends

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        return self._entries[self._entries.searchsorted(terms << 32 | positions)] - (
            terms << 32
        )

    def _in_documents(
        self, phrase_ids: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        doc_starts, n_words = (
            self._documents[name].to_numpy() for name in ("first_position", "n_words")
        )
        rows = np.searchsorted(doc_starts, starts, side="right") - 1
        starts, ends = np.array(
            [starts - doc_starts[rows], ends - doc_starts[rows]], np.int32
        )
        keys = {name: self._documents[name].take(rows) for name in KEY}
        return pa.table(
            keys | {"phrase_id": phrase_ids, "start": starts, "end": ends}
        ).filter(ends <= n_words[rows])
