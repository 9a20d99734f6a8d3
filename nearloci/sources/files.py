"""Collections of text files, on storage or delivered as table rows, that can be split into numbered sections."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearloci.functions.text import (
    prevent_inlining,
    first_word,
    flag_duplicates,
    trim_space,
)
from nearloci.operators.joins import broadcast_if_small, prefilter_by_keys
from nearloci.operators.ordered import merge_chains, concat_in_order
from nearloci.session import get_max_partition_bytes
from nearloci.sources.listing import list_files
from nearloci.sources.opening import (
    estimate_num_tasks,
    read_in_ranges,
    read_whole_files,
)
from nearloci.workspace import materialize

MAX_WHOLE_FILE_BYTES = 8 << 20


class TextFiles(ABC):
    """A storage-independent collection of text files for the format readers to parse."""

    spark: SparkSession

    @property
    @abstractmethod
    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``arrived_at`` for every file, including empty ones, without reading contents."""

    @abstractmethod
    def sections(
        self, marker: str, *labels: Column, mark_repeats: bool = False
    ) -> DataFrame:
        """Split each file before every line that starts with ``marker``.

        Returns ``file_path``, the ``labels``, ``section_no`` (1-based, with 0 for text before the first marker)
        and ``section``, the text after the marker. Labels are expressions on ``file_path`` and the file's
        ``first_line``; they are evaluated per file, not per section. With ``mark_repeats``, ``is_repeat`` flags
        sections that start with the same word as an earlier section of the same file.
        """

    @abstractmethod
    def only(self, selected: DataFrame) -> "TextFiles":
        """Return the files whose ``file_path`` is in ``selected``."""

    def where(self, condition: Column) -> "TextFiles":
        """Return the files whose listing row satisfies ``condition``."""
        return self.only(self.listing.where(condition))

    def lines(self, *labels: Column) -> DataFrame:
        """Split files into ``line_no`` and ``line``, labelled as in :meth:`sections`. Only a line feed ends a line."""
        numbered = self.sections("", *labels).where("section_no > 0")
        return numbered.withColumnsRenamed({"section_no": "line_no", "section": "line"})

    def blocks(self, terminator: str) -> DataFrame:
        """Split each file at lines that contain only ``terminator`` and whitespace.

        Returns ``file_path``, ``block_no``, the block's ``text``, and ``is_closed`` (whether a terminator follows it).
        """
        lines = self.lines().withColumn("is_closed", trim_space("line") == terminator)
        merged = merge_chains(
            lines.withColumn("lines", F.expr("IF(is_closed, array(), array(line))")),
            ["file_path"],
            "line_no",
            linked=lambda previous: ~previous("is_closed"),
            merge=[F.expr("max(is_closed) AS is_closed"), concat_in_order("lines")],
        )
        return merged.selectExpr(
            "file_path",
            "chain_no AS block_no",
            r"array_join(lines, '\n') AS text",
            "is_closed",
        )

    def latest(self, *keys: Column) -> DataFrame:
        """Return the key columns, ``arrived_at`` and ``file_path`` of the most recently arrived file for each key."""
        latest_files = self.listing.groupBy(*keys).agg(
            F.expr("max(struct(arrived_at, file_path)) AS newest")
        )
        return latest_files.select("*", "newest.*").drop("newest")


class DeliveredFiles(TextFiles):
    """Files stored in a table with ``file_path``, ``file_text`` and, if they can be redelivered, ``arrived_at``."""

    def __init__(self, table: DataFrame):
        self.spark = table.sparkSession
        self._table = (
            table
            if "arrived_at" in table.columns
            else table.selectExpr("*", "timestamp(NULL) AS arrived_at")
        )

    @property
    def listing(self) -> DataFrame:
        return self._table.select("file_path", "arrived_at")

    def sections(
        self, marker: str, *labels: Column, mark_repeats: bool = False
    ) -> DataFrame:
        """Split files into sections. Each file is a single row, so duplicates are detected in the same scan."""
        labelled = self._table.withColumn(
            "first_line", F.substring_index("file_text", "\n", 1)
        ).select("file_path", *labels, "file_text")
        file_columns = labelled.columns[:-1]
        section_array = F.split(
            F.concat(F.lit("\n"), "file_text"), "\n" + re.escape(marker)
        )
        if not mark_repeats:
            exploded = labelled.select(*file_columns, F.posexplode(section_array))
            return exploded.selectExpr(
                *file_columns, "bigint(pos) AS section_no", "col AS section"
            )
        flagged = labelled.select(
            *file_columns, prevent_inlining(section_array).alias("section")
        ).withColumn(
            "is_repeat", flag_duplicates(F.transform("section", _first_header_word))
        )
        exploded = flagged.select(
            *file_columns, F.posexplode(F.arrays_zip("section", "is_repeat"))
        )
        return exploded.selectExpr(*file_columns, "bigint(pos) AS section_no", "col.*")

    def blocks(self, terminator: str) -> DataFrame:
        """Split files as in :meth:`TextFiles.blocks`, but without a shuffle, since each file is a single row."""
        terminator_pattern = rf"\n[^\S\n]*+{re.escape(terminator)}[^\S\n]*+(?![^\n])"
        return (
            self._table.select(
                "file_path",
                F.split(F.concat(F.lit("\n"), "file_text"), terminator_pattern).alias(
                    "parts"
                ),
            )
            .selectExpr(
                "file_path",
                "size(parts) AS n_parts",
                "posexplode_outer(parts) AS (place, part)",
            )
            .withColumn("block_no", F.expr("place + 1L"))
            .selectExpr(
                "file_path",
                "block_no",
                "substr(part, 2) AS text",
                "block_no < n_parts AS is_closed",
            )
            .where("block_no IS NOT NULL")
        )

    def only(self, selected: DataFrame) -> "DeliveredFiles":
        """Filter by broadcasting the selected or excluded paths. If neither is small, shuffle the selected files."""
        selected = selected.select("file_path")
        for paths, how in (
            (selected, "left_semi"),
            (self.listing.select("file_path").subtract(selected), "left_anti"),
        ):
            broadcast_paths = broadcast_if_small(paths)
            if broadcast_paths is not None:
                return DeliveredFiles(
                    self._table.join(broadcast_paths, "file_path", how)
                )
        selected = materialize(selected)
        return DeliveredFiles(
            prefilter_by_keys(self._table, selected, ["file_path"]).join(
                selected, "file_path", "left_semi"
            )
        )

    def where(self, condition: Column) -> "DeliveredFiles":
        return DeliveredFiles(self._table.where(condition))


class ListedFiles(TextFiles):
    """Plain or compressed files on storage, listed in a table of ``file_path``, ``arrived_at`` and ``n_bytes``.

    Paths stay in that table and are opened on the executors, so filtering files is a join on narrow rows and
    excluded files are never opened. Small files are read whole, as in :class:`DeliveredFiles`. Only large files are
    read in parallel byte ranges, and their sections are materialized once for numbering.
    """

    def __init__(self, table: DataFrame):
        self.spark = table.sparkSession
        self._table = table

    @cached_property
    def _stored(self) -> DataFrame:
        return materialize(self._table)

    @property
    def listing(self) -> DataFrame:
        return self._table.select("file_path", "arrived_at")

    def only(self, selected: DataFrame) -> "ListedFiles":
        return ListedFiles(
            self._table.join(selected.select("file_path"), "file_path", "left_semi")
        )

    def where(self, condition: Column) -> "ListedFiles":
        return ListedFiles(self._table.where(condition))

    def sections(
        self, marker: str, *labels: Column, mark_repeats: bool = False
    ) -> DataFrame:
        files = self._stored
        max_bytes = min(MAX_WHOLE_FILE_BYTES, get_max_partition_bytes(self.spark))
        is_large = F.col("n_bytes") > max_bytes
        totals = files.groupBy(is_large).agg(F.count("*"), F.sum("n_bytes")).collect()
        n_tasks = {
            large: estimate_num_tasks(files, n_files, n_bytes)
            for large, n_files, n_bytes in totals
        }

        small_files = DeliveredFiles(
            read_whole_files(files.where(~is_large), n_tasks.get(False, 1))
        )
        sections = small_files.sections(marker, *labels, mark_repeats=mark_repeats)
        if True not in n_tasks:
            return sections
        range_sections = read_in_ranges(
            files.where(is_large), marker, max_bytes, n_tasks[True]
        )
        if not mark_repeats:
            return sections.union(
                _number_sections(materialize(range_sections), labels).select(
                    *sections.columns
                )
            )
        numbered = _number_sections(
            materialize(
                range_sections.withColumn("word", _first_header_word("section"))
            ),
            labels,
        )
        return sections.union(_flag_duplicates(numbered).select(*sections.columns))


class FolderFiles(ListedFiles):
    """Files at or under paths or globs (:func:`.listing.list_files`), with modification time as ``arrived_at``."""

    def __init__(self, spark: SparkSession, paths: str | Sequence[str] | DataFrame):
        super().__init__(
            list_files(spark, [paths] if isinstance(paths, str) else paths)
        )


def _first_header_word(section: Column | str) -> Column:
    return first_word(F.substring_index(section, "\n", 1))


def _number_sections(sections: DataFrame, labels: Sequence[Column]) -> DataFrame:
    """Add ``section_no``: a section's index in its byte range plus the section count of the file's earlier ranges."""
    file_window = Window.partitionBy("file_path").orderBy("start")
    ranges = (
        sections.groupBy("file_path", "start")
        .agg(F.count("*").alias("n"), F.max("first_line").alias("first_line"))
        .withColumn("first_line", F.first("first_line").over(file_window))
        .select(
            "file_path",
            "start",
            (F.sum("n").over(file_window) - F.col("n")).alias("n_before"),
            *labels,
        )
    )
    broadcast_ranges = broadcast_if_small(ranges)
    joined = sections.drop("first_line").join(
        ranges if broadcast_ranges is None else broadcast_ranges, ["file_path", "start"]
    )
    return joined.withColumn("section_no", F.expr("n_before + place"))


def _flag_duplicates(sections: DataFrame) -> DataFrame:
    """Flag duplicate sections across a file's byte ranges, comparing only the materialized ``word`` column."""
    word_counts = sections.groupBy("file_path", "word").agg(
        F.min("section_no").alias("first_no"), F.count("*").alias("n")
    )
    duplicates = word_counts.where("n > 1").drop("n")
    broadcast_df = broadcast_if_small(duplicates)
    joined = sections.join(
        duplicates if broadcast_df is None else broadcast_df,
        ["file_path", "word"],
        "left",
    )
    return joined.withColumn(
        "is_repeat", F.expr("coalesce(section_no > first_no, false)")
    )
