"""Read files named in a DataFrame. Executors open them directly, so any file name works and no listing is needed."""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.session import task_count
from nearloci.storage import BUFFER_BYTES, TaskFolder
from nearloci.workspace import SharedPath, materialize

RANGE_BYTES = 16 << 20


def with_sizes(names: DataFrame, folder: str) -> DataFrame:
    """Add ``size`` (bytes) and ``touched_ns`` (modification time) for each ``file_name``; null for missing files."""
    folder_uri = SharedPath(names.sparkSession, folder).uri()

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder_uri)
        for batch in batches:
            file_infos = source.look_up(batch["file_name"].to_pylist())
            with_size = batch.append_column(
                "size", pa.array([info.size for info in file_infos], pa.int64())
            )
            yield with_size.append_column(
                "touched_ns",
                pa.array([info.mtime_ns for info in file_infos], pa.int64()),
            )

    stat_columns = dict.fromkeys(["size", "touched_ns"], F.lit(None).cast("long"))
    return names.mapInArrow(stat_files, names.withColumns(stat_columns).schema)


def with_checksums(ranges: DataFrame, folder: str) -> DataFrame:
    """Add ``found_checksum``, the CRC-32 of ``length`` bytes of each ``file_name`` at offset ``start``.

    The checksum is null if ``start`` is null. A large file's byte ranges are distributed across tasks, while a small
    file is opened once for all of its ranges.
    """
    spark = ranges.sparkSession
    folder_uri = SharedPath(spark, folder).uri()

    def compute_checksums(source: TaskFolder, rows: list[dict]) -> Iterator[int | None]:
        for (name, is_skipped), group in groupby(
            rows, lambda row: (row["file_name"], row["start"] is None)
        ):
            if is_skipped:
                yield from (None for _ in group)
                continue
            with source.files.open_input_file(f"{source.path}/{name}") as stream:
                yield from (
                    _checksum(stream, row["start"], row["start"] + row["length"])
                    for row in group
                )

    def append_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder_uri)
        for batch in batches:
            rows = batch.select(["file_name", "start", "length"]).to_pylist()
            yield batch.append_column(
                "found_checksum", pa.array(compute_checksums(source, rows), pa.int64())
            )

    partitioned = ranges.repartition(
        task_count(spark), "file_name", F.expr(f"start div {RANGE_BYTES}")
    )
    schema = ranges.withColumn("found_checksum", F.lit(None).cast("long")).schema
    return partitioned.sortWithinPartitions("file_name", "start").mapInArrow(
        append_checksums, schema
    )


def _checksum(stream: pa.NativeFile, start: int, end: int) -> int:
    checksum = 0
    for offset in range(start, end, BUFFER_BYTES):
        checksum = zlib.crc32(
            stream.read_at(min(BUFFER_BYTES, end - offset), offset), checksum
        )
    return checksum


def read_lines(names: DataFrame, folder: str) -> DataFrame:
    """Read each distinct uncompressed text file into ``file_name``, ``line_no`` (1-based) and ``line_text``.

    An empty file produces one row with line number 0 and null text. Large files are read in parallel byte ranges,
    after a first pass counts the lines in each range.
    """
    spark = names.sparkSession
    folder_uri = SharedPath(spark, folder).uri()
    n_tasks = task_count(spark)

    def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder_uri)
        for batch in batches:
            counts = [
                0 if row["is_last"] else len(_read_lines_in_range(source, row))
                for row in batch.to_pylist()
            ]
            yield batch.append_column("n_lines", pa.array(counts, pa.int64()))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            lines = _read_lines_in_range(source, row)
            first_line_no = row["n_before"] + 1
            if not row["start"] and not len(lines):
                lines, first_line_no = pa.nulls(1, pa.string()), 0
            columns = [
                pa.repeat(row["file_name"], len(lines)),
                first_line_no + np.arange(len(lines)),
                lines,
            ]
            yield pa.record_batch(columns, ["file_name", "line_no", "line_text"])

    ranges = materialize(
        with_sizes(
            names.select("file_name").repartition(n_tasks, "file_name").distinct(),
            folder,
        )
        .fillna({"size": 0})
        .selectExpr(
            "file_name",
            "size",
            f"explode(sequence(0, greatest(size - 1, 0), {RANGE_BYTES})) AS start",
        )
        .selectExpr("file_name", "start", f"start + {RANGE_BYTES} >= size AS is_last")
        .repartition(n_tasks, "file_name", "start")
        .mapInArrow(
            count_lines, "file_name string, start long, is_last boolean, n_lines long"
        )
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("start")
    ) - F.col("n_lines")
    with_offsets = ranges.withColumn("n_before", line_offset).repartition(
        n_tasks, "file_name", "start"
    )
    return with_offsets.mapInArrow(
        read_ranges, "file_name string, line_no long, line_text string"
    )


def _read_lines_in_range(folder: TaskFolder, byte_range: dict) -> pa.Array:
    """Return the lines of ``file_name`` that begin in ``[start, start + RANGE_BYTES)``."""
    with io.BufferedReader(
        folder.files.open_input_file(f"{folder.path}/{byte_range['file_name']}")
    ) as stream:
        if byte_range["start"]:
            stream.seek(byte_range["start"] - 1)
            stream.readline(RANGE_BYTES + 1)
        block = stream.read(byte_range["start"] + RANGE_BYTES - stream.tell())
        if block and not block.endswith(b"\n"):
            block += stream.readline()
    return pc.split_pattern(
        pa.array([block.removesuffix(b"\n")] if block else [], pa.string()), "\n"
    ).flatten()
