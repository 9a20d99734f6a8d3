"""Read the files of a listing on the executors, either whole or in byte ranges.

Only paths are shuffled, so each file is parsed by the task that reads it. Compression is detected from the file
extension, and a leading byte order mark is stripped.
"""

import math
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.session import MIN_TASK_BYTES, get_max_partition_bytes
from nearloci.sources import blocked_gzip
from nearloci.storage import BUFFER_BYTES, FileSystems, iter_blocks

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 16 << 10

_UNSPLITTABLE_PATTERN = r"\.(bz2|lz4|zst)\z"


def estimate_num_tasks(listing: DataFrame, n_files: int, n_bytes: int) -> int:
    """Estimate a task count that limits each task to one split while still using the cores for small inputs."""
    spark = listing.sparkSession
    cost_bytes = n_bytes + n_files * OPEN_COST_BYTES
    min_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / MIN_TASK_BYTES)
    )
    return max(
        math.ceil(cost_bytes / max(get_max_partition_bytes(spark), BUFFER_BYTES)),
        min_tasks,
        1,
    )


def read_whole_files(listing: DataFrame, n_tasks: int) -> DataFrame:
    """Read each listed file into one row with ``file_path`` and ``file_text``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = FileSystems()
        contents = {}
        n_bytes = 0
        for file_path in (
            file_path
            for batch in batches
            for file_path in batch["file_path"].to_pylist()
        ):
            fs, path = filesystems.locate(file_path)
            with fs.open_input_stream(path) as stream:
                contents[file_path] = stream.read().removeprefix(BOM_UTF8)
            n_bytes += len(contents[file_path]) + len(file_path)
            if n_bytes >= BUFFER_BYTES:
                yield pa.record_batch(
                    [list(contents), list(contents.values())],
                    ["file_path", "file_text"],
                )
                contents, n_bytes = {}, 0
        if contents:
            yield pa.record_batch(
                [list(contents), list(contents.values())], ["file_path", "file_text"]
            )

    paths = listing.select("file_path").repartition(n_tasks)
    contents = paths.mapInArrow(read_partition, "file_path string, file_text binary")
    return contents.withColumn("file_text", F.col("file_text").cast("string"))


def read_in_ranges(
    listing: DataFrame, marker: str, range_bytes: int, n_tasks: int
) -> DataFrame:
    """Read byte ranges of the listed files in parallel, splitting before every line that starts with ``marker``.

    Each ``section`` belongs to the range that contains the preceding newline. ``start`` is that range's offset, and
    ``place`` is the section's index within it. A file is treated as starting with a newline, so its first section is
    the text before the first marker. ``first_line`` is set only on that section.

    Files compressed with ``bgzip`` are splittable like plain files. Any other compressed file is read by one task.
    """
    separator = f"\n{marker}".encode()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = FileSystems()
        for split in (split for batch in batches for split in batch.to_pylist()):
            (fs, path), start, n_emitted = (
                filesystems.locate(split["file_path"]),
                split["start"],
                0,
            )
            if split["is_one_stream"]:
                groups = _read_all_sections(fs, path, separator)
            elif path.endswith(".gz"):
                groups = _read_gzip_sections(fs, path, separator, start, range_bytes)
            else:
                groups = [_read_range_sections(fs, path, separator, start, range_bytes)]
            for sections in filter(None, groups):
                headers = [
                    None if start or n_emitted else _read_first_line(fs, path),
                    *[None] * (len(sections) - 1),
                ]
                columns = [
                    pa.repeat(split["file_path"], len(sections)),
                    pa.repeat(start, len(sections)),
                ]
                columns += [
                    pa.array(range(n_emitted, n_emitted + len(sections))),
                    pa.array(headers, pa.binary()),
                ]
                yield pa.record_batch(
                    [*columns, sections],
                    ["file_path", "start", "place", "first_line", "section"],
                )
                n_emitted += len(sections)

    splits = listing.withColumn(
        "is_one_stream", F.col("file_path").rlike(_UNSPLITTABLE_PATTERN)
    ).selectExpr(
        "file_path",
        "is_one_stream",
        f"explode(sequence(0, IF(is_one_stream, 0, n_bytes), {range_bytes})) AS start",
    )
    schema = (
        "file_path string, start long, place long, first_line binary, section binary"
    )
    sections = splits.repartition(n_tasks).mapInArrow(read_partition, schema)
    return sections.withColumns(
        {name: F.col(name).cast("string") for name in ("first_line", "section")}
    )


def _read_first_line(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path) as stream:
        return next(
            chain.from_iterable(_split_blocks(iter_blocks(stream), b"\n"))
        ).removeprefix(BOM_UTF8)


def _read_all_sections(
    fs: FileSystem, path: str, separator: bytes
) -> Iterator[list[bytes]]:
    with fs.open_input_stream(path) as stream:
        prefix = b"\n" + stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
        yield from _split_blocks(chain([prefix], iter_blocks(stream)), separator)


def _read_range_sections(
    fs: FileSystem, path: str, separator: bytes, start: int, range_bytes: int
) -> list[bytes]:
    with fs.open_input_file(path) as stream:
        stream.seek(max(start - 1, 0))
        block = stream.read(start + range_bytes + len(separator) - 2 - stream.tell())
        return _read_block_sections(block, iter_blocks(stream), separator, not start)


def _read_gzip_sections(
    fs: FileSystem, path: str, separator: bytes, start: int, range_bytes: int
) -> Iterable[list[bytes]]:
    """Read the sections in one range of a gzip file. If the file is not BGZF, the first range reads them all."""
    with fs.open_input_file(path) as stream:
        if not blocked_gzip.is_bgzf(stream):
            return [] if start else _read_all_sections(fs, path, separator)
        limit = min(start + range_bytes, stream.size())
        if (
            member_start := blocked_gzip.find_next_member(stream, start, limit)
        ) == limit:
            return []
        member_end = blocked_gzip.find_next_member(stream, limit, stream.size())
        data = b"".join(
            blocked_gzip.decompress_members(stream, member_start, member_end)
        )
        rest = blocked_gzip.decompress_members(stream, member_end, stream.size())
        # A separator belongs to the range containing its newline, so read ahead in case one spans the boundary.
        overlap, buffer = len(separator) - 1, b""
        while len(buffer) < overlap and (block := next(rest, None)) is not None:
            buffer += block
        return [
            _read_block_sections(
                data + buffer[:overlap],
                chain([buffer[overlap:]], rest),
                separator,
                not start,
            )
        ]


def _read_block_sections(
    block: bytes, rest: Iterable[bytes], separator: bytes, is_first: bool
) -> list[bytes]:
    """Return the sections that start in ``block``, if any, reading from ``rest`` to complete the last one."""
    groups = _split_blocks(
        chain([b"\n" + block.removeprefix(BOM_UTF8) if is_first else block], rest),
        separator,
    )
    completed = next(groups)
    if not (is_first or completed):
        return []
    return [*completed[not is_first :], next(chain.from_iterable(groups))]


def _split_blocks(blocks: Iterable[bytes], separator: bytes) -> Iterator[list[bytes]]:
    """Split on ``separator``, yielding the segments completed in each block and then the trailing segment."""
    pending, tail = [], b""
    for block in blocks:
        *completed, remainder = (tail + block).split(separator)
        if completed:
            completed[0], pending = b"".join([*pending, completed[0]]), []
        tail_start = max(len(remainder) - len(separator) + 1, 0)
        pending.append(remainder[:tail_start])
        tail = remainder[tail_start:]
        yield completed
    yield [b"".join([*pending, tail])]
