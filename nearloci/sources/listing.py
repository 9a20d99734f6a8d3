"""Distributed file listing. Executors list folders into a DataFrame, so no paths are collected to the driver."""

import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearloci.session import task_count
from nearloci.storage import FileSystems
from nearloci.workspace import SharedPath, materialize

ROWS_PER_BATCH = 10_000

# A path reached from the input path at index ``origin``, with the glob segments still to be matched below it.
_SEARCH_PATH_SCHEMA = "origin int, file_path string, patterns array<string>"
_ENTRY_SCHEMA = (
    f"{_SEARCH_PATH_SCHEMA}, is_folder boolean, modified_ms long, n_bytes long"
)


def list_files(spark: SparkSession, paths: Sequence[str] | DataFrame) -> DataFrame:
    """Return ``file_path``, ``arrived_at`` and ``n_bytes`` for each distinct file at or under ``paths``.

    Paths may contain ``*``, ``?``, ``[abc]`` and ``{a,b}``. A DataFrame must supply full paths, without globs, in
    ``file_path``. A path that matches nothing raises an error. Names starting with ``_`` or ``.`` are skipped.

    The traversal is breadth-first: all folders at the same depth are listed in parallel, in one pass per level.
    """
    if isinstance(paths, DataFrame):
        pending, unmatched = (
            paths.selectExpr(
                "0 AS origin", "file_path", "array()::array<string> AS patterns"
            ),
            {},
        )
    else:
        roots = [
            (index, *_split_glob(SharedPath(spark, path).full_path()))
            for index, path in enumerate(paths)
        ]
        table = pa.table(
            list(zip(*roots)), to_arrow_schema(StructType.fromDDL(_SEARCH_PATH_SCHEMA))
        )
        pending, unmatched = spark.createDataFrame(table), {
            index: paths[index] for index, _, glob in roots if glob
        }

    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    levels = []
    n_pending = pending.count()

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = FileSystems()
        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in _entries(filesystems, **row)
        )
        while rows := list(islice(entries, ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), schema)

    may_overlap = n_pending > 1
    while n_pending or not levels:
        level = materialize(
            pending.repartition(min(n_pending or 1, task_count(spark))).mapInArrow(
                list_partition, _ENTRY_SCHEMA
            )
        )
        n_pending, matched = level.selectExpr(
            "count_if(is_folder)",
            "collect_set(origin) FILTER (WHERE size(patterns) = 0)",
        ).first()
        unmatched = {
            index: path for index, path in unmatched.items() if index not in matched
        }
        pending = level.where("is_folder").select(*pending.columns)
        levels.append(level.where("NOT is_folder"))
    if unmatched:
        raise FileNotFoundError(f"Nothing matches {', '.join(unmatched.values())}.")
    files = reduce(DataFrame.union, levels).selectExpr(
        "file_path", "timestamp_millis(modified_ms)", "n_bytes"
    )
    return (files.distinct() if may_overlap else files).toDF(
        "file_path", "arrived_at", "n_bytes"
    )


def _split_glob(path: str) -> tuple[str, list[str]]:
    """Split a path into its literal prefix and the remaining segments, starting at the first with a wildcard."""
    parts = path.split("/")
    n_literal = next(
        (index for index, part in enumerate(parts) if re.search(r"[*?\[{]", part)),
        len(parts),
    )
    return "/".join(parts[:n_literal]) + "/" * (n_literal == 1), parts[n_literal:]


def _matches(name: str, pattern: str) -> bool:
    if brace_group := re.search(r"\{([^{}]*)\}", pattern):
        prefix = pattern[: brace_group.start()]
        suffix = pattern[brace_group.end() :]
        return name == pattern or any(
            _matches(name, prefix + option + suffix)
            for option in brace_group[1].split(",")
        )
    return name == pattern or fnmatchcase(name, pattern)


def _entries(
    filesystems: FileSystems, origin: int, file_path: str, patterns: list[str]
) -> Iterator[tuple]:
    """Yield an entry for a file, or for each child of a folder that matches the first pattern."""

    def make_entry(path: str, info: FileInfo) -> tuple:
        return (
            origin,
            path,
            patterns[1:],
            not info.is_file,
            (info.mtime_ns or 0) // 1_000_000,
            info.size,
        )

    fs, path = filesystems.locate(file_path)
    path_info = fs.get_file_info(path)
    if path_info.type == FileType.Directory:
        for child in fs.get_file_info(FileSelector(path)):
            is_candidate = child.type == FileType.Directory or (
                child.is_file and len(patterns) < 2
            )
            name = child.base_name
            if (
                is_candidate
                and not name.startswith(("_", "."))
                and (not patterns or _matches(name, patterns[0]))
            ):
                yield make_entry(f"{file_path.rstrip('/')}/{name}", child)
    elif path_info.is_file and not patterns:
        yield make_entry(file_path, path_info)
    elif not patterns:
        raise FileNotFoundError(f"There is no file or folder {file_path}.")
