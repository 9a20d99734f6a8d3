"""Write named text files from the executors, one file per name regardless of size.

Writes have two phases. First, every task stages its part of each file in a hidden folder and reports the part's length
and checksum. Once all tasks have finished, the parts are merged and moved to their final paths. Each file is then
checked against its expected size, so a lost or truncated part fails the job instead of silently corrupting the file.
The checksums are stored in the manifest, so that the file can be verified later, including in parallel.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearloci.operators.ordered import sort_with_salt
from nearloci.session import task_count
from nearloci.sinks.manifests import FolderManifests, prepare_output_path
from nearloci.storage import TaskFolder, iter_blocks
from nearloci.workspace import (
    ScratchFolder,
    SharedPath,
    reserve_output_path,
    materialize,
)

# Serializes a partition's sorted rows into (file name, bytes) pairs.
ContentSerializer = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[str, bytes | pa.Buffer]]
]


def write_files(
    rows: DataFrame,
    text: Column,
    folder: str,
    order_by: Sequence[Column | str] = (),
    header: str | None = None,
    also: DataFrame | None = None,
    keep_former: bool = False,
) -> DataFrame:
    """Write each row's ``text``, followed by a newline, to the file named in its ``file_name`` column.

    Files named in ``also`` are created even if they have no rows. An existing file is replaced only once the new one
    is complete. Other files written to the folder by previous calls are retired (:mod:`.manifests`), unless the
    caller maintains its own manifest and sets ``keep_former``. Untracked files are preserved; if one collides with an
    output name, an error is raised before any file is published.

    The sort is distributed, so a large file is staged by many tasks. Returns the manifest.
    """
    spark = rows.sparkSession
    lines = _sorted_lines(rows, F.col("file_name"), text, order_by, also)
    with _stage_files(
        lines, _runs, reserve_output_path(spark, folder), header
    ) as staged_files:
        if keep_former:
            return materialize(staged_files.published())
        manifests = FolderManifests(spark, folder)
        run_id = manifests.announce(staged_files.manifest())
        staged_files.published().count()
        manifests.commit(run_id)
        return staged_files.manifest()


def write_file(
    rows: DataFrame,
    text: Column,
    path: str,
    order_by: Sequence[Column | str] = (),
    header: str | None = None,
) -> None:
    """Write a single file at ``path``, even if there are no rows. See :func:`write_files`."""
    name_col = F.lit(path.rpartition("/")[2]).alias("file_name")
    lines = _sorted_lines(
        rows, name_col, text, order_by, rows.sparkSession.range(1).select(name_col)
    )
    _publish_single_file(lines, _runs, path, header)


def concatenate_files(manifest: DataFrame, folder: str, path: str, header: str) -> None:
    """Concatenate a manifest's files in name order. Each must start with ``header``, which is written only once.

    Only the names are sorted; the lines are copied as bytes. Raises an error if a file doesn't match the manifest.
    """
    spark = manifest.sparkSession
    folder_uri = SharedPath(spark, folder).uri()
    name = path.rpartition("/")[2]
    header_bytes = f"{header}\n".encode()

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
        source = TaskFolder(folder_uri)
        yield name, b""
        for entry in (
            entry for batch in batches for entry in batch.drop_null().to_pylist()
        ):
            with source.open(entry["file_name"]) as stream:
                if (
                    source.sizes([entry["file_name"]]) != [entry["n_bytes"]]
                    or stream.read(len(header_bytes)) != header_bytes
                ):
                    raise OSError(
                        f"{entry['file_name']} has changed since it was written."
                    )
                yield from ((name, block) for block in iter_blocks(stream))

    padded_manifest = manifest.select("file_name", "n_bytes").union(
        spark.range(1).selectExpr("NULL", "NULL")
    )
    ordered = padded_manifest.repartitionByRange(
        task_count(spark), "file_name"
    ).sortWithinPartitions("file_name")
    _publish_single_file(ordered, read_bodies, path, header)


@dataclass(frozen=True)
class _StagedFiles:
    """Files whose parts are all staged but not yet published. Each part starts with the header.

    A part's ``length`` and ``checksum`` exclude the header.
    """

    parts: DataFrame
    drafts_uri: str
    folder_uri: str
    opening: bytes

    def _files(self, parts: DataFrame) -> DataFrame:
        """Return one row per file, with its ``parts`` in order. The header gets its own byte range."""
        end_offset = len(self.opening) + F.sum("length").over(
            Window.partitionBy("file_name").orderBy("task")
        )
        header_range = f"struct(0L AS start, {len(self.opening)}L AS length, {zlib.crc32(self.opening)}L AS checksum)"
        body_ranges = "transform(parts, p -> struct(p.start AS start, p.length AS length, p.checksum AS checksum))"
        return (
            parts.withColumn("start", end_offset - F.col("length"))
            .groupBy("file_name")
            .agg(
                F.expr("max(start + length) AS n_bytes"),
                F.expr(
                    "sort_array(collect_list(struct(task, part, start, length, checksum))) AS parts"
                ),
            )
            .withColumn("stretches", F.expr(f"array({header_range}) || {body_ranges}"))
        )

    def manifest(self) -> DataFrame:
        return self._files(self.parts).drop("parts")

    def published(self) -> DataFrame:
        """Return the manifest with ``written_ns``. Evaluating it publishes the files as a side effect."""
        staging_uri = self.drafts_uri
        folder_uri = self.folder_uri
        header_bytes = self.opening

        def publish_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            staging = TaskFolder(staging_uri)
            folder = TaskFolder(folder_uri)
            for batch in batches:
                names = batch["file_name"].to_pylist()
                for name, parts in zip(names, batch["parts"].to_pylist()):
                    _merge_parts(staging, parts, f"{folder.path}/{name}", header_bytes)
                file_infos = folder.look_up(names)
                for name, info, expected_size in zip(
                    names, file_infos, batch["n_bytes"].to_pylist()
                ):
                    if info.size != expected_size:
                        raise OSError(
                            f"{name} should have {expected_size} bytes, but has {info.size}."
                        )
                mtimes = pa.array([info.mtime_ns for info in file_infos], pa.int64())
                yield batch.drop_columns("parts").append_column("written_ns", mtimes)

        files = self._files(
            self.parts.repartition(task_count(self.parts.sparkSession), "file_name")
        )
        return files.mapInArrow(
            publish_partition,
            files.drop("parts")
            .withColumn("written_ns", F.lit(None).cast("long"))
            .schema,
        )


@contextmanager
def _stage_files(
    ordered: DataFrame, contents: ContentSerializer, folder: str, header: str | None
) -> Iterator[_StagedFiles]:
    """Write all parts to a staging folder, which is removed on exit along with any output from failed tasks."""
    spark = ordered.sparkSession
    header_bytes = b"" if header is None else f"{header}\n".encode()
    scratch = ScratchFolder(spark, folder)
    staging_uri = SharedPath(spark, scratch.path).uri()

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        staging = TaskFolder(staging_uri)
        partition_id = TaskContext.get().partitionId()
        parts = []
        for name, chunks in groupby(contents(batches), itemgetter(0)):
            (part_path, stream), length, checksum = staging.draft(), 0, 0
            with stream:
                stream.write(header_bytes)
                for _, content in chunks:
                    stream.write(content)
                    length, checksum = length + len(content), zlib.crc32(
                        content, checksum
                    )
            parts.append(
                {
                    "file_name": name,
                    "task": partition_id,
                    "part": part_path,
                    "length": length,
                    "checksum": checksum,
                }
            )
        if parts:
            yield pa.RecordBatch.from_pylist(parts)

    try:
        schema = "file_name string, task long, part string, length long, checksum long"
        parts = materialize(ordered.mapInArrow(stage_partition, schema))
        yield _StagedFiles(
            parts, staging_uri, SharedPath(spark, folder).uri(), header_bytes
        )
    finally:
        scratch.remove()


def _publish_single_file(
    ordered: DataFrame, contents: ContentSerializer, path: str, header: str | None
) -> None:
    """Stage and publish one file, retiring any folder of part files that a previous run left at ``path``."""
    target = SharedPath(
        ordered.sparkSession, reserve_output_path(ordered.sparkSession, path)
    )
    with _stage_files(
        ordered, contents, target.full_path().rpartition("/")[0], header
    ) as staged_files:
        if target.is_folder():
            prepare_output_path(ordered.sparkSession, path)
        FolderManifests(ordered.sparkSession, path).forget()
        staged_files.published().count()


def _sorted_lines(
    rows: DataFrame,
    file_name: Column,
    text: Column,
    order_by: Sequence[Column | str],
    also: DataFrame | None,
) -> DataFrame:
    sort_keys = {
        f"by{i}": F.col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    content = F.concat(text, F.lit("\n")).alias("content")
    lines = rows.select(
        file_name, content, *(key.alias(name) for name, key in sort_keys.items())
    )
    if also is not None:
        lines = lines.unionByName(also.select("file_name"), allowMissingColumns=True)
    return sort_with_salt(lines, ["file_name", *sort_keys]).selectExpr(
        "file_name", "coalesce(content, '') AS content"
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated content for each group of consecutive rows with the same name."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        contents = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["content"]
        )
        yield from zip(
            runs.values.to_pylist(),
            (chunk.as_buffer() for chunk in pc.binary_join(contents, "")),
        )


def _merge_parts(
    staging: TaskFolder, parts: Sequence[dict], target: str, header_bytes: bytes
) -> None:
    """Merge parts into ``target``. Multiple parts are copied so they survive a task failure; a single part is moved."""
    if len(parts) > 1:
        merged_path, stream = staging.draft()
        with stream:
            stream.write(header_bytes)
            for part in parts:
                stream.writelines(
                    _read_verified_body(
                        staging, part["part"], part, header_bytes, target
                    )
                )
        staging.files.move(merged_path, target)
    elif (
        staging.files.get_file_info(parts[0]["part"]).size
        == len(header_bytes) + parts[0]["length"]
    ):
        staging.files.move(parts[0]["part"], target)
    else:
        # A previous task attempt may have moved the part. Verify the target, which could be a stale file of the same size.
        for _ in _read_verified_body(staging, target, parts[0], header_bytes, target):
            pass


def _read_verified_body(
    staging: TaskFolder, path: str, part: dict, header_bytes: bytes, target: str
) -> Iterator[bytes]:
    """Yield the bytes of ``path`` after the header. Raises ``OSError`` on a size, header or checksum mismatch."""
    if staging.files.get_file_info(path).size == len(header_bytes) + part["length"]:
        with staging.files.open_input_stream(path, compression=None) as stream:
            header_matches, checksum = stream.read(len(header_bytes)) == header_bytes, 0
            for block in iter_blocks(stream):
                checksum = zlib.crc32(block, checksum)
                yield block
        if header_matches and checksum == part["checksum"]:
            return
    raise OSError(
        f"A part of {target} was lost or damaged before the file was finished."
    )
