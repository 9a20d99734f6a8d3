"""Track the files the library writes, so that stale output is never mistaken for the current run's.

A *manifest* is a table of ``file_name`` (relative to an output folder), ``n_bytes``, ``stretches`` (the file's byte
ranges, each with its CRC-32) and ``written_ns`` (the modification time, if known). A tracked file that is no longer part
of the result is *retired*: moved, under the same name, into a new subfolder of ``_retired``, which readers skip. Nothing
is deleted, there or anywhere else, and untracked files are never modified.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.session import task_count
from nearloci.sources.named_files import with_checksums, with_sizes
from nearloci.storage import TaskFolder
from nearloci.workspace import (
    ScratchFolder,
    SharedPath,
    reserve_output_path,
    read_exact_parquet,
)

_INTEGRITY_FIELDS = "stretches array<struct<start: long, length: long, checksum: long>>, written_ns long"
MANIFEST_SCHEMA = f"file_name string, n_bytes long, {_INTEGRITY_FIELDS}"
MANIFESTS_FOLDER = "_manifests"
RETIRED_FOLDER = "_retired"
STRETCH_BYTES = 64 << 20


def _new_retired_folder(output: str) -> str:
    """Return a unique folder path for retired files, timestamped so that names sort chronologically."""
    return f"{output}/{RETIRED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Reserve ``path`` for a result and retire any output left there by a previous run."""
    target = SharedPath(spark, reserve_output_path(spark, path))
    FolderManifests(spark, path).forget()
    if target.exists():
        output, _, name = target.full_path().rpartition("/")
        target.move_to(f"{_new_retired_folder(output)}/{name}")
    return path


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a path to write a table to, keeping any existing table at ``path`` readable until the write completes."""
    target = SharedPath(spark, reserve_output_path(spark, path))
    if not target.exists():
        yield prepare_output_path(spark, path)
        return
    scratch = ScratchFolder(spark, target.full_path().rpartition("/")[0])
    try:
        yield f"{scratch.path}/table"
        SharedPath(spark, f"{scratch.path}/table").move_to(
            prepare_output_path(spark, path)
        )
    finally:
        scratch.remove()


def check_no_untracked_files(untracked_df: DataFrame, output: str) -> None:
    """Raise ``FileExistsError`` if an untracked ``file_name`` that is about to be written already exists."""
    partitioned_df = untracked_df.select("file_name").repartition(
        task_count(untracked_df.sparkSession), "file_name"
    )
    n_existing, example = (
        with_sizes(partitioned_df, output)
        .where("size IS NOT NULL")
        .agg(F.count("*"), F.min("file_name"))
        .first()
    )
    if n_existing:
        raise FileExistsError(
            f"This job did not write {n_existing} of the files it would replace, such as {example}."
        )


def build_manifest(names: DataFrame, output: str) -> DataFrame:
    """Build a manifest from the current state of existing files. Large files are read in parallel by byte range."""
    byte_ranges = (
        with_sizes(names.select("file_name"), output)
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size - 1, 0), {STRETCH_BYTES})) AS start",
        )
        .selectExpr("*", f"least(size - start, {STRETCH_BYTES}) AS length")
    )
    return (
        with_checksums(byte_ranges, output)
        .groupBy("file_name", "size", "touched_ns")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, length, found_checksum AS checksum))) AS stretches"
            )
        )
        .selectExpr(
            "file_name", "size AS n_bytes", "stretches", "touched_ns AS written_ns"
        )
    )


def retire_files(names: DataFrame, output: str) -> None:
    """Retire each ``file_name`` that still exists. Runs on the executors and is idempotent."""
    spark = names.sparkSession
    output_uri, target_uri = (
        SharedPath(spark, path).uri() for path in (output, _new_retired_folder(output))
    )

    def retire_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(output_uri)
        for batch in batches:
            file_names = batch["file_name"].to_pylist()
            if existing_names := [
                name
                for name, size in zip(file_names, source.sizes(file_names))
                if size is not None
            ]:
                target = TaskFolder(target_uri)
                for folder in {
                    posixpath.dirname(f"{target.path}/{name}")
                    for name in existing_names
                }:
                    target.files.create_dir(folder)
                for name in existing_names:
                    source.files.move(f"{source.path}/{name}", f"{target.path}/{name}")
            yield batch

    distinct_names = (
        names.select("file_name").repartition(task_count(spark), "file_name").distinct()
    )
    distinct_names.mapInArrow(retire_partition, distinct_names.schema).count()


def verify_files(manifest: DataFrame, output: str, read_all: bool = False) -> DataFrame:
    """Verify files against a manifest on the executors.

    A file of the expected size is read only if its modification time differs from the manifest or ``read_all`` is set.
    This detects edits with one metadata lookup per unmodified file, while an identical copy still passes. Files
    recorded without checksums are verified by size only.

    Returns:
        The manifest rows without ``stretches`` and ``written_ns``, plus the actual ``size`` and a ``status``: ``sound``,
        ``missing``, ``resized`` or ``changed``. For ``changed``, ``damaged_from`` is the offset of the first corrupt range.
    """
    integrity_schema = StructType.fromDDL(_INTEGRITY_FIELDS)
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in integrity_schema
        if field.name not in manifest.columns
    }
    group_cols = [
        *(name for name in manifest.columns if name not in integrity_schema.names),
        "size",
    ]
    partitioned_df = manifest.withColumns(missing_cols).repartition(
        task_count(manifest.sparkSession), "file_name"
    )
    skip_checksum = F.lit(not read_all) & F.expr("(touched_ns = written_ns) IS TRUE")
    ranges_to_read = F.when(
        F.expr("size = n_bytes") & ~skip_checksum, F.col("stretches")
    )
    status_sql = """
        CASE WHEN size IS NULL THEN 'missing' WHEN size != n_bytes THEN 'resized'
             WHEN damaged_from IS NOT NULL THEN 'changed' ELSE 'sound' END"""
    return (
        with_checksums(
            with_sizes(partitioned_df, output).select(
                *group_cols, F.inline_outer(ranges_to_read)
            ),
            output,
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(
                "min(start) FILTER (WHERE found_checksum != checksum) AS damaged_from"
            )
        )
        .withColumn("status", F.expr(status_sql))
    )


def find_damaged_files(manifest: DataFrame, output: str) -> DataFrame:
    """Return the rows of :func:`verify_files` for files that are missing, resized or modified."""
    return verify_files(manifest, output).where("status != 'sound'")


class FolderManifests:
    """Per-run manifests for a folder that is fully overwritten on each run, stored alongside that folder.

    Each run writes its manifest before publishing any file, so the next run can account for every file left behind,
    no matter where this one is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._output, _, self._name = (
            SharedPath(spark, folder).full_path().rpartition("/")
        )
        self._home = f"{self._output}/{MANIFESTS_FOLDER}/{self._name}"

    def _runs(self) -> list[int]:
        return sorted(
            int(name)
            for name in SharedPath(self._spark, self._home).children()
            if name.isdigit()
        )

    def _mark(self, run_id: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._home}/{run_id:08d}/committed")

    def _read(self, run_id: int) -> DataFrame:
        return read_exact_parquet(
            self._spark, f"{self._home}/{run_id:08d}/files", MANIFEST_SCHEMA
        )

    def current(self) -> DataFrame | None:
        """Return the manifest of the latest committed run, or None if there is none."""
        return next(
            (
                self._read(run_id)
                for run_id in reversed(self._runs())
                if self._mark(run_id).exists()
            ),
            None,
        )

    def announce(self, manifest: DataFrame) -> int:
        """Record the files about to be published to the folder and return the new run ID.

        If a name collides with an untracked file, an error is raised and nothing is recorded.
        """
        run_id = max(self._runs(), default=0) + 1
        manifest = manifest.select(
            F.concat(F.lit(f"{self._name}/"), "file_name").alias("file_name"),
            "n_bytes",
            "stretches",
        )
        if (previous_files := self._before(run_id)) is not None:
            check_no_untracked_files(
                manifest.join(previous_files, "file_name", "left_anti"), self._output
            )
        manifest.write.parquet(f"{self._home}/{run_id:08d}/files")
        return run_id

    def commit(self, run_id: int) -> None:
        """Retire stale files from the last committed run and any interrupted runs, then write the commit marker."""
        if (previous_files := self._before(run_id)) is not None:
            retire_files(
                previous_files.join(self._read(run_id), "file_name", "left_anti"),
                self._output,
            )
        self._mark(run_id).touch()

    def adopt(self, manifest: DataFrame) -> None:
        """Register existing files as a committed run."""
        run_id = max(self._runs(), default=0) + 1
        manifest.write.parquet(f"{self._home}/{run_id:08d}/files")
        self._mark(run_id).touch()

    def forget(self) -> None:
        """Retire the manifests themselves before the output they describe is fully overwritten."""
        if (manifests_path := SharedPath(self._spark, self._home)).exists():
            manifests_path.move_to(
                f"{_new_retired_folder(self._output)}/{MANIFESTS_FOLDER}/{self._name}"
            )

    def _before(self, run_id: int) -> DataFrame | None:
        """Return all files that previous runs may have left behind."""
        manifests = []
        for previous_id in reversed(
            [other_id for other_id in self._runs() if other_id < run_id]
        ):
            if SharedPath(
                self._spark, f"{self._home}/{previous_id:08d}/files"
            ).exists():
                manifests.append(self._read(previous_id))
            if self._mark(previous_id).exists():
                break
        return reduce(DataFrame.union, manifests) if manifests else None
