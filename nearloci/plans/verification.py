"""Verify an output folder against its manifests, before publishing it or after copying it."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearloci.plans.stages import stage_manifests
from nearloci.sinks.manifests import (
    MANIFESTS_FOLDER,
    FolderManifests,
    build_manifest,
    verify_files,
)
from nearloci.sources.listing import list_files
from nearloci.workspace import SharedPath, ownership_marker_path, materialize

INTEGRITY_FAILURES = ("missing", "resized", "changed")


def record_result_checksums(spark: SparkSession, output: str) -> list[str]:
    """Record checksums for the summaries, gene maps and other completed top-level tables in an output folder.

    Spark reports no checksums for the part files it writes, so the executors read each file once. Existing checksums
    are kept until a run overwrites the result. Incomplete tables and files not owned by the pipeline are skipped.
    Returns the names of the newly checksummed results.
    """

    def needs_checksums(path: str) -> bool:
        is_complete = (
            not SharedPath(spark, path).is_folder()
            or SharedPath(spark, f"{path}/_SUCCESS").exists()
        )
        return (
            is_complete
            and ownership_marker_path(spark, path).exists()
            and FolderManifests(spark, path).current() is None
        )

    names = sorted(
        name
        for name in SharedPath(spark, output).children()
        if needs_checksums(f"{output}/{name}")
    )
    if names:
        manifest = materialize(
            build_manifest(_list_output_files(spark, output, set(names)), output)
        )
        for name in names:
            part_files = manifest.where(F.substring_index("file_name", "/", 1) == name)
            FolderManifests(spark, f"{output}/{name}").adopt(part_files)
    return names


def verify_output(spark: SparkSession, output: str, read_all: bool = True) -> DataFrame:
    """Verify the integrity of every per-genome file and export in an output folder.

    The folder is not modified. The executors read each file in full once; if ``read_all`` is false, a stage's files
    are assumed intact when their size and modification time match the manifest. Summaries are covered only after
    :func:`record_result_checksums` has run.

    Returns:
        One row per tracked file, with its relative ``file_name``, its ``owner`` (a stage or export folder), and
        ``status``, ``n_bytes``, ``size`` and ``damaged_from`` as returned by
        :func:`~nearloci.sinks.manifests.verify_files`. Files in the same folders that appear in no manifest are
        reported as ``unrecorded``, since a consumer reading the whole folder would mistake them for results.

    Raises:
        FileNotFoundError: if the folder has no manifest, so that a mistyped path never passes verification.
    """
    exports = {
        name: manifest
        for name in SharedPath(spark, f"{output}/{MANIFESTS_FOLDER}").children()
        if (manifest := FolderManifests(spark, f"{output}/{name}").current())
        is not None
    }
    manifests = stage_manifests(spark, output) | exports
    if not manifests:
        raise FileNotFoundError(f"{output} holds no manifest of a finished run.")
    manifests_with_owner = (
        files.withColumn("owner", F.lit(owner)) for owner, files in manifests.items()
    )
    tracked = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), manifests_with_owner
    )
    file_statuses = materialize(verify_files(tracked, output, read_all))

    # Safe to collect: there is one folder per file kind, regardless of the number of genomes.
    folders = (
        file_statuses.select(F.substring_index("file_name", "/", 1))
        .distinct()
        .collect()
    )
    existing = _list_output_files(
        spark, output, {name for (name,) in folders} | exports.keys()
    )
    untracked = existing.join(file_statuses, "file_name", "left_anti").withColumn(
        "status", F.lit("unrecorded")
    )
    report = file_statuses.unionByName(untracked, allowMissingColumns=True)
    return report.select(
        "file_name", "owner", "status", "n_bytes", "size", "damaged_from"
    )


def _list_output_files(
    spark: SparkSession, output: str, folders: set[str]
) -> DataFrame:
    """List the ``file_name`` and ``size`` of each file in the given output ``folders``, skipping missing folders."""
    root = SharedPath(spark, output).full_path().rstrip("/")
    paths = [
        f"{root}/{name}"
        for name in sorted(folders)
        if SharedPath(spark, f"{root}/{name}").exists()
    ]
    paths_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(paths).cast("array<string>")).alias("file_path")
    )
    return list_files(spark, paths_df).selectExpr(
        f"substr(file_path, {len(root) + 2}) AS file_name", "n_bytes AS size"
    )
