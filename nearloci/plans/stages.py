"""Incremental stages that track completed inputs and their output files, so reruns process only pending inputs."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.plans.exchange import ExchangeFiles
from nearloci.sinks.manifests import (
    MANIFEST_SCHEMA,
    find_damaged_files,
    check_no_untracked_files,
    retire_files,
)
from nearloci.sinks.store import Transaction, KeyedStore
from nearloci.workspace import SharedPath, materialize

_FILES = "files"
# Stage names have at most two path segments, e.g. ``genes`` or ``hits/LIBRARY``.
_MAX_DEPTH = 2

# Processes pending inputs: writes their tables in a transaction, writes their files, and returns a manifest per kind.
StageFunction = Callable[[DataFrame, Transaction], Sequence[DataFrame]]


def settings_hash(parameters: Mapping[str, object], **tables: DataFrame) -> str:
    """Hash the parameters and tables that determine a result, ignoring row order."""
    digests = [
        df.selectExpr(
            f"'{name}'",
            "count(*)",
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38)))",
        )
        for name, df in tables.items()
    ]
    digest_rows = sorted(reduce(DataFrame.union, digests).collect()) if digests else []
    return hashlib.sha256(
        json.dumps([parameters, digest_rows], sort_keys=True, default=str).encode()
    ).hexdigest()[:16]


def stage_manifests(
    spark: SparkSession, output: str, name: str = "stages"
) -> dict[str, DataFrame]:
    """Return the current manifest, without key columns, of each stage at or below ``name`` in an output folder."""
    path = f"{output}/{name}"
    store = KeyedStore(spark, path, [])
    if store.is_empty():
        is_group = SharedPath(spark, path).is_folder() and name.count("/") < _MAX_DEPTH
        children = (
            (f"{name}/{child}" for child in SharedPath(spark, path).children())
            if is_group
            else ()
        )
        return {
            stage: files
            for child in children
            for stage, files in stage_manifests(spark, output, child).items()
        }
    if _FILES not in store.tables():
        return {}
    keys = [
        column
        for column in store.schema(_FILES).names
        if column not in StructType.fromDDL(MANIFEST_SCHEMA).names
    ]
    return {name: KeyedStore(spark, path, keys).read(_FILES).drop(*keys)}


@dataclass(frozen=True)
class FinishedStage:
    """A view of a stage's stored tables, filtered to the inputs of the current run."""

    store: KeyedStore
    among: DataFrame | None

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, self.among)

    def inputs(self) -> DataFrame:
        return self.store.entries(self.among)

    def files(self, kind: ExchangeFiles | None = None) -> DataFrame:
        """Return the manifest: each file's keys, ``file_name`` relative to the output folder, and ``n_bytes``."""
        return self.table(_FILES).where(
            F.col("file_name").startswith(f"{kind.folder}/" if kind else "")
        )


class Stage:
    """A pipeline step that, for each input, writes table rows and one file of each of its ``kinds``.

    An input's rows, file manifest and completion status are committed atomically. The key's superseded files are
    retired before the commit, so the output folder never contains two versions of a completed key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str,
        keys: Sequence[str],
        *kinds: ExchangeFiles,
    ):
        self.store = KeyedStore(spark, f"{output}/stages/{name}", keys)
        self.name = name
        self._output = output
        self._keys = list(keys)
        self._kinds = kinds

    def run(
        self, inputs: DataFrame, config_hash: str, stage_fn: StageFunction
    ) -> FinishedStage:
        """Call ``stage_fn`` on the inputs that have not been completed with ``config_hash``.

        ``inputs`` has one row per key; ``file_path`` and the other columns identify the input version. Inputs are
        marked complete only after ``stage_fn`` returns, including those that produced no rows. Inputs from an
        interrupted run are reprocessed, as are those with a missing, truncated or modified output file, whose remnants
        are retired. Other keys are unaffected. If an untracked file occupies an output path, an error is raised before
        processing starts.
        """
        pending = inputs.withColumn("config_hash", F.lit(config_hash))
        if uncommitted := self.store.abandoned_entries(pending.schema):
            self._withdraw(reduce(DataFrame.unionByName, uncommitted))
        if self.store.is_empty():
            self._finish(pending, stage_fn)
            return FinishedStage(self.store, None)

        damaged = materialize(
            find_damaged_files(self.store.read(_FILES, inputs), self._output)
        )
        completed = self.store.entries().join(damaged, self._keys, "left_anti")
        pending = materialize(pending.subtract(completed.select(*pending.columns)))
        if not pending.isEmpty():
            retire_files(damaged, self._output)
            self._finish(pending, stage_fn)
        return FinishedStage(self.store, inputs)

    def withdraw_outdated(self, inputs: DataFrame) -> None:
        """Remove the rows and files that other input versions or an interrupted run left for the keys of ``inputs``.

        This is a no-op if the stage was run on another type of input, with different columns.
        """
        schema = inputs.withColumn("config_hash", F.lit("")).schema
        outdated = self.store.abandoned_entries(schema)
        if not self.store.is_empty():
            completed = self.store.entries(inputs).where("config_hash IS NOT NULL")
            if set(completed.columns) != set(schema.names):
                return
            outdated.append(
                completed.select(*inputs.columns)
                .subtract(inputs)
                .withColumn("config_hash", F.lit(""))
            )
        self._withdraw_all(outdated)

    def withdraw(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Remove the rows and files of the keys selected by ``filter_fn``, and any left by an interrupted run.

        Returns the file manifest of the selected keys, or None if the stage has never completed an input.
        """
        if self.store.is_empty():
            entry_schema = StructType.fromDDL(
                ", ".join(f"{name} string" for name in (*self._keys, "file_path"))
            )
            return self._withdraw_all(self.store.abandoned_entries(entry_schema))
        completed = self.store.entries().where("config_hash IS NOT NULL")
        files = self.store.read(_FILES)
        self._withdraw_all(
            [filter_fn(completed), *self.store.abandoned_entries(completed.schema)]
        )
        return filter_fn(files)

    def _withdraw_all(self, entry_dfs: Sequence[DataFrame]) -> None:
        if (
            entry_dfs
            and not (
                entries := materialize(reduce(DataFrame.unionByName, entry_dfs))
            ).isEmpty()
        ):
            self._withdraw(entries)

    def _names(self, entries: DataFrame) -> DataFrame:
        return entries.select(
            *self._keys,
            F.explode(F.array([kind.path() for kind in self._kinds])).alias(
                "file_name"
            ),
        )

    def _check_names(self, pending: DataFrame) -> None:
        if not self.store.is_empty():
            untracked = self._names(pending).join(
                self.store.read(_FILES, pending), "file_name", "left_anti"
            )
            check_no_untracked_files(untracked, self._output)
        elif any(
            SharedPath(self.store.spark, f"{self._output}/{kind.folder}").exists()
            for kind in self._kinds
        ):
            check_no_untracked_files(self._names(pending), self._output)

    def _finish(self, pending: DataFrame, stage_fn: StageFunction) -> None:
        """Process and commit pending inputs. Entries are written first so a later run can find any orphaned files."""
        self._check_names(pending)
        txn = self.store.begin()
        pending = txn.write_entries(pending)
        manifests = (
            manifest.withColumn(
                "file_name", F.concat(F.lit(f"{kind.folder}/"), "file_name")
            )
            for kind, manifest in zip(self._kinds, stage_fn(pending, txn), strict=True)
        )
        files = txn.write(
            _FILES,
            self._names(pending).join(reduce(DataFrame.union, manifests), "file_name"),
        )
        if not self.store.is_empty():
            retire_files(
                self.store.read(_FILES, pending).join(files, "file_name", "left_anti"),
                self._output,
            )
        txn.commit()

    def _withdraw(self, entries: DataFrame) -> None:
        """Mark the keys of ``entries`` as incomplete and remove any rows and files they have."""
        if self.store.is_empty():
            return retire_files(self._names(entries), self._output)
        txn = self.store.begin()
        txn.write_entries(
            entries.dropDuplicates(self._keys).withColumn(
                "config_hash", F.lit(None).cast("string")
            )
        )
        txn.leave_others_empty()
        names = (
            self._names(entries)
            .select("file_name")
            .union(self.store.read(_FILES, entries).select("file_name"))
        )
        retire_files(names, self._output)
        txn.commit()
