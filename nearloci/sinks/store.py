"""Parquet tables that atomically replace all rows for a key, without reading or rewriting other keys."""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.operators.joins import join_aggregate
from nearloci.operators.ranking import first_per_group
from nearloci.session import estimate_source_bytes
from nearloci.workspace import SharedPath, read_exact_parquet

_ENTRIES_TABLE = "entries"
_BUCKET_COLUMN = "store_bucket"
_MERGED_PREFIX = "merged-"

# A bucket's layers are merged on read, so a tier with more layers than this is compacted into one next-tier layer.
MAX_CHANGES = 8

BUCKET_BYTES = 1 << 30
MIN_BUCKETS, MAX_BUCKETS = 4, 1 << 16
ROW_GROUP_BYTES = 8 << 20
MAX_PUSHDOWN_KEYS = 4096

# Maps each bucket to its (folder, tier) layers, oldest first. The tier is how many times the rows were compacted.
Layers = Mapping[int, Sequence[tuple[str, int]]]


def _filter_buckets(df: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Filter to the given buckets, using partition pruning to skip the other buckets' files."""
    return (
        df.where(F.col(_BUCKET_COLUMN).isin(buckets)).drop(_BUCKET_COLUMN)
        if _BUCKET_COLUMN in df.columns
        else df
    )


class Transaction:
    """An atomic update to a :class:`KeyedStore`. Writes are not visible until :meth:`commit`."""

    def __init__(self, store: "KeyedStore", folder: str, label: str | None):
        self._store = store
        self.folder, self.label = folder, label
        self.schemas: dict[str, dict] = {}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the new rows for the changed keys to ``table`` and return them as read back from storage."""
        self.schemas[table] = rows.schema.jsonValue()
        return self._store.write_in_buckets(
            rows, f"{self._store.path}/{self.folder}/{table}"
        ).drop(_BUCKET_COLUMN)

    def write_entries(self, entries: DataFrame) -> DataFrame:
        """Record the changed keys, one row per key with any per-key metadata."""
        return self.write(_ENTRIES_TABLE, entries)

    def leave_others_empty(self) -> None:
        """Clear the changed keys' rows in every table this transaction has not written."""
        for table in self._store.tables() - self.schemas.keys():
            self.write(table, self._store.read(table).limit(0))

    def commit(self) -> None:
        self._store.publish(self)
        self._store.compact()


class KeyedStore:
    """A single-writer store of tables that share key columns.

    Each transaction writes to its own folder and commits by writing a numbered log entry last. A failure at any
    point therefore leaves the previous state readable, and a retry never duplicates rows. A key's rows, if any,
    come from the latest transaction that lists the key in its entries.

    Keys are hashed into ``n_buckets`` by their first column; the first commit fixes the bucket count.
    Each bucket is sorted by that column, so a lookup reads only the relevant buckets and row groups.
    Compaction is tiered and applies only to buckets that keep changing, so a row is rewritten a logarithmic number
    of times. With a single bucket, writes need no shuffle or sort.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], n_buckets: int = 1
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._known = {
            "version": 0,
            "schemas": {},
            "layers": [[] for _ in range(n_buckets)],
        }

    def _log_entry(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/log/{version:08d}.json")

    def _state(self) -> dict:
        """Return the latest log entry, using exponential search to avoid listing the log."""
        version, step = self._known["version"], 1
        while step:
            is_logged = self._log_entry(version + step).exists()
            version, step = (
                (version + step, step * 2) if is_logged else (version, step // 2)
            )
        if version > self._known["version"]:
            self._known = json.loads(self._log_entry(version).read_text())
        return self._known

    @property
    def n_buckets(self) -> int:
        return len(self._state()["layers"])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(self.n_buckets)).cast("int")

    def size_for(self, rows: DataFrame) -> None:
        """If the store is empty, allocate one bucket per ``BUCKET_BYTES`` of the source table behind ``rows``."""
        if self.is_empty():
            target_buckets = (estimate_source_bytes(rows) or 0) // BUCKET_BYTES + 1
            self._known["layers"] = [
                [] for _ in range(min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS))
            ]

    def _whereabouts(self, keys: DataFrame | None) -> tuple[list[int], Column]:
        """Return the buckets that may contain ``keys`` and a pushdown predicate (an IN list for small key sets)."""
        if self.n_buckets == 1 or keys is None or self.keys[0] not in keys.columns:
            return list(range(self.n_buckets)), F.lit(True)
        key_rows = (
            keys.select(self._bucket(), self.keys[0])
            .distinct()
            .take(MAX_PUSHDOWN_KEYS + 1)
        )
        if len(key_rows) > MAX_PUSHDOWN_KEYS:
            return [
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            ], F.lit(True)
        return sorted({bucket for bucket, _ in key_rows}), F.col(self.keys[0]).isin(
            [key for _, key in key_rows]
        )

    def write_in_buckets(self, rows: DataFrame, path: str) -> DataFrame:
        """Write a table partitioned by this store's buckets and return it for use with :meth:`around`."""
        if self.n_buckets == 1:
            rows.write.parquet(path)
        else:
            bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            writer = bucketed.sortWithinPartitions(
                _BUCKET_COLUMN, self.keys[0]
            ).write.partitionBy(_BUCKET_COLUMN)
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        return read_exact_parquet(self.spark, path, rows.schema)

    def around(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune a table from :meth:`write_in_buckets` so that only data that may contain ``keys`` is scanned."""
        buckets, predicate = self._whereabouts(keys)
        return _filter_buckets(df, buckets).where(predicate)

    def live_folders(self) -> list[str]:
        """Return the folders readers need. Other transaction folders can be deleted once no job is using the store."""
        return sorted(
            {folder for layers in self._state()["layers"] for folder, _ in layers}
        )

    def tables(self) -> set[str]:
        return set(self._state()["schemas"])

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._state()["schemas"][table])

    def is_empty(self) -> bool:
        return not self._state()["version"]

    def has(self, label: str) -> bool:
        """Return whether a transaction with this label was committed, so that a replay can be skipped."""
        versions = SharedPath(self.spark, f"{self.path}/labels/{label}").children()
        candidates = (
            self._log_entry(int(version)) for version in versions if version.isdigit()
        )
        return any(
            entry.exists() and json.loads(entry.read_text())["label"] == label
            for entry in candidates
        )

    def begin(self, label: str | None = None) -> Transaction:
        if label is not None and not re.fullmatch(r"\w+", label):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        return Transaction(self, f"{self._attempts_folder()}/{uuid.uuid4().hex}", label)

    def _attempts_folder(self) -> str:
        return f"changes/{self._state()['version'] + 1:08d}"

    def abandoned_entries(self, schema: StructType) -> list[DataFrame]:
        """Return the entries of each transaction begun since the last commit. Skip compactions, which change no data."""
        attempts_dir = f"{self.path}/{self._attempts_folder()}"
        names = (
            name
            for name in SharedPath(self.spark, attempts_dir).children()
            if not name.startswith(_MERGED_PREFIX)
        )
        entry_paths = (f"{attempts_dir}/{name}/{_ENTRIES_TABLE}" for name in names)
        complete_paths = (
            path
            for path in entry_paths
            if SharedPath(self.spark, f"{path}/_SUCCESS").exists()
        )
        return [
            read_exact_parquet(self.spark, path, schema).drop(_BUCKET_COLUMN)
            for path in complete_paths
        ]

    def publish(self, txn: Transaction, merged: Layers | None = None) -> None:
        """Log a transaction as the newest layer of each bucket it has entries in, replacing the ``merged`` layers."""
        state = self._state()
        version = state["version"] + 1
        layers = list(state["layers"])
        names = SharedPath(
            self.spark, f"{self.path}/{txn.folder}/{_ENTRIES_TABLE}"
        ).children()
        affected_buckets = (
            [int(name.partition("=")[2]) for name in names if "=" in name]
            if len(layers) > 1
            else [0]
        )
        for bucket in affected_buckets:
            replaced = merged[bucket] if merged else []
            retained = [layer for layer in layers[bucket] if layer not in replaced]
            layers[bucket] = [
                *retained,
                (txn.folder, replaced[0][1] + 1 if replaced else 0),
            ]
        if txn.label:
            SharedPath(self.spark, f"{self.path}/labels/{txn.label}/{version}").touch()
        schemas = state["schemas"] | txn.schemas
        entry = {
            "version": version,
            "label": txn.label,
            "schemas": schemas,
            "layers": layers,
        }
        self._log_entry(version).publish(json.dumps(entry))

    def entries(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest entry for each key. ``among`` filters on whichever key columns it contains."""
        return self.read(_ENTRIES_TABLE, among)

    def read(self, table: str, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``, optionally filtered to the keys in ``among``."""
        if self.is_empty():
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        layers, (buckets, predicate) = self._state()["layers"], self._whereabouts(among)
        return self._latest(
            table, {bucket: layers[bucket] for bucket in buckets}, among
        ).where(predicate)

    def _latest(
        self, table: str, layers: Layers, among: DataFrame | None = None
    ) -> DataFrame:
        versions = self._versions(table, layers, among)
        if all(len(bucket_layers) < 2 for bucket_layers in layers.values()):
            return versions.drop("_version")
        if table == _ENTRIES_TABLE:
            return first_per_group(versions, self.keys, [F.desc("_version")]).drop(
                "_version"
            )
        latest = (
            self._versions(_ENTRIES_TABLE, layers, among)
            .groupBy(*self.keys)
            .agg(F.max("_version").alias("_version"))
        )
        return join_aggregate(
            versions, latest, [*self.keys, "_version"], "left_semi"
        ).select(*versions.columns[:-1])

    def _versions(
        self, table: str, layers: Layers, among: DataFrame | None
    ) -> DataFrame:
        schema = self.schema(table)
        buckets_by_folder = defaultdict(list)
        for bucket, bucket_layers in layers.items():
            for folder, _ in bucket_layers:
                buckets_by_folder[folder].append(bucket)

        def read_layer(folder: str) -> DataFrame:
            df = read_exact_parquet(self.spark, f"{self.path}/{folder}/{table}", schema)
            return _filter_buckets(df, buckets_by_folder[folder])

        layer_dfs = [read_layer(folder) for folder in sorted(buckets_by_folder)] or [
            self.spark.createDataFrame([], schema)
        ]
        rows = reduce(
            DataFrame.union,
            (
                df.withColumn("_version", F.lit(index))
                for index, df in enumerate(layer_dfs)
            ),
        )
        if among is None:
            return rows
        return rows.join(
            among, [key for key in self.keys if key in among.columns], "left_semi"
        ).select(*rows.columns)

    def replace(
        self, entries: DataFrame, label: str | None = None, **tables: DataFrame
    ) -> None:
        """Replace the rows for the keys in ``entries`` with those in ``tables``, in a single transaction."""
        txn = self.begin(label)
        for table, rows in {_ENTRIES_TABLE: entries, **tables}.items():
            txn.write(table, rows)
        txn.commit()

    def compact(self) -> None:
        """Merge the layers in each bucket's newest tier when there are more than ``MAX_CHANGES``."""
        while layers_to_compact := self._overfull():
            txn = Transaction(
                self,
                f"{self._attempts_folder()}/{_MERGED_PREFIX}{uuid.uuid4().hex}",
                None,
            )
            for table in self.tables():
                txn.write(table, self._latest(table, layers_to_compact))
            self.publish(txn, layers_to_compact)

    def _overfull(self) -> Layers:
        newest_tiers = {
            bucket: [
                layer for layer in bucket_layers if layer[1] == bucket_layers[-1][1]
            ]
            for bucket, bucket_layers in enumerate(self._state()["layers"])
        }
        return {
            bucket: tier
            for bucket, tier in newest_tiers.items()
            if len(tier) > MAX_CHANGES
        }
