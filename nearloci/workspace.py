"""Manage scratch space, intermediate tables and job outputs on the cluster's shared storage."""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nearloci.session import is_local_mode


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


class SharedPath:
    """A path on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path, self._fs = _resolve_hadoop_path(spark, path)

    def full_path(self) -> str:
        """Return the fully qualified path."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path, percent-encoded as :mod:`nearloci.storage` expects."""
        return quote(self.full_path(), safe=":/@")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def move_to(self, new_path: str) -> None:
        target, _ = _resolve_hadoop_path(self._spark, new_path)
        if not (
            self._fs.mkdirs(target.getParent()) and self._fs.rename(self._path, target)
        ):
            raise OSError(f"{self.full_path()} could not be moved to {new_path}.")

    def touch(self) -> None:
        self._fs.create(self._path, True).close()

    def children(self) -> Iterator[str]:
        """Yield the names of this folder's entries, or nothing if it doesn't exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was written by someone else in the meantime."
            )


class ScratchFolder:
    """A uniquely named temporary folder, deleted on application exit unless removed earlier.

    It is created in the shared folder, or as a hidden subfolder of ``parent`` if given.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        prefix = (
            f"{parent.rstrip('/')}/_"
            if parent
            else f"{get_shared_folder(spark).rstrip('/')}/"
        )
        self.path = f"{prefix}nearloci-{uuid.uuid4().hex}"
        self._location, self._fs = _resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._location)
        self._fs.delete(self._location, True)


_application_scratch: dict[tuple[str, str], ScratchFolder] = {}
_application_scratch_lock = threading.Lock()
_block_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "block_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Local sessions fall back to ``hadoop.tmp.dir`` if none is set."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the application or :func:`scoped_scratch` exits."""
    scratch = _block_scratch.get()
    if scratch is None:
        app_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        with _application_scratch_lock:
            scratch = _application_scratch[app_key] = _application_scratch.get(
                app_key
            ) or ScratchFolder(spark)
    return f"{scratch.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scoped_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables of a ``with`` block on exit, so they don't accumulate in long-running jobs."""
    scratch = ScratchFolder(spark)
    token = _block_scratch.set(scratch)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        scratch.remove()


def read_exact_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet with glob characters escaped, since Spark treats paths as literals on write but globs on read."""
    return spark.read.load(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path), "parquet", schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Downstream steps benefit from column pruning, and
    the planner has accurate size statistics when choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return read_exact_parquet(rows.sparkSession, path, rows.schema)


def ownership_marker_path(spark: SparkSession, path: str) -> SharedPath:
    """Return the hidden sibling file that marks ``path`` as an output of this library."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return SharedPath(spark, f"{parent}{slash}.{name}.nearloci")


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve ``path`` for output, so that reruns can overwrite it but never data this library didn't write."""
    marker = ownership_marker_path(spark, path)
    if not marker.exists():
        if SharedPath(spark, path).exists():
            raise FileExistsError(f"{path} exists and was not written by this library.")
        marker.touch()
    return path
