"""Executor-side file I/O on shared storage, for cases that Spark's built-in readers and writers don't cover."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSystem

BUFFER_BYTES = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI, mapping ``s3a`` to ``s3`` and escaping non-ASCII characters, which Arrow rejects."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%:/@"))


def iter_blocks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Iterate over the rest of a stream in blocks of at most ``BUFFER_BYTES``."""
    return iter(partial(stream.read, BUFFER_BYTES), b"")


class FileSystems:
    """Resolves fully qualified, unescaped paths to file systems, caching one connection per file system."""

    def __init__(self):
        self._known: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[FileSystem, str]:
        root, subpath = re.fullmatch(r"(?s)([\w+.-]+:(?://[^/]*)?|)(.*)", path).groups()
        if root not in self._known:
            self._known[root] = _resolve_filesystem(f"{root or 'file:'}/")
        fs, base_path = self._known[root]
        return fs, base_path.rstrip("/") + subpath


class TaskFolder:
    """A folder, identified by a fully qualified URI, in which multiple tasks each write their own files."""

    def __init__(self, uri: str):
        self.files, self.path = _resolve_filesystem(uri)
        self.files.create_dir(self.path)

    def open(self, name: str) -> pa.NativeFile:
        return self.files.open_input_stream(f"{self.path}/{name}", compression=None)

    def look_up(self, names: list[str]) -> list[FileInfo]:
        return self.files.get_file_info([f"{self.path}/{name}" for name in names])

    def sizes(self, names: list[str]) -> list[int | None]:
        """Return each file's size in bytes, or None if it doesn't exist."""
        return [info.size for info in self.look_up(names)]

    @contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial output."""
        temp_path, stream = self.draft()
        with stream:
            yield stream
        self.files.move(temp_path, f"{self.path}/{name}")

    def draft(self) -> tuple[str, pa.NativeFile]:
        """Create a hidden temporary file and return its path and output stream."""
        path = f"{self.path}/.{uuid.uuid4().hex}.draft"
        return path, self.files.open_output_stream(
            path, compression=None, buffer_size=BUFFER_BYTES
        )


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream without decompression, regardless of its extension."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, compression=None)
