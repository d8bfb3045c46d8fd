"""Files that tasks write and read by themselves, in any store that Arrow or Spark's own paths name."""

from __future__ import annotations

from pyarrow.fs import FileSystem


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The store of a file and the file's path in it."""
    return FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))
