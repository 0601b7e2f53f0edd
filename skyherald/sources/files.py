"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import errno
import os
import posixpath

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `root`, with no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._fs.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> bool:
        """Atomically rename a file or folder. Return False if the destination already exists."""
        if self.exists(destination):
            return False
        self.make_folder(posixpath.dirname(destination))
        if self._fs.rename(self._path(source), self._path(destination)):
            return True
        if self.exists(destination):
            return False
        raise OSError(f"could not move {source} to {destination}")

    def claim(self, temp_path: str, path: str) -> bool:
        """Atomically publish the file `temp_path` at `path`. Return True for exactly one concurrent writer.

        A rename is enough on HDFS, but would overwrite on a mounted file system, so a hard link is used there.
        """
        if self.root.startswith("file:"):
            try:
                os.link(temp_path.removeprefix("file:"), path.removeprefix("file:"))
                return True
            except OSError as error:
                if error.errno not in (
                    errno.EEXIST,
                    errno.EPERM,
                    errno.ENOTSUP,
                    errno.ENOSYS,
                ):
                    raise
        return self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, content: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
