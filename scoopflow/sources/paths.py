"""Basic file operations on any file system the Spark session is configured for."""

import re
import uuid
from contextlib import closing
from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved the way Spark's own readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    @property
    def path(self) -> str:
        """The path component of the URI, without the scheme and host."""
        return self._path.toUri().getPath()

    def is_file(self) -> bool:
        """Return whether this location is a file."""
        return self._system.isFile(self._path)

    def split(self) -> tuple[Self, str]:
        """Return the parent folder and the base name."""
        return (
            type(self)(self._spark, self._path.getParent().toString()),
            self._path.getName(),
        )

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in this folder."""
        return self._system.exists(self._child(name))

    def subfolders(self, pattern: str = "*") -> list[str]:
        """List the names of direct subfolders that match a glob pattern."""
        return sorted(
            e.getPath().getName() for e in self._entries(pattern) if e.isDirectory()
        )

    def file_names(self, pattern: str) -> list[str]:
        """List the names of files directly in this folder that match a glob pattern."""
        return sorted(
            e.getPath().getName() for e in self._entries(pattern) if e.isFile()
        )

    def time_and_length(self, name: str) -> tuple[int, int]:
        """Return the modification time (epoch ms) and size (bytes) of a file in this folder."""
        status = self._system.getFileStatus(self._child(name))
        return status.getModificationTime(), status.getLen()

    def copy(self, name: str, target: Self) -> None:
        """Copy a file in this folder to a new file at ``target``."""
        copy_args = (
            self._unchecked_system(),
            self._child(name),
            target._system,
            target._path,
        )
        self._hadoop.FileUtil.copy(*copy_args, False, False, self._system.getConf())

    def move(self, name: str, folder: Self, new_name: str) -> None:
        """Move a file to another folder on the same file system. Fails if the destination exists."""
        filesystem = self._unchecked_system()
        target = folder._child(new_name)
        filesystem.mkdirs(folder._path)
        if filesystem.exists(target) or not filesystem.rename(
            self._child(name), target
        ):
            raise FileExistsError(
                f"{self.uri}/{name} cannot become {folder.uri}/{new_name}"
            )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this folder."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of this file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this folder. Fails if the file already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def _child(self, name: str):
        return self._hadoop.Path(self._path, self._hadoop.Path(None, None, name))

    def _entries(self, pattern: str):
        return self._system.listStatus(self._path, self._hadoop.GlobFilter(pattern))

    def _unchecked_system(self):
        """Return the file system, bypassing checksums for local paths.

        Hadoop's local file system cannot build the checksum path for a name containing a colon.
        """
        return (
            self._system.getRawFileSystem()
            if self.uri.startswith("file:")
            else self._system
        )


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri)
