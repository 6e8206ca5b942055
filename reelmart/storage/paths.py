"""Directory listing and I/O for small control files on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk. Not intended for reading or writing table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self._spark, self._location.rpartition("/")[0])

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this one that match a Hadoop glob pattern, sorted by name."""
        matches = self._file_system.globStatus((self / pattern)._path) or []
        return [
            SharedPath(self._spark, name)
            for name in sorted(match.getPath().toString() for match in matches)
        ]

    def file_sizes(self) -> dict[str, int]:
        """Map file name to size in bytes for this file, or for each file in this directory that Spark would read."""
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._file_system.listStatus(self._path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith((".", "_"))
        }

    def modified_millis(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path, failing if the target already exists."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Read up to the first line feed, decompressing if the file extension indicates a codec."""

        def get_hadoop_class(name: str):
            return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")

        factory = get_hadoop_class("io.compress.CompressionCodecFactory")(
            self._spark._jsc.hadoopConfiguration()
        )
        codec = factory.getCodec(self._path)
        line = get_hadoop_class("io.Text")()
        stream = self._file_system.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            get_hadoop_class("util.LineReader")(stream, b"\n").readLine(line)
            return bytes(line.copyBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically, so that readers never see a partial write."""
        temp_path = self.parent / f"_draft-{uuid4().hex}"
        temp_path.write_bytes(text.encode())
        temp_path.move_to(self)

    def session_folder(self) -> SharedPath:
        """Create a subdirectory that is deleted when the application exits."""
        folder = self / f"reelmart-{uuid4().hex}"
        folder.make_folder()
        folder._file_system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Yield a new subdirectory that is deleted when the context exits."""
        folder = self / f"reelmart-{uuid4().hex}"
        folder.make_folder()
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._path, True)
