"""Directory operations on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyarrow import ArrowException
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession


class Folder:
    """File system operations that the DataFrame API lacks. None of them deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(self._settings)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, as resolved by Spark."""
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def in_arrow(self) -> tuple[FileSystem, str] | None:
        """Return the PyArrow file system and path, or None if PyArrow cannot find the directory.

        Unlike Spark's file system, PyArrow's works inside tasks and avoids a JVM call per file.
        """
        try:
            file_system, path = FileSystem.from_uri(self.uri())
            is_directory = file_system.get_file_info(path).type == FileType.Directory
        except (ArrowException, ImportError, OSError, ValueError):
            return None
        return (file_system, path) if is_directory else None

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether `name` exists in the directory."""
        return self._file_system.exists(self._hadoop_path(self.path, name))

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        path = self._hadoop_path(self.path)
        if not self._file_system.exists(path):
            return []
        names = (
            entry.getPath().getName() for entry in self._file_system.listStatus(path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time."""
        if arrow_location := self.in_arrow():
            yield from _list_files_recursive(*arrow_location)
            return
        pending = [""]
        while pending:
            prefix = pending.pop()
            for entry in self._file_system.listStatus(
                self._hadoop_path(f"{self.path}/{prefix}")
            ):
                name = prefix + entry.getPath().getName()
                if entry.isDirectory():
                    pending.append(f"{name}/")
                else:
                    yield name, entry.getLen(), entry.getModificationTime()

    def read_start(self, name: str, n_bytes: int) -> bytes:
        """Read up to `n_bytes` from the start of a file."""
        with closing(self._open_unchecked(name)) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def copy_out(self, name: str, target: str) -> None:
        """Stream a file's contents to a new file at `target`, on any file system."""
        path = self._hadoop_path(target)
        with (
            closing(self._open_unchecked(name)) as source,
            closing(path.getFileSystem(self._settings).create(path, False)) as sink,
        ):
            source.transferTo(sink)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = self.new_draft()
        stream = self._file_system.create(self._hadoop_path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(staging_path, name)

    def new_draft(self) -> str:
        """Return a unique, hidden staging path in this directory, to write to before `move_in`."""
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def move_in(self, source: str, name: str) -> None:
        """Rename a fully written file or directory to a new entry in this directory."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        target = self._hadoop_path(self.path, name)
        if not self._file_system.rename(self._hadoop_path(source), target):
            raise OSError(f"could not rename {source} to {self.path}/{name}")

    def _open_unchecked(self, name: str):
        # Skip local checksums: Hadoop cannot build the checksum path for a name with a colon.
        is_local = self._file_system.getUri().getScheme() == "file"
        file_system = (
            self._file_system.getRawFileSystem() if is_local else self._file_system
        )
        return file_system.open(self._hadoop_path(f"{self.path}/{name}"))


def _list_files_recursive(
    file_system: FileSystem, path: str
) -> Iterator[tuple[str, int, int]]:
    """List files for `Folder.files` in one call, skipping local checksum files as Hadoop does."""
    for entry in file_system.get_file_info(FileSelector(path, recursive=True)):
        is_checksum = entry.base_name.startswith(".") and entry.base_name.endswith(
            ".crc"
        )
        if entry.is_file and not (is_checksum and file_system.type_name == "local"):
            yield entry.path.removeprefix(
                f"{path}/"
            ), entry.size, entry.mtime_ns // 10**6
