"""File operations on any file system that Spark can access."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from py4j.java_collections import JavaArray
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MANIFEST = "_manifest.json"

# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = re.compile(
    r"(?s)\{path=(\S+:/.*); isDirectory=(\w+)(?:; length=(\d+))?;.* modification_time=(-?\d+);"
)
# Marker file that identifies folders created by this process, even after they are moved.
_OWNER_MARKER = f"_made_by_{uuid4().hex}"
# Name prefixes of all files that this library and Spark write to those folders.
_MANAGED_FILE_PREFIXES = (_OWNER_MARKER, "part-", "_SUCCESS", MANIFEST)


class FileEntry(NamedTuple):
    """Metadata for a file or folder. ``path`` is fully qualified."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_millis: int


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark's readers, which treat every path as a pattern, match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. Paths are plain strings."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._sequence = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[FileEntry]:
        """List direct children sorted by name, including empty files. Return ``[]`` if ``folder`` is missing."""
        try:
            statuses = (
                self._fs.listStatus(self._path(folder)) if self.exists(folder) else None
            )
        except Py4JJavaError as error:
            # A concurrent writer may have moved the folder after the existence check.
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return []
        return self._entries(statuses)

    def children_of_each(
        self, folders: Sequence[FileEntry]
    ) -> dict[str, list[FileEntry]]:
        """Map each folder's path to its `children` in a fixed number of JVM calls. Raise if a folder is missing."""
        listing = {folder.path: [] for folder in folders}
        if listing:
            paths = self._java.java.util.regex.Pattern.compile("\0").split(
                "\0".join(listing)
            )
            statuses = self._fs.listStatus(
                self._java.org.apache.hadoop.util.StringUtils.stringToPath(paths)
            )
            for entry in self._entries(statuses):
                listing[entry.path.rpartition("/")[0]].append(entry)
        return listing

    def files_under(self, folder: str) -> Iterator[FileEntry]:
        """Recursively yield all files under ``folder``, including hidden files."""
        for entry in self.children(folder):
            yield from self.files_under(entry.path) if entry.is_folder else [entry]

    def uri(self, path: str) -> str:
        """Return ``path`` in the URI format Spark uses for ``_metadata.file_path``."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when this Spark application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def make_own_folder(self, path: str) -> None:
        """Create a new folder with an ownership marker, so this process can delete it with `remove_own`."""
        if self.exists(path):
            raise FileExistsError(path)
        self.touch(f"{path}/{_OWNER_MARKER}")

    def is_own(self, path: str) -> bool:
        return self.exists(f"{path}/{_OWNER_MARKER}")

    def remove_own(self, path: str) -> bool:
        """Delete a folder this process created with `make_own_folder`, unless it contains unmanaged files.

        Return whether it was deleted. Other paths are never deleted, regardless of arguments or configuration.
        """
        if not self.is_own(path) or not all(
            file.name.startswith(_MANAGED_FILE_PREFIXES)
            for file in self.files_under(path)
        ):
            return False
        if not self._fs.delete(self._path(path), True):
            raise OSError(f"could not remove {path}")
        return True

    def _entries(self, statuses: JavaArray | None) -> list[FileEntry]:
        if not statuses:
            return []
        # Fetch the whole listing from the JVM as one string to avoid several Py4J calls per file.
        matches = [
            _FILE_STATUS_PATTERN.search(status)
            for status in self._sequence(statuses).mkString("\0").split("\0")
        ]
        if all(matches):
            records = (
                (match[1], match[2] == "true", int(match[3] or 0), int(match[4]))
                for match in matches
            )
        else:
            records = (
                (
                    status.getPath().toString(),
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )
                for status in statuses
            )
        return sorted(
            FileEntry(path.rpartition("/")[2], path, *rest) for path, *rest in records
        )
