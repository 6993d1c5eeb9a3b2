"""File system operations that ``DataFrame`` readers and writers do not provide."""

import copy
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Files that Spark writes to an output folder: part files, markers and their checksums.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*|_SUCCESS|_temporary)(\.crc)?")
_GLOB_CHAR_PATTERN = re.compile(r"[][{}*?\\]")
_UNCOMPRESSED_SUFFIXES = (".csv", ".json")


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, uri: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop.fs.Path
        self._path = self._new_path(str(uri))
        self._files = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return self.at(f"{self}/{name}")

    def at(self, uri: str) -> "Location":
        """Return the location of ``uri`` on the same file system."""
        other = copy.copy(self)
        other._path = self._new_path(uri)
        return other

    def beside(self, label: str) -> "Location":
        """Return a unique sibling path with a hidden name, which Spark's readers ignore."""
        parent, _, name = str(self).rpartition("/")
        return self.at(f"{parent}/.{name}.{label}-{uuid.uuid4().hex[:12]}")

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, since Spark's readers expand globs."""
        return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", str(self))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names in this folder. A file returns its own name; a missing path, ``[]``."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def is_compressed(self) -> bool:
        return self._codec() is not None

    def read_bytes(self, limit: int = 2**30) -> bytes:
        """Read up to ``limit`` bytes, decompressing according to the file extension."""
        stream = self._files.open(self._path)
        try:
            if (codec := self._codec()) is not None:
                stream = codec.createInputStream(stream)
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        temp_file = self.at(f"{self}.draft")
        stream = self._files.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"{self} could not be renamed to {target}")

    def _codec(self):
        if self._path.getName().endswith(_UNCOMPRESSED_SUFFIXES):
            return None
        return self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(self._path)


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path that replaces ``output`` if the block succeeds.

    The previous export stays readable until then, and is kept afterwards as a backup named
    ``.<name>.previous-<id>`` in the same parent folder.
    """
    check_safe_to_overwrite(spark, output)
    target = Location(spark, output)
    staging = target.beside("draft")
    yield str(staging)
    if target.exists():
        target.rename(target.beside("previous"))
    staging.rename(target)
    spark.catalog.refreshByPath(output)


def check_safe_to_overwrite(
    spark: SparkSession, output: str, inputs: Iterable[str] = ()
) -> None:
    """Raise if ``output`` contains an input path or anything other than a previous export."""
    folder = Location(spark, output)
    for path in inputs:
        if folder.contains(Location(spark, path)):
            raise ValueError(f"The output {output} would replace the input {path}")
    for name in folder.names():
        if not _EXPORT_FILE_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{output} holds {name}, which is not part of an earlier export"
            )
