"""Directory listings and small JSON documents on any file system that Spark supports."""

import json
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(self.names_descending(pattern))

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Iterate over matching names in descending order, fetching each lazily from the JVM."""
        statuses = self._matching(pattern)
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        return next(self.names_descending(pattern), None)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_path = self._child(f"{name}.draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.uri}/{name} first.")

    def usage(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only delete entries they created in the current run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def _matching(self, pattern: str):
        """Return the file statuses matching a glob pattern. Hadoop sorts them by path."""
        return self._files.globStatus(self._child(pattern)) or []


class VersionedDocument:
    """A small JSON object stored as immutable, numbered versions. Each save appends a new version.

    Versions are grouped into subdirectories of 1,000, so finding the latest does not require a full listing.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.all_versions = f"{location}/*/*.json"
        self._spark = spark
        self._location = location
        self._folder = Folder(spark, location)

    def versions(self) -> Iterator[int]:
        """Yield the stored version numbers, latest first."""
        for subdir in self._folder.names_descending("[0-9]*"):
            file_names = Folder(
                self._spark, f"{self._location}/{subdir}"
            ).names_descending("*.json")
            yield from (int(name.removesuffix(".json")) for name in file_names)

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been saved."""
        return next(self.versions(), 0)

    def load(self, version: int | None = None) -> dict:
        """Load a version, by default the latest. Returns an empty dict for version 0 (nothing saved yet)."""
        version = self.version() if version is None else version
        return (
            json.loads(self._folder.read_text(_version_file_name(version)))
            if version
            else {}
        )

    def save(self, content: dict, after: int | None = None) -> None:
        """Save a new version. If `after` is given, fail unless it is still the latest (optimistic locking)."""
        latest_version = self.version()
        if after not in (None, latest_version):
            raise FileExistsError(f"Another writer changed {self._location} first.")
        self._folder.create_text(
            _version_file_name(latest_version + 1), json.dumps(content, indent=2)
        )

    def remove(self, version: int) -> None:
        """Delete a version that the caller saved in the current run."""
        self._folder.remove(_version_file_name(version))


def _version_file_name(version: int) -> str:
    return f"{version // 1000:07d}/{version:010d}.json"
