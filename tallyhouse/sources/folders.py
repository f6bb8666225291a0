"""Folder operations on any Hadoop-compatible file system. This module never deletes files."""

import json
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writes alternate between two marker files, so an interrupted write keeps the previous record.
RECORD_MARKERS = ("even", "odd")


@dataclass(frozen=True)
class Folder:
    """A folder, with helpers to list its contents and to read and write small marker files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve(".")
        file_system.mkdirs(path)

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        file_system, path = self._resolve(".")
        return file_system.makeQualified(path).toString().rstrip("/")

    def names(self) -> set[str]:
        """Return the names of the direct children, or an empty set if the folder is missing."""
        file_system, path = self._resolve(".")
        if not file_system.exists(path):
            return set()
        return {entry.getPath().getName() for entry in file_system.listStatus(path)}

    def matching(self, pattern: str) -> set[str]:
        """Return the paths that match a glob such as ``*/part-*``, relative to the folder."""
        file_system, path = self._resolve(pattern)
        matches = (
            entry.getPath().toString() for entry in file_system.globStatus(path) or ()
        )
        return {
            "/".join(name.split("/")[-1 - pattern.count("/") :]) for name in matches
        }

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        file_system, path = target._resolve(".")
        file_system.mkdirs(path.getParent())
        if file_system.exists(path) or not file_system.rename(
            self._resolve(".")[1], path
        ):
            raise OSError(f"{self.path} cannot be moved to {target.path}")

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        file_system, path = self._resolve(name)
        return file_system.exists(path)

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        file_system, path = self._resolve(name)
        stream = file_system.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.has(name):
            return None
        file_system, path = self._resolve(name)
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        """Read a JSON object from a file. Return an empty dict if it is missing or truncated."""
        try:
            return json.loads(self.read_note(name) or "{}")
        except json.JSONDecodeError:
            return {}

    def write_record(self, sequence_number: int, record: dict) -> None:
        """Write the next record in a sequence. Sequence numbers must be consecutive."""
        payload = json.dumps({"number": sequence_number, "record": record})
        self.write_note(RECORD_MARKERS[sequence_number % len(RECORD_MARKERS)], payload)

    def read_record(self) -> dict:
        """Return the latest fully written record, or an empty dict if there is none."""
        markers = filter(None, map(self.read_json, RECORD_MARKERS))
        return max(markers, key=lambda marker: marker["number"], default={}).get(
            "record", {}
        )

    def _resolve(self, name: str) -> tuple[JavaObject, JavaObject]:
        """Return an entry's Hadoop FileSystem and Path. PySpark has no public API for these."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
