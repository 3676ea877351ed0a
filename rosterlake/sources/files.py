"""Small-file access through the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Names that Spark's readers skip, and a glob that matches a superset of them.
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_")
_HIDDEN_CANDIDATE_GLOB = "{[_.]*,*._COPYING_}"


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._storage.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def is_file(self, name: str = "") -> bool:
        return self._storage.isFile(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        folder = self._child(name)
        if not self._storage.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._storage.listStatus(folder)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in name order, without fetching the others from the JVM."""
        sorted_matches = self._storage.globStatus(self._child(pattern))
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._storage.getContentSummary(self._child("")).getLength()

    def counts(self) -> tuple[int, int]:
        """Return the number of files and the number of subfolders, counted recursively."""
        summary = self._storage.getContentSummary(self._child(""))
        return summary.getFileCount(), summary.getDirectoryCount() - 1

    def hidden_files(self) -> list[str]:
        """Recursively list the paths of non-empty files that Spark skips as hidden."""
        candidates, glob_prefix = (
            list(self._storage.globStatus(self._child("")) or ()),
            "",
        )
        while self._storage.globStatus(self._child(f"{glob_prefix}*")):
            candidates += (
                self._storage.globStatus(
                    self._child(glob_prefix + _HIDDEN_CANDIDATE_GLOB)
                )
                or ()
            )
            glob_prefix += "*/"
        hidden_paths = set()
        for path in (status.getPath() for status in candidates):
            if _HIDDEN_NAME_PATTERN.fullmatch(path.getName()):
                files = self._storage.listFiles(path, True)
                while files.hasNext():
                    if (file := files.next()).getLen():
                        hidden_paths.add(file.getPath().toString())
        return sorted(hidden_paths)

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._child(name)
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._storage.exists(final_path) or not self._storage.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
