"""Folder operations on the file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_GLOB_METACHARACTERS = re.compile(r"[*?\[\]{}\\]")


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet.

    It only ever deletes the uniquely named subfolders that it created.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._to_path(f"{self.path}/{name}")

    def child(self, name: str) -> Folder:
        """Return the subfolder called `name`."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Check whether the folder, or the entry `name` in it, exists."""
        return self._fs.exists(self._at(name))

    def matches(self, glob: str) -> list[str]:
        """Return the paths that match a glob pattern, escaped for Spark's readers."""
        paths = (
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._at(glob)) or []
        )
        names = ("/".join(path.split("/")[-1 - glob.count("/") :]) for path in paths)
        return [
            f"{self.path}/" + _GLOB_METACHARACTERS.sub(r"\\\g<0>", name)
            for name in names
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names(""))

    def any_name(self, subfolder: str) -> str | None:
        """Return the name of any non-hidden entry in `subfolder`, or None if there is none."""
        return next(self._visible_names(subfolder), None)

    def _visible_names(self, subfolder: str) -> Iterator[str]:
        entries = (
            self._fs.listStatus(self._at(subfolder)) if self.exists(subfolder) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at())

    def touch(self, name: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._at(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._fs.create(self._at(name))) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._fs.open(self._at(name))) as file:
            return file.readAllBytes().decode()

    def modified_millis(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to `target` on the same file system, failing if the destination exists."""
        if target.exists(new_name):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._fs.rename(self._at(name), target._at(new_name)):
            raise OSError(
                f"could not move {self.path}/{name} to {target.path}/{new_name}"
            )

    def _new_subfolder(self, prefix: str) -> Folder:
        folder = self.child(f"{prefix}-{uuid.uuid4().hex}")
        folder.create()
        return folder

    def new_session_folder(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted on application exit."""
        folder = self._new_subfolder(prefix)
        self._fs.deleteOnExit(folder._at())
        return folder

    def successive_folders(self, keep: int) -> Iterator[Folder]:
        """Yield new subfolders indefinitely, deleting all but the latest `keep`."""
        retained: list[Folder] = []
        while True:
            if len(retained) == keep:
                self._fs.delete(retained.pop(0)._at(), True)
            retained.append(self._new_subfolder("step"))
            yield retained[-1]

    @contextmanager
    def work_folder(self) -> Iterator[Folder]:
        """Create a hidden temporary subfolder that is deleted when the context exits."""
        folder = self._new_subfolder("_work")
        try:
            yield folder
        finally:
            self._fs.delete(folder._at(), True)
