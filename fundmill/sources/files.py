"""File system access: Hadoop for folders and small marker files, PyArrow for data I/O inside tasks."""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system accessible to the session. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._locate(name))

    def has(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of the folder or its subfolder `name`, or an empty list if it is missing."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        )

    def move(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically, using a temporary file and a rename."""
        temp_path = posixpath.join(posixpath.dirname(name), temp_name())
        stream = self._system.create(self._locate(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, name)


class DataFile(NamedTuple):
    uri: str
    name: str
    size: int


def temp_name() -> str:
    """Return a unique temporary name that readers treat as hidden."""
    return f"_draft-{uuid.uuid4().hex}"


def arrow_location(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for an unescaped URI in the format of `Folder.uri`."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    fs, root = arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return fs, posixpath.join(root, path.lstrip("/"))


def list_data_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> list[DataFile]:
    """List the file at `path` or the non-hidden files in that folder, including empty files, which Spark omits."""
    uri = Folder(spark, path).uri
    fs, fs_path = arrow_location(uri)
    file_info = fs.get_file_info(fs_path)
    if file_info.is_file:
        return [DataFile(uri, file_info.base_name, file_info.size)]
    entries = fs.get_file_info(arrow_fs.FileSelector(fs_path, recursive=recursive))
    files = (
        (entry, entry.path.removeprefix(fs_path)) for entry in entries if entry.is_file
    )
    return sorted(
        DataFile(uri + subpath, entry.base_name, entry.size)
        for entry, subpath in files
        if not re.search(r"/[_.]", subpath)
    )


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so that partial output is never visible, even across retries."""
    fs, fs_path = arrow_location(uri)
    temp_path = posixpath.join(posixpath.dirname(fs_path), temp_name())
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)


class TaskFiles:
    """The part files of a single write. Tasks write directly to `folder`, avoiding renames that could copy data.

    Each task attempt uses unique file names. The caller commits files by listing them in a manifest.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._mark = uuid.uuid4().hex[:16]

    def new_name(self, extension: str) -> str:
        """Return a part file name for the current task attempt. Names sort in partition order."""
        task = TaskContext.get()
        partition, attempt = (
            (task.partitionId(), task.taskAttemptId()) if task else (0, 0)
        )
        return f"part-{partition:06d}-{self._mark}-{attempt}.{extension}"

    def create(self, name: str) -> pa.NativeFile:
        fs, fs_path = arrow_location(f"{self.folder}/{name}")
        return fs.open_output_stream(fs_path, compression=None)

    def discard_all_but(self, committed: Collection[str]) -> None:
        """Delete this write's uncommitted files, so tools that list the folder do not read failed attempts' output."""
        fs, fs_path = arrow_location(self.folder)
        for entry in fs.get_file_info(arrow_fs.FileSelector(fs_path)):
            if self._mark in entry.base_name and entry.base_name not in committed:
                fs.delete_file(entry.path)
