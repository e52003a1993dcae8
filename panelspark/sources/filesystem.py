"""Hadoop FileSystem helpers for path operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

HIDDEN_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|$)"

# Scratch folders created by this process and not yet removed. No other paths are ever deleted.
_scratch_folders: set[str] = set()


class FileInfo(NamedTuple):
    """File metadata from a listing. ``name`` is the path relative to the listed folder."""

    name: str
    path: str
    n_bytes: int
    modified_ms: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers may skip the file because of its name or a parent folder's name."""
        return re.search(HIDDEN_PATH_PATTERN, self.name) is not None


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List files recursively, sorted by name, including empty and hidden ones. A missing ``folder`` yields no files."""
    fs, hadoop_path = _resolve_path(spark, folder)
    root, files = qualify_path(spark, folder), []
    pending_folders = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_folders:
        for status in fs.listStatus(pending_folders.pop()):
            if status.isDirectory():
                pending_folders.append(status.getPath())
            else:
                path = status.getPath().toString()
                files.append(
                    FileInfo(
                        path[len(root) + 1 :],
                        path,
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(files)


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return metadata for a single file, using its base name as ``name``."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.isFile(hadoop_path):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(hadoop_path)
    return FileInfo(
        hadoop_path.getName(),
        status.getPath().toString(),
        status.getLen(),
        status.getModificationTime(),
    )


def has_changed(spark: SparkSession, file: FileInfo) -> bool:
    """Return whether a file's size or modification time has changed since it was listed."""
    return get_file_info(spark, file.path)._replace(name=file.name) != file


def to_file_uri(spark: SparkSession, path: str) -> str:
    """Convert a listed file's path to the URI format Spark uses in ``_metadata.file_path``."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).toUri().toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file within or across file systems."""
    source = _resolve_path(spark, path)
    destination = _resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, *destination, False, source[0].getConf()
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within a file system. Raises ``FileExistsError`` if ``target`` already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    destination = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(hadoop_path, destination):
        raise (
            FileExistsError(target)
            if fs.exists(destination)
            else OSError(f"Can't move {path} to {target}.")
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a scratch folder in ``parent`` that is deleted on application exit, and return its path."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scratch_folders.add(folder)
    return folder


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder created by ``make_scratch_folder`` in this process. Any other path is ignored."""
    if folder in _scratch_folders:
        fs, hadoop_path = _resolve_path(spark, folder)
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)
            _scratch_folders.discard(folder)
