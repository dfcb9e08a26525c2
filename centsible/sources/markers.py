"""Markers that tell a finished table from one whose first write was interrupted.

Spark's own success markers can be switched off on a cluster and are not set by a
dynamic partition overwrite, so restartable jobs keep markers of their own. The marker of
``folder/table`` is the file ``folder/_table.written``: empty from the moment a write
begins that would leave nothing usable if it stopped, and filled once a write is finished.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

SUFFIX = ".written"


def _path(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _marker(spark: SparkSession, path: str):
    folder, name = path.rstrip("/").rsplit("/", 1)
    return _path(spark, f"{folder}/_{name}{SUFFIX}")


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished table lies at ``path``.

    A write that was begun and not finished counts as none and can be repeated. A table that other
    code wrote counts if it has Spark's success marker. Other data without a marker
    may or may not be whole, so it raises an error and is never taken for a missing table.
    """
    marker, files = _marker(spark, path)
    if files.exists(marker):
        return files.getFileStatus(marker).getLen() > 0
    table, files = _path(spark, path)
    if not files.exists(table):
        return False
    names = [entry.getPath().getName() for entry in files.listStatus(table)]
    if "_SUCCESS" in names:
        return True
    if any(not name.startswith(("_", ".")) for name in names):
        raise ValueError(f"{path} holds data without a marker of a finished write; call mark_written if it is whole")
    return False


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``."""
    found, files = _path(spark, path)
    return files.exists(found)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    found, files = _path(spark, path)
    return files.getContentSummary(found).getLength() if files.exists(found) else 0


@contextlib.contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """A new folder below ``parent`` for tables that a job needs only while it runs; it is removed at the end."""
    path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        found, files = _path(spark, path)
        files.delete(found, True)


def _set(spark: SparkSession, path: str, finished: bool) -> None:
    marker, files = _marker(spark, path)
    stream = files.create(marker, True)
    if finished:
        stream.write(b"finished\n")
    stream.close()


def mark_begun(spark: SparkSession, path: str) -> None:
    """Note that work on the table at ``path`` has begun that :func:`mark_written` will end."""
    _set(spark, path, False)


def is_begun(spark: SparkSession, path: str) -> bool:
    """Whether work on the table at ``path`` was begun and has not ended."""
    marker, files = _marker(spark, path)
    return files.exists(marker) and files.getFileStatus(marker).getLen() == 0


def mark_written(spark: SparkSession, path: str) -> None:
    """Declare the table at ``path`` finished."""
    _set(spark, path, True)


@contextlib.contextmanager
def writing(spark: SparkSession, path: str, replace: bool = False) -> Iterator[None]:
    """Put around a write to ``path``.

    ``replace`` says that the write gives up what the table held before. A write that adds to a finished
    table, or swaps single partitions, leaves it finished if it stops midway.
    """
    if replace or not is_written(spark, path):
        _set(spark, path, False)
    yield
    _set(spark, path, True)


def written_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished tables in a folder that have a marker of their own."""
    pattern, files = _path(spark, f"{folder.rstrip('/')}/_*{SUFFIX}")
    found = files.globStatus(pattern) or []
    return sorted(entry.getPath().getName()[1 : -len(SUFFIX)] for entry in found if entry.getLen() > 0)
