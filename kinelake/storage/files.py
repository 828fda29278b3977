"""File operations that DataFrames don't offer, using the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CorruptFileError(ValueError):
    """Raised when a file is accessible but its content differs from what was written."""


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    return [entry.getPath().getName() for entry in _entries(spark, location)]


def list_data_files(spark: SparkSession, location: str) -> list[str]:
    """List the files that Spark would read at a location, excluding subdirectories."""
    paths = (entry.getPath() for entry in _entries(spark, location) if entry.isFile())
    return [
        path.toString() for path in paths if not path.getName().startswith(("_", "."))
    ]


def ensure_dir(spark: SparkSession, location: str) -> None:
    """Create a directory if it doesn't exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def read_bytes(spark: SparkSession, location: str) -> bytes | None:
    """Return the content of a small file, or ``None`` if it doesn't exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise CorruptFileError(
                f"{location} does not match its checksum."
            ) from error
        raise
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the content of a small UTF-8 file, or ``None`` if it doesn't exist."""
    content = read_bytes(spark, location)
    return None if content is None else content.decode()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named staging directory. It is deleted on exit unless the block raises."""
    location = f"{parent}/staged-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)
    yield location
    file_system.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not create {location}.")


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _entries(spark: SparkSession, location: str) -> list[JavaObject]:
    file_system, path = _resolve(spark, location)
    return list(file_system.listStatus(path)) if file_system.exists(path) else []
