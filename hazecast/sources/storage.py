"""File system helpers for any storage that Spark can access through its Hadoop connectors."""

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

_PLAIN_PATH_OR_URI = re.compile(r"[^:/]*(/.*)?|file:/.*|[A-Za-z][A-Za-z0-9+.-]*://.+")


def join_path(location: str, *names: str) -> str:
    return "/".join([str(location).rstrip("/"), *names])


def escape_glob(location: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify(spark: SparkSession, location: str | None, role: str = "location") -> str:
    """Resolve a path or URI to a fully qualified URI without reading anything.

    Raises ``ValueError``, naming the ``role``, if the location is blank, malformed or uses a
    scheme for which the cluster has no connector.
    """
    if not location or not str(location).strip():
        raise ValueError(f"the {role} is missing")
    if not _PLAIN_PATH_OR_URI.fullmatch(str(location)):
        raise ValueError(f"the {role} is not a path or a storage URI: {location!r}")
    try:
        filesystem, path = _resolve_hadoop_path(spark, location)
    except (Py4JJavaError, IllegalArgumentException) as error:
        raise ValueError(
            f"the {role} is not on any known storage: {location!r}"
        ) from error
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside ``folder``; none if it doesn't exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = _resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. It must not already exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"another writer created {location} first")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. ``target`` must not already exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise FileExistsError(f"{source} could not be moved to {target}")


def make_temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
