"""List a folder tree on the executors.

Spark's own listing collects every name in one process, and hides those that start with ``_`` or
``.``. Here tasks walk the tree through Arrow's file systems, and no names are filtered out.
"""

import re
from collections import deque
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from hazecast.session import materialize_with
from hazecast.sources import storage

_FOLDERS_PER_TASK = 2000
_ENTRY_SCHEMA = pa.schema([("path", pa.string()), ("size", pa.int64())])


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`storage.qualify`."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def list_files(
    spark: SparkSession, folder: str, folders_per_task: int = _FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list the relative ``path`` and the ``size`` of every file under ``folder``.

    Each task lists at most ``folders_per_task`` of the subfolders it discovers. The rest are
    repartitioned and listed in a follow-up job.
    """
    uri = storage.qualify(spark, folder, "folder to list")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(uri)
        prefix = f"{root.rstrip('/')}/"
        pending = deque(path for batch in batches for path in batch["path"].to_pylist())
        for _ in range(len(pending) + folders_per_task):
            if not pending:
                return
            entries = filesystem.get_file_info(
                fs.FileSelector(prefix + pending.popleft())
            )
            listing = [(entry.path.removeprefix(prefix), entry) for entry in entries]
            pending.extend(
                path for path, entry in listing if entry.type == fs.FileType.Directory
            )
            files = [
                {"path": path, "size": entry.size}
                for path, entry in listing
                if entry.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files, _ENTRY_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"path": path} for path in pending], _ENTRY_SCHEMA
        )

    is_folder = col("size").isNull()
    folders = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    file_dfs = []
    while True:
        entries, metrics = materialize_with(
            folders.mapInArrow(walk, "path string, size bigint"),
            folders=count_if(is_folder),
        )
        file_dfs.append(entries.where(~is_folder))
        if not metrics["folders"]:
            return reduce(DataFrame.union, file_dfs)
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            metrics["folders"] // folders_per_task,
        )
        folders = entries.where(is_folder).repartition(
            min(n_tasks, metrics["folders"]), "path"
        )
