"""Restore a table of archived objects (``path``, ``content``) to a folder tree."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.sources import storage
from hazecast.sources.listing import open_filesystem


def restore_objects(objects: DataFrame, folder: str) -> str:
    """Write each object's content, as UTF-8, at its relative path under ``folder``.

    A path that ends in ``/`` is a folder. Writes run on the executors and are idempotent, so task
    retries are safe. Returns the folder's fully qualified URI.
    """
    folder = storage.qualify(objects.sparkSession, folder, "target folder")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(folder)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if path.startswith("/") or ".." in path.split("/"):
                    raise ValueError(f"the object path {path!r} leaves its folder")
                target = f"{root}/{path}"
                filesystem.create_dir(target.rpartition("/")[0])
                if not target.endswith("/"):
                    with filesystem.open_output_stream(
                        target, compression=None
                    ) as file:
                        file.write(content.as_buffer())
            yield batch.select(["path"])

    storage.make_folder(objects.sparkSession, folder)
    written_paths = objects.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return folder
