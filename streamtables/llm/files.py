"""Files that tasks write and read beside Spark's own: any store that Arrow's file systems open."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local path or URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def create(folder: str, name: str) -> tuple[str, object]:
    """A new file in ``folder`` under a name no other attempt of the task has; (name, stream).

    A task that is run again writes another file.  Only the names that reach the table
    of a finished job count, so what a lost attempt left behind is never read.
    """
    store, inner = locate(folder)
    store.create_dir(inner, recursive=True)
    name = f"{name}-{uuid.uuid4().hex[:16]}"
    return name, store.open_output_stream(f"{inner}/{name}")


def read(folder: str, name: str):
    """Random-access file ``name`` of ``folder``."""
    store, inner = locate(folder)
    return store.open_input_file(f"{inner}/{name}")
