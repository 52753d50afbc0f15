"""High-water marks of incremental copies, stored next to the job's other state.

A mark is saved only after the rows it covers are written, so a failure between the
two re-reads rows on the next poll instead of losing them; the sink's key check then
keeps the re-read rows from being inserted twice.  Each saved mark is a new file created
by an atomic rename, so a reader sees either the old mark or the new one.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from streamtables.sinks.snapshots import _latest_manifest, _read_text, _write_text_atomically

PREFIX = "_manifest-"


class MarkStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def load(self, default=None):
        path = _latest_manifest(self.spark, self.root)
        if path is None:
            return default
        return json.loads(_read_text(self.spark, path))["mark"]

    def save(self, mark) -> None:
        path = _latest_manifest(self.spark, self.root)
        seq = 0
        if path is not None:
            seq = int(path.rsplit(PREFIX, 1)[1].split(".")[0]) + 1
        _write_text_atomically(
            self.spark, f"{self.root}/{PREFIX}{seq:012d}.json", json.dumps({"seq": seq, "mark": mark})
        )
