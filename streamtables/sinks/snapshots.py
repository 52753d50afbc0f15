"""Versioned tables: publish a new version whole, then switch readers to it atomically.

Parquet files cannot be updated in place and this install has no table format with
``MERGE``.  A maintained table (a read model, a compacted log, a spending table) is
therefore a folder of immutable versions ``v=<n>-<attempt>`` plus one small manifest per published version,
``_manifest-<n>.json``, naming the files that make up that version.  A writer writes
the next version completely, then creates its manifest under a temporary name and
renames it into place, which is atomic on HDFS and local file systems.  The newest
manifest is the published version.  Readers follow it, so they never see a partly
written version, and a writer that dies half way leaves only an unpublished folder.

For keyed upserts the rows are hash-bucketed by key and each version holds the rows of
every bucket, so a later version can be produced from the previous one by rewriting
only the buckets a batch touches (see ``upsert``).
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.tables import latest_per_key

MANIFEST = "_manifest-"
BUCKET = "snapshot_bucket"
#: A batch with more rows than this in one bucket is combined before its rows move there.
MAX_BUCKET_ROWS = 1_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``: written under a temporary name, then renamed."""
    fs, jpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + jvm.java.util.UUID.randomUUID().toString())
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        fs.delete(tmp, False)
        raise FileExistsError(f"could not publish {path}: it exists already")


def _latest_manifest(spark: SparkSession, root: str) -> str | None:
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    names = [
        st.getPath().getName()
        for st in fs.listStatus(jroot)
        if st.getPath().getName().startswith(MANIFEST) and st.getPath().getName().endswith(".json")
    ]
    if not names:
        return None
    return f"{root}/{max(names)}"


def _bucket(key: list[Column], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets))


class VersionedTable:
    """A table published as immutable versions, each named by an atomically created manifest."""

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    # -- manifests
    def state(self) -> dict | None:
        manifest = _latest_manifest(self.spark, self.root)
        if manifest is None:
            return None
        return json.loads(_read_text(self.spark, manifest))

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST}{version:012d}.json"

    def version(self) -> int:
        st = self.state()
        return -1 if st is None else int(st["version"])

    def _version_path(self, version: int) -> str:
        """A fresh folder for one attempt at a version; a failed attempt leaves its own folder."""
        return f"{self.root}/v={version}-{uuid.uuid4().hex[:12]}"

    # -- read
    def read(self) -> DataFrame | None:
        """The published version, or None while it holds no rows yet."""
        st = self.state()
        if st is None or not st["paths"]:
            return None
        df = self.spark.read.parquet(*st["paths"])
        return df.drop(BUCKET) if BUCKET in df.columns else df

    # -- write
    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version and publish its manifest."""
        current = self.version()
        version = current + 1 if version is None else version
        if version <= current:
            return current  # this version is already published: nothing to redo
        path = self._version_path(version)
        df.write.mode("errorifexists").parquet(path)
        _write_text_atomically(
            self.spark, self._manifest_path(version), json.dumps({"version": version, "paths": [path]})
        )
        return version

    def append(self, df: DataFrame, version: int) -> int:
        """Add ``df`` as a new part of the table; an already published ``version`` is skipped."""
        st = self.state()
        current = -1 if st is None else int(st["version"])
        if version <= current:
            return current
        path = self._version_path(version)
        df.write.mode("errorifexists").parquet(path)
        paths = (list(st["paths"]) if st else []) + [path]
        _write_text_atomically(
            self.spark, self._manifest_path(version), json.dumps({"version": version, "paths": paths})
        )
        return version

    def upsert(self, batch: DataFrame, order: list[str], version: int, keep: bool = True) -> int:
        """Merge ``batch`` into the table: per key, the row with the greatest ``order`` wins.

        The batch is read twice, and kept in between unless ``keep`` is false: for one that
        comes cheaply from rows that the caller keeps.
        """
        return self._merge(batch, lambda rows: latest_per_key(rows, [BUCKET, *self.key], order), version, keep, True)

    def merge(self, batch: DataFrame, combine, version: int) -> int:
        """Merge ``batch`` into the table with ``combine`` (rows of one key -> one row).

        Only buckets that hold a key of the batch are rewritten; the others keep pointing
        at the files of earlier versions.  A ``version`` that is already published (a
        replayed micro-batch) changes nothing.  Only the list of touched bucket numbers
        (at most ``buckets`` values) reaches the driver.
        """
        return self._merge(batch, combine, version)

    def _merge(self, batch: DataFrame, combine, version: int, keep: bool = True, by_bucket: bool = False) -> int:
        """``merge``, where ``by_bucket`` tells that ``combine`` groups by ``BUCKET`` and key.

        Rows then move once, to the task that combines and writes their bucket.  If the batch
        has very many rows in one bucket, perhaps of one key, tasks first combine their own.
        """
        if self.key is None:
            raise ValueError("merge needs a key")
        st = self.state()
        current = -1 if st is None else int(st["version"])
        if version <= current:
            return current
        # a table keeps the number of buckets that it began with
        buckets = st.get("bucket_count", self.buckets) if st else self.buckets
        bucket = _bucket([F.col(k) for k in self.key], buckets)
        batch = batch.withColumn(BUCKET, bucket)
        if keep:  # a batch of a stateful stream must not be computed twice
            batch = batch.persist()
        try:
            sizes = {r[BUCKET]: r["count"] for r in batch.groupBy(BUCKET).count().collect()}
            touched = sorted(sizes)
            at_once = by_bucket and max(sizes.values(), default=0) <= MAX_BUCKET_ROWS
            bucket_paths = dict(st.get("buckets", {})) if st else {}
            old_paths = [bucket_paths[str(b)] for b in touched if str(b) in bucket_paths]
            merged = batch
            if old_paths:
                old = self.spark.read.parquet(*old_paths).withColumn(BUCKET, bucket)
                merged = old.unionByName(batch, allowMissingColumns=True)
            if at_once:
                merged = combine(merged.repartition(BUCKET))
            else:
                # small buckets share a task, large ones are split over several
                merged = combine(merged).withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
            path = self._version_path(version)
            merged.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
        finally:
            if keep:
                batch.unpersist()
        for b in touched:
            bucket_paths[str(b)] = f"{path}/{BUCKET}={b}"
        _write_text_atomically(
            self.spark,
            self._manifest_path(version),
            json.dumps({
                "version": version,
                "paths": sorted(bucket_paths.values()),
                "buckets": bucket_paths,
                "bucket_count": buckets,
            }),
        )
        return version
