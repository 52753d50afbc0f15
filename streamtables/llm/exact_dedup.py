"""Exact duplicates found by a stream that remembers every text it has met.

The stream keeps one small entry a digest, on the executors' disks and in the checkpoint
folder, for as long as the job lives: the smallest doc_id with it, where that row's text
lies (file and row), and how many rows share it.  Digests that were met more than once are
hits, and the full texts behind them are compared before any row is called a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.session import scratch_path
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

#: State on disk with a bound on what stays in memory.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # many small stores: no disk space is set aside for what they may write
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
STATE_PARTITIONS = 12


def normalized(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    """SHA-256 of a text as 64 hex digits."""
    return F.sha2(text.cast("binary"), 256)


def _located(docs: DataFrame, text: str, digest_of) -> DataFrame:
    """doc_id, digest and place of each row; rows without a doc_id come last."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(place.alias("place"), normalized(F.col(text)).alias("_text")).withColumn("digest", digest_of(F.col("_text")))


def remember(spark: SparkSession, path: str, state: str, text: str = "text", digest_of=digest, files_per_batch: int = 1000) -> DataFrame:
    """Let the stream read what is new under ``path``; return its memory: digest, keep (a place), n.

    ``state`` is the stream's own folder; called again with it, the stream goes on after the
    files it has read.  Each batch writes the entries that it changed.
    """
    session = spark.newSession()
    for name, value in STATE.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    schema = spark.read.parquet(path).schema
    # as a pattern, the path may also name a single file
    docs = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")
    entries = _located(docs, text, digest_of).groupBy("digest").agg(F.min("place").alias("keep"), F.count("place").alias("n"))

    def publish(changed: DataFrame, batch: int) -> None:
        # a batch that is run again writes the same entries beside the first ones
        changed.write.parquet(f"{state}/entries/batch={batch}/run={uuid.uuid4().hex}")

    stream = entries.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{state}/progress").trigger(availableNow=True).start()
    stream.awaitTermination()
    written = spark.read.option("basePath", f"{state}/entries").schema("digest string, keep struct<unnamed: boolean, doc_id: long, file: string, row: long>, n long, batch int, run string").parquet(f"{state}/entries")
    return written.groupBy("digest").agg(F.max_by(F.struct("keep", "n"), "batch").alias("last")).select("digest", "last.keep", "last.n")


def exact_duplicates(spark: SparkSession, path: str, text: str = "text", digest_of=digest) -> DataFrame:
    """For every row under ``path`` (doc_id, text) which row of its equals stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Texts are equal if they are
    after every run of ASCII white space became one space; null counts as empty.  The row with
    the smallest doc_id stays; of rows that share it, the first by file and position.
    """
    memory = staged(remember(spark, path, scratch_path(spark, "seen-texts"), text, digest_of), "digests")
    docs = spark.read.parquet(path)
    rows = _located(docs, text, digest_of).select("place", "digest", digest(F.col("_text")).alias("text_sha256")).join(memory, "digest")
    rows = staged(rows, "located-texts")

    # the full texts of the hits, each found by its place and compared with the one that is kept
    hits = staged(rows.where("n > 1").select(F.col("place.file").alias("_file"), F.col("place.row").alias("_row"), "digest", "place", "keep", "text_sha256"), "hits")
    found = docs.select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), F.col(text).alias("_raw")).join(hits, ["_file", "_row"])
    found = staged(found.select("digest", "place", "keep", "text_sha256", normalized(F.col("_raw")).alias("_text")), "hit-texts")
    kept = found.where("place = keep").select(F.col("digest").alias("_digest"), F.col("_text").alias("_kept_text"))
    other = F.when(F.col("_text") != F.col("_kept_text"), F.col("_text")).alias("other")
    compared = staged(found.join(kept, F.expr("digest = _digest")).select("digest", "place", "text_sha256", other), "compared")
    groups = compared.groupBy(F.col("digest").alias("_digest"), F.col("other").alias("_other")).agg(F.min("place").alias("keep"), F.count("place").alias("n"))
    copies = compared.join(groups, F.expr("digest = _digest and other <=> _other"))

    every = rows.where("n = 1").select("place", "keep", "n", "text_sha256").unionByName(copies.select("place", "keep", "n", "text_sha256"))
    return every.select(F.col("place.doc_id").alias("doc_id"), F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("place") == F.col("keep")).alias("kept"), "text_sha256")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_duplicates(spark, table_path(base_dir, "documents"))
