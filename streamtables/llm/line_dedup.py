"""Drop lines that other documents have too, except where they come first.

Two Bloom filters tell which lines are worth a closer look: a line's hash enters the first
filter when it is met, and the second when the first has it already.  Only lines that the second
filter suspects are shuffled, grouped by their exact text, and assigned to the first document.
A filter that is too small for the corpus suspects more lines; the result stays the same.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamtables.llm import text as T
from streamtables.llm.workers import share
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

LEAST_LENGTH = 10
#: Bits of each filter, in 64 parts; the second one, 16 MB, is sent to every executor.
FILTER_BITS = 1 << 27
_PARTS = 64
_PROBES = 4
_LARGEST = (1 << 63) - 1


def _keys(text: str | None) -> set[bytes]:
    """Keys of a text's lines that are long enough to count."""
    keys = {line.strip(T.SPACES) for line in (text or "").encode().lower().split(b"\n")}
    return {k for k in keys if len(k) >= LEAST_LENGTH and (len(k) >= 4 * LEAST_LENGTH or len(k.decode()) >= LEAST_LENGTH)}


def _hashes(keys: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _part(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)).astype(np.int64)


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Positions of each hash inside its part of the filter."""
    step = T.mix(hashes) | np.uint64(1)
    return np.stack([((hashes + np.uint64(i) * step) % np.uint64(bits // _PARTS)).astype(np.int64) for i in range(_PROBES)])


def seen_twice(docs: DataFrame, text: str = "text", bits: int = FILTER_BITS) -> np.ndarray:
    """The second filter, one row of packed bits a part: all hashes that two documents or more have, and few others."""
    share(docs.sparkSession)

    def hash_lines(batches):
        found = [_hashes(list(_keys(t))) for batch in batches for t in batch.column(0).to_pylist()]
        hashes, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        edges = np.searchsorted(_part(hashes), np.arange(_PARTS + 1))
        for p in range(_PARTS):
            own, again = hashes[edges[p] : edges[p + 1]], times[edges[p] : edges[p + 1]] > 1
            if len(own):
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([own.tobytes()]), pa.array([own[again].tobytes()])], ["part", "once", "again"])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = np.zeros(bits // _PARTS, bool), np.zeros(bits // _PARTS, bool)
        for once, again in zip(rows["once"], rows["again"], strict=True):
            at = _probes(np.frombuffer(once, np.uint64), bits)
            met = first[at].all(axis=0)
            second[at[:, met]] = True
            first[at] = True
            second[_probes(np.frombuffer(again, np.uint64), bits)] = True
        return pd.DataFrame({"part": rows["part"].iloc[:1], "second": [np.packbits(second).tobytes()]})

    hashed = docs.select(F.col(text).cast("string")).mapInArrow(hash_lines, "part long, once binary, again binary")
    out = np.zeros((_PARTS, bits // _PARTS // 8), np.uint8)
    for part, second in hashed.groupBy("part").applyInPandas(fill, "part long, second binary").collect():
        out[part] = np.frombuffer(second, np.uint8)
    return out


def repeated_lines(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """doc_id and ``drop``, the keys that a document must lose because one with a smaller doc_id has them."""
    spark = docs.sparkSession
    second = spark.sparkContext.broadcast(seen_twice(docs, "text", bits))

    def suspect(batches):
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = list(_keys(text))
                hashes = _hashes(own)
                at, part = _probes(hashes, bits), _part(hashes)
                hits = reduce(np.logical_and, [second.value[part, p >> 3] >> (7 - (p & 7)) & 1 for p in at]) if own else []
                some = [own[i].decode() for i in np.flatnonzero(hits)]
                ids += [doc_id] * len(some)
                keys += some
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.string())], ["doc_id", "key"])

    suspects = staged(docs.select(F.coalesce("doc_id", F.lit(_LARGEST)), F.col("text").cast("string")).mapInArrow(suspect, "doc_id long, key string"), "suspected-lines")
    firsts = suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key", "first")
    return suspects.join(firsts, "key").where("doc_id <> first").groupBy("doc_id").agg(F.collect_set("key").alias("drop"))


def dedup_lines(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and with ``n_lines`` (before) and ``n_dropped``.

    Lines shorter than ``LEAST_LENGTH`` code points without the white space around them always
    stay.  A null text is one empty line.  Rows with the same doc_id count as one document, those
    without as one that comes last.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    drops = repeated_lines(docs.select("doc_id", "text"), bits).select(F.col("doc_id").alias("id"), "drop")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(_LARGEST)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(drops, "id", "left").withColumn("rest", _without(F.when(F.col("drop").isNotNull(), F.col("text")), F.col("drop")))
    lines = lambda text: (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[F.coalesce("rest.text", "text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        lines(F.col("text")).alias("n_lines"), F.coalesce("rest.dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("dropped", LongType())]))
def _without(texts: pa.Array, drops: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are to be dropped; null stays null."""
    rest, dropped = [], []
    for text, drop in zip(texts.to_pylist(), drops.to_pylist(), strict=True):
        if text is None:
            rest.append(None)
            dropped.append(None)
            continue
        gone = {k.encode() for k in drop}
        lines = text.encode().split(b"\n")
        kept = [line for line in lines if line.strip(T.SPACES).lower() not in gone]
        rest.append(b"\n".join(kept).decode())
        dropped.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(rest, pa.string()), pa.array(dropped, pa.int64())], ["text", "dropped"])


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines every document has and loses, and the digest of what it keeps."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
