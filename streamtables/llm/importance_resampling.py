"""Select documents that read like a target: importance resampling with hashed n-gram models.

Two generative models - one of the target texts, one of all raw texts - give every hashed
word and word pair a probability.  A document's importance is the product of the ratios
of its n-grams.  Adding Gumbel noise to the logarithms and taking the k largest draws k
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import text as T
from streamtables.llm.ranking import kth_largest
from streamtables.llm.workers import share
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

BUCKET_BITS = 15
#: Labelled documents that the target model and the cut are fitted on, at most; they are broadcast.
MAX_LABELS = 50_000
#: Losing a good document counts as much as keeping so many bad ones when the cut is chosen.
KEEP_WEIGHT = 10
SMOOTHING = 20


def _ngrams(part: T.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each token and of the pair that it begins (the last of a text has none: -1), and each text's bounds."""
    h, bounds = T.tokens(part, T.WORDS_AND_MARKS)
    shift = np.uint64(64 - BUCKET_BITS)
    pairs = np.full(len(h), -1, np.int64)
    if len(h) > 1:
        pairs[:-1] = (T.mix(h[:-1] * np.uint64(3) + h[1:]) >> shift).astype(np.int64)
        pairs[bounds[1:][np.diff(bounds) > 0] - 1] = -1
    return (h >> shift).astype(np.int64), pairs, bounds


def ngram_log_ratios(docs: DataFrame, text: str, is_target: Column) -> np.ndarray:
    """Log of target over raw probability for every n-gram bucket, counted over all of ``docs``.

    Zeros, which prefer nothing, if no text is a target.
    """
    share(docs.sparkSession)
    size = 1 << BUCKET_BITS

    def count(batches):
        raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for part in T.slices(batch.column(0)):
                words, pairs, bounds = _ngrams(part)
                own = np.repeat(chosen[part.first : part.first + len(part)], np.diff(bounds))
                for found in (words, pairs):
                    raw += np.bincount(found[found >= 0], minlength=size)
                    target += np.bincount(found[(found >= 0) & own], minlength=size)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, raw[used], target[used])], ["bucket", "raw", "target"])

    rows = docs.select(F.col(text).cast("string"), F.coalesce(is_target, F.lit(False)))
    counts = rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.zeros(size), np.zeros(size)
    for b, r, t in counts:
        raw[b], target[b] = r, t
    if not target.any():
        return np.zeros(size, np.float32)
    # rare n-grams say little: both counts start from the same SMOOTHING
    return np.log((target + SMOOTHING) / (raw * target.sum() / raw.sum() + SMOOTHING)).astype(np.float32)


def log_ratio(log_ratios: np.ndarray, text: Column) -> Column:
    """Log importance of each text; null if it has no token."""

    @F.arrow_udf("double")
    def ratio(column: pa.Array) -> pa.Array:
        out = []
        for part in T.slices(column):
            words, pairs, bounds = _ngrams(part)
            values = log_ratios[words] + np.where(pairs >= 0, log_ratios[pairs], 0)
            out.append(pa.array(T.sum_by_text(values, bounds), mask=np.diff(bounds) == 0))
        return pa.concat_arrays(out) if out else pa.array([], pa.float64())

    # so that a filter on the result and its later uses share one evaluation
    return ratio.asNondeterministic()(text.cast("string"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """A draw from the standard Gumbel distribution that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / float(1 << 53)
    return -F.log(-F.log(uniform))


def _cut(labelled: DataFrame) -> float:
    """The log ratio that tells good labelled documents from bad ones at the least cost."""
    rows = np.array([(r[0], r[1]) for r in labelled.collect()], float).reshape(-1, 2)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    good = rows[:, 1] == 1
    if not good.any():
        return float("-inf")
    # cutting before row i loses the good ones before it and keeps the bad ones from it on
    cost = KEEP_WEIGHT * np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    i = int(np.argmin(cost))
    return float("-inf") if i == 0 else float((rows[i - 1, 0] + rows[min(i, len(rows) - 1), 0]) / 2)


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of a Gumbel top-k draw by importance, with ``log_ratio`` and ``draw`` added.

    ``labels`` (doc_id, quality) names texts of the target kind (quality 1) and others (0);
    the ``MAX_LABELS`` with the smallest hashes are used.  k is the number of documents whose
    ratio is on the good side of the cut between the two kinds, so it follows the input.  The
    cut is fitted on a quarter of the labelled documents that the target model never saw.
    Documents without a token are never drawn.  If no label says 1, all others are drawn.
    Rows that tie with the k-th draw all stay, as repeated rows do.  Columns of ``docs`` named
    ``log_ratio`` or ``draw`` are replaced.
    """
    few = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_quality"))
    few = few.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELS)
    known = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id", "left")
    held_out = F.pmod(F.xxhash64(F.lit("cut"), "doc_id"), F.lit(4)) == 0
    ratios = ngram_log_ratios(known, "text", (F.col("_quality") == 1) & ~held_out)

    draw = F.col("log_ratio") + gumbel_noise(F.col("doc_id"), seed)
    scores = staged(known.select(F.when(held_out, F.col("_quality")).alias("_quality"), "doc_id", log_ratio(ratios, F.col("text")).alias("log_ratio")).select("_quality", "log_ratio", draw.alias("draw")), "importance")
    cut = _cut(scores.where("_quality is not null and log_ratio is not null").select("log_ratio", "_quality"))
    k = scores.where(F.col("log_ratio") >= cut).count()
    least = kth_largest(scores, "draw", k)
    drawn = docs.withColumn("log_ratio", log_ratio(ratios, F.col("text"))).withColumn("draw", draw)
    return drawn.where(F.col("draw") >= least if least is not None else F.lit(False))


def quality_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents drawn for their likeness to texts labelled good: doc_id, log_ratio, draw."""
    docs, labels = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "labels"))
    return resample(docs, labels).select("doc_id", "log_ratio", "draw")
