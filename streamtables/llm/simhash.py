"""Near-duplicates by SimHash: fingerprints within a few bits of each other, found with vantage-point trees.

Every pair of fingerprints within ``max_bits`` differs in at most half of these bits in one of
its two halves.  So each half gets a tree of its own that only has to search half as far.
A tree node splits its fingerprints by their distance to a vantage point; a search goes to the
side whose distances are within reach by the triangle inequality, and to both near the border.
The top of each tree deals the fingerprints out to shards, with those near a border sent to both
sides; every shard goes on with the tree and compares what is left bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.components import components, merge_labels
from streamtables.llm.workers import share
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of a shard, about, and the ones that the top of a tree is built from.
SHARD_SIZE = 4_000
TREE_SAMPLE = 20_000
#: Sets of this size are compared pair by pair.
_LEAF = 64
_HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles of ``words`` words in lower case (ASCII letters); 0 without a word."""
    import xxhash

    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of every text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def compute(column: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py() or "", words) for t in column], np.uint64).view(np.int64))

    return compute(text.cast("string"))


def _far(x: np.ndarray, y, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((x ^ y) & mask).astype(np.int16)


def _split(points: np.ndarray, mask: np.uint64, seed: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that parts the points about in half; None if all are equally far."""
    vantage = points[seed * 7919 % len(points)]
    far = _far(points, vantage, mask)
    at = int(np.median(far))
    if at == far.max():
        at -= 1
    return (vantage, at) if at >= far.min() else None


def top_tree(sample: np.ndarray, mask: np.uint64, depth: int, seed: int = 1) -> tuple | None:
    """Nested (vantage point, distance, near side, far side) down to ``depth`` levels; None is a shard."""
    if depth == 0 or len(sample) < 2 or (found := _split(sample, mask, seed)) is None:
        return None
    near = _far(sample, found[0], mask) <= found[1]
    return (*found, top_tree(sample[near], mask, depth - 1, 2 * seed), top_tree(sample[~near], mask, depth - 1, 2 * seed + 1))


def deal(tree: tuple | None, points: np.ndarray, mask: np.uint64, reach: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every shard its number, the rows of the points in it or within ``reach``, and which are at home there."""

    def walk(node, rows, home, shard):
        if not len(rows):
            return
        if node is None:
            yield shard, rows, home
            return
        vantage, at, near, far = node
        d = _far(points[rows], vantage, mask)
        for child, number, visits, own in ((near, 2 * shard, d - reach <= at, d <= at), (far, 2 * shard + 1, d + reach > at, d > at)):
            yield from walk(child, rows[visits], (home & own)[visits], number)

    yield from walk(tree, np.arange(len(points)), np.ones(len(points), bool), shard)


def link_near(points: np.ndarray, home: np.ndarray, max_bits: int, mask: np.uint64) -> np.ndarray:
    """Group the distinct ``points``: a label for each, equal for those linked to a point at home, directly or not."""
    labels = np.arange(len(points))
    work = [(np.flatnonzero(home), np.arange(len(points)), mask, 1)]
    while work:
        own, asking, mask, seed = work.pop()
        if not len(own) or not len(asking):
            continue
        reach = max_bits if mask == _ALL else max_bits // 2
        found = _split(points[own], mask, seed) if len(own) > _LEAF else None
        if found is None and len(own) > _LEAF and mask != _ALL:
            work.append((own, asking, _ALL, seed))  # alike in this half: search the whole fingerprints
        elif found is None:
            for i in range(0, len(own), _LEAF):
                some = own[i : i + _LEAF]
                for j in range(0, len(asking), 1 << 14):
                    ask = asking[j : j + (1 << 14)]
                    a, b = np.nonzero(_far(points[ask][:, None], points[some][None], _ALL) <= max_bits)
                    a, b = ask[a], some[b]
                    merge_labels(labels, a[a != b], b[a != b])
        else:
            vantage, at = found
            d, q = _far(points[own], vantage, mask), _far(points[asking], vantage, mask)
            work.append((own[d <= at], asking[q - reach <= at], mask, 2 * seed))
            work.append((own[d > at], asking[q + reach > at], mask, 2 * seed + 1))
    return labels


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all within ``max_bits`` of each other.

    Where many are close to each other the links are fewer than the pairs, but join the same groups.
    """
    spark = fingerprints.sparkSession
    share(spark)
    n = fingerprints.count()
    depth = max(0, int(np.ceil(np.log2(max(1, n / SHARD_SIZE)))))
    sample = fingerprints.where(F.shiftrightunsigned(F.xxhash64("fingerprint"), 11) < int(min(1, TREE_SAMPLE / max(1, n)) * (1 << 53)))
    sample = np.sort(np.array([r[0] for r in sample.collect()], np.int64)).view(np.uint64)
    trees = [top_tree(np.random.default_rng(0).permutation(sample), mask, depth) for mask in _HALVES]

    def send(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for half, (tree, mask) in enumerate(zip(trees, _HALVES, strict=True)):
                for shard, rows, home in deal(tree, points, mask, max_bits // 2):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), half)), pa.array(np.full(len(rows), shard)), pa.array(points[rows].view(np.int64)), pa.array(home)], ["half", "shard", "fingerprint", "home"]
                    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        points = rows["fingerprint"].to_numpy(np.int64)
        labels = link_near(points.view(np.uint64), rows["home"].to_numpy(bool), max_bits, _HALVES[int(rows["half"].iloc[0])])
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"a": points[linked], "b": points[labels[linked]]})

    dealt = fingerprints.select("fingerprint").mapInArrow(send, "half long, shard long, fingerprint long, home boolean")
    return dealt.groupBy("half", "shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a document reaches over links between
    fingerprints with at most ``max_bits`` differing bits; texts without a word have fingerprint
    zero and are linked like others.  A null doc_id is never the smallest unless all are null.
    """
    share(docs.sparkSession)
    own = staged(docs.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")), "simhash")
    distinct = staged(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = components(near_links(distinct, max_bits))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    stays = (F.col("doc_id") == F.col("component_id")).alias("stays")
    gone = near_duplicates(docs.select("doc_id", "text"), words, max_bits).where("doc_id is not null")
    gone = gone.groupBy("doc_id").agg(F.max(stays).alias("stays")).where("not stays").select("doc_id")
    return docs.join(staged(gone, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")))
