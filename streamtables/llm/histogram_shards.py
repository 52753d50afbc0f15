"""Shards of near-equal bytes by histogram sort.

Rows are ordered by the hash of their text and, within equal texts, by the hash of their
key.  Rounds of counting find the boundaries: each round has the exact bytes and rows below
evenly spaced probes inside the ranges that still hold a wanted boundary, and goes on
with the ranges next to it.  When every boundary is within tolerance, one exchange
moves the rows.  Equal texts stay together unless there are too many for that.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

SHARDS = 24
ROW_BYTES = 8
#: Share of a shard's bytes that a boundary may be off by.
TOLERANCE = 0.002
#: Bytes that one task sorts; a larger shard is cut into several such pieces.
PIECE_BYTES = 256 << 20
#: A key is two numbers of 63 bits, read in digits of 9 bits.
_BITS, _DIGIT = 63, 9
_TOP = 12
_LAST = ((1 << _BITS) - 1, (1 << _BITS) - 1)


def _key(text: Column, doc_id: Column) -> list[Column]:
    half = lambda c, name: F.shiftrightunsigned(c, 1).alias(name)
    return [half(F.xxhash64(F.coalesce(text, F.lit(""))), "k1"), half(F.xxhash64(doc_id), "k2")]


def _boundaries(keys: DataFrame, pieces: int, total: int, tolerance: int) -> list[tuple[tuple[int, int], int]]:
    """For each piece but the first the key it begins at and the number of rows below it."""
    levels = _BITS // _DIGIT
    found: dict[int, tuple[tuple[int, int], int]] = {}
    # open ranges: digits so far -> (bytes below, rows below, wanted boundaries inside)
    ranges = {(): (0, 0, {j: max(1, total * j // pieces) for j in range(1, pieces)})}
    for level in range(2 * levels):
        if not any(wanted for _, _, wanted in ranges.values()):
            break
        part, deep = ("k1", level) if level < levels else ("k2", level - levels)
        digit = F.shiftright(part, _BITS - _DIGIT * (deep + 1)).bitwiseAND((1 << _DIGIT) - 1)
        prefix = [F.lit(0).alias("p1"), F.lit(0).alias("p2")]
        if level:
            prefix[0] = F.shiftright("k1", max(0, _BITS - _DIGIT * level)).alias("p1")
        if level > levels:
            prefix[1] = F.shiftright("k2", _BITS - _DIGIT * deep).alias("p2")
        open_rows = keys.select(*prefix, digit.alias("digit"), "size")
        if level:
            spark = keys.sparkSession
            rows = spark.createDataFrame([p + (0,) if len(p) == 1 else p for p in ranges], "p1 long, p2 long")
            open_rows = open_rows.join(F.broadcast(rows), ["p1", "p2"])
        counted: dict[tuple, list] = {}
        for p1, p2, d, size, n in open_rows.groupBy("p1", "p2", "digit").agg(F.sum("size"), F.count("size")).collect():
            counted.setdefault(() if not level else (p1,) if level <= levels else (p1, p2), []).append((d, size, n))
        following = {}
        for p, (below, rows_below, wanted) in ranges.items():
            for d, size, n in sorted(counted.get(p, ())):
                inside = {j: b for j, b in wanted.items() if below < b <= below + size}
                number = ((p[-1] if p and level != levels else 0) << _DIGIT) | d
                at = (number,) if level < levels else (p[0], number)
                for j, b in inside.items():
                    low, high = b - below, below + size - b
                    if min(low, high) <= tolerance or n == 1 or level == 2 * levels - 1:
                        edge = number + (high < low)
                        shift = _BITS - _DIGIT * (deep + 1)
                        key = (edge << shift, 0) if level < levels else (p[0] + (edge >> _DIGIT * (deep + 1)), (edge << shift) % (1 << _BITS))
                        found[j] = (min(key, _LAST), rows_below + (n if high < low else 0))
                    else:
                        following.setdefault(at, (below, rows_below, {}))[2][j] = b
                below, rows_below = below + size, rows_below + n
        ranges = following
    return [found[j] for j in sorted(found)]


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot``, gapless from 0 in each shard.

    A row's size is the UTF-8 bytes of its text (null: none) plus 8.  Shards differ in bytes by
    the tolerance and one row.  Rows with the same key and text can't be told apart and lie in
    the same piece.  Columns of ``docs`` with the three names are replaced.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")
    keys = staged(docs.select(*_key(F.col(text), F.col(key)), size.alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = -(-total // (shards * PIECE_BYTES)) or 1
    starts = [((0, 0), 0), *_boundaries(keys, shards * cuts, total, int(total / shards / cuts * TOLERANCE))] if total else [((0, 0), 0)]

    # the pieces that begin inside each of 4096 equal ranges of the first number, and the one that holds its start
    width = 1 << (_BITS - _TOP)
    edges, rows = [k for k, _ in starts], []
    for i in range(1 << _TOP):
        first, last = bisect_right(edges, (i * width, 0)), bisect_left(edges, ((i + 1) * width, 0))
        rows.append((i, first - 1, [(a, b) for a, b in edges[first:last]]))
    ranges = spark.createDataFrame(rows, "_range long, _first int, _edges array<struct<a: long, b: long>>")
    offsets = [(i, i // cuts, n - starts[i - i % cuts][1]) for i, (_, n) in enumerate(starts)]
    pieces = spark.createDataFrame(offsets, "_piece int, shard int, _before long")

    named = docs.drop("size", "shard", "slot")
    keyed = named.select(F.struct("*").alias("row"), size.alias("size"), *(c.alias(f"_{n}") for c, n in zip(_key(F.col(text), F.col(key)), ("k1", "k2"), strict=True)))
    passed = F.filter("_edges", lambda e: (e["a"] < F.col("_k1")) | ((e["a"] == F.col("_k1")) & (e["b"] <= F.col("_k2"))))
    placed = keyed.withColumn("_range", F.shiftright("_k1", _BITS - _TOP)).join(F.broadcast(ranges), "_range").withColumn("_piece", F.col("_first") + F.size(passed))
    order = Window.partitionBy("_piece").orderBy("_k1", "_k2")
    numbered = placed.withColumn("_row", F.row_number().over(order)).join(F.broadcast(pieces), "_piece")
    return numbered.select("row.*", "size", "shard", (F.col("_before") + F.col("_row") - 1).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document; the law is that shards have near-equal bytes."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return shard_documents(docs.select("doc_id", "text", crc)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
