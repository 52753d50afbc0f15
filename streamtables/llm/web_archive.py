"""Captured web pages as WARC files with one index in order of address and time.

``write_archive`` lays out one folder:

* ``warc/``: a ``.warc.gz`` file for each writing task, every record a gzip member of its own;
* ``runs/``: each task's index lines, sorted, and ``blocks``, a table of where the lines of
  each stretch of a run begin;
* ``index/``: all lines merged, as text files that follow each other in order of their names.

An index line is ``key time {json}``: the address with its host reversed, so that a site's pages
lie together, the time of capture in 14 digits, and where the record is.  All captures of one
address, its history, are therefore neighbours.

The merge needs no shuffle of captures.  The order is cut into ranges; one task a range reads its
stretch of every run and merges these with a loser tree.  Above ``FAN_IN`` runs, groups of runs
are merged to longer ones first.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import files
from streamtables.llm.workers import share
from streamtables.session import scratch_path
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

#: Runs that one task merges at a time, lines of a range, and bytes of the stretches in which runs are read.
FAN_IN, RANGE_LINES, BLOCK_BYTES = 256, 1 << 20, 1 << 16
_BLOCKS = "layer int, file string, first string, last string, offset long, length long, lines long"
_END = b"\xff"  # after every line of text


def address_key(url: Column) -> Column:
    """``com,example,news)/path?query`` of an address, without scheme, ``www.``, port and fragment; ``-`` for null."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1)), r"^www\d*\.", "")
    path = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?(?://)?[^/?#]*([^#]*)", 1))
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.coalesce(F.regexp_replace(key, r"[\s\x00-\x20\x7f]", "%20"), F.lit("-"))


# ---------------------------------------------------------------- records


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record, compressed; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    member = zlib.compressobj(wbits=31)
    return member.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + member.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a compressed record."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def _record_id(archive: str, key: str | None, digest: str) -> str:
    return f"<urn:x-capture:{archive}:{'' if key is None else '=' + quote(key, safe='')}:{digest}>"


def _key_of(record_id: str) -> str | None:
    key = record_id.split(":")[3]
    return unquote(key[1:]) if key else None


def _capture(archive: str, row: dict) -> tuple[bytes, str]:
    """A page's record and its index line without the place."""
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    when = dt.datetime.fromtimestamp(row["seconds"], dt.timezone.utc)
    url = None if row["url"] is None else "".join(quote(c) if c <= " " or c == "\x7f" else c for c in row["url"])
    payload, revisit = row["payload"], row["repeats"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(archive, row["key"], digest),
        "WARC-Date": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(archive, row["original"], digest) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    return record(headers, head if revisit else head + payload), f"{row['address']} {when:%Y%m%d%H%M%S}"


# ---------------------------------------------------------------- merging


def merge_sorted(sources: list[Iterator[bytes]]) -> Iterator[bytes]:
    """All lines of sorted ``sources`` in order.

    A loser tree: every inner node keeps the line that lost there, so the line that follows the
    winner only plays against those on its own way up.
    """
    k = len(sources)
    heads = [next(s, _END) for s in sources]
    losers: list[int | None] = [None] * max(k, 1)
    for i in range(k):
        node, best = (i + k) // 2, i
        while node and losers[node] is not None:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2
        losers[node] = best
    while k and heads[best := losers[0]] != _END:
        yield heads[best]
        heads[best] = next(sources[best], _END)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2
        losers[0] = best


def _write_runs(lines: DataFrame, path: str) -> DataFrame:
    """Write each partition's sorted (layer, line) as one run a layer; a row for each stretch of a run."""
    runs_path = f"{path}/runs"

    def write(batches):
        rows = ((layer, line) for b in batches for layer, line in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for layer, run in groupby(rows, lambda r: r[0]):
            name, file = files.create(runs_path, f"run-{layer:06d}")
            blocks, offset, block, size = [], 0, [], 0
            with file:
                for _, line in chain(run, [(None, None)]):
                    if block and (line is None or size >= BLOCK_BYTES):
                        data = "".join(f"{text}\n" for text in block).encode()
                        file.write(data)
                        blocks.append((layer, name, block[0], block[-1], offset, len(data), len(block)))
                        offset, block, size = offset + len(data), [], 0
                    if line is not None:
                        block.append(line)
                        size += len(line)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks, strict=True), types, strict=True)], names)

    types = [pa.int32(), *[pa.string()] * 3, *[pa.int64()] * 3]
    names = [field.split()[0] for field in _BLOCKS.split(", ")]
    return staged(lines.mapInArrow(write, _BLOCKS), "index-blocks")


def _merged(blocks: DataFrame, path: str, fan_in: int, range_lines: int) -> DataFrame:
    """(layer, line) in order for each group of ``fan_in`` layers, which become one layer; later partitions hold later lines."""
    runs_path, spark = f"{path}/runs", blocks.sparkSession
    ranges = -(-(blocks.agg(F.sum("lines")).first()[0] or 0) // range_lines) or 1
    # one line a range comes to the driver: where Spark's own range partitioning of the stretches cuts
    parts = blocks.select("first").repartitionByRange(ranges, "first").groupBy(F.spark_partition_id()).agg(F.min("first").alias("first"))
    starts = ["", *sorted(r["first"] for r in parts.select("first").collect())[1:]]
    bounds = [s.encode() for s in starts] + [_END]
    at = lambda line: F.size(F.filter(F.lit(starts), lambda s: s <= line)) - 1
    group = F.floor(F.col("layer") / fan_in).cast("int").alias("group")
    slices = blocks.select("*", group, F.explode(F.sequence(at(F.col("first")), at(F.col("last")))).alias("range"))

    def lines(rows: list[dict], low: bytes, high: bytes) -> Iterator[bytes]:
        for row in rows:
            with files.read(runs_path, row["file"]) as file:
                file.seek(row["offset"])
                data = file.read(row["length"])
            yield from (line for line in data.splitlines() if low <= line < high)

    def merge(batches):
        rows = chain.from_iterable(b.to_pylist() for b in batches)
        for (layer, number), own in groupby(rows, lambda r: (r["group"], r["range"])):
            sources = [lines(list(run), bounds[number], bounds[number + 1]) for _, run in groupby(own, lambda r: r["layer"])]
            found = merge_sorted(sources)
            while some := [line.decode() for _, line in zip(range(10_000), found, strict=False)]:
                yield pa.RecordBatch.from_arrays([pa.array([layer] * len(some), pa.int32()), pa.array(some)], ["layer", "line"])

    order = ["group", "range"]
    placed = slices.select("group", "range", "layer", "first", "file", "offset", "length")
    return placed.repartitionByRange(ranges, *order).sortWithinPartitions(*order, "layer", "first").mapInArrow(merge, "layer int, line string")


def merge_runs(blocks: DataFrame, path: str, fan_in: int = FAN_IN, range_lines: int = RANGE_LINES) -> None:
    """Merge all runs of the archive at ``path`` into its index."""
    layers = (blocks.agg(F.max("layer")).first()[0] or 0) + 1
    while layers > fan_in:
        blocks = _write_runs(_merged(blocks, path, fan_in, range_lines), path)
        layers = -(-layers // fan_in)
    _merged(blocks, path, fan_in, range_lines).select("line").write.text(f"{path}/index")


# ---------------------------------------------------------------- archives


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", captured: str | None = None, least: int = 0) -> None:
    """Write every page as a WARC record under ``path``, and the index of all.

    Of pages with the same payload of at least ``least`` bytes, the one with the largest key is
    stored whole; the others refer to it.  Rows that share that key too are all stored whole.  A
    null payload is empty; a null key or address is left out of its record and sorts before others.
    ``captured`` names a column of times; where it is null or not given, the time of the call counts.
    """
    spark, warc_path, archive = pages.sparkSession, f"{path}/warc", path.rstrip("/").rsplit("/", 1)[-1].replace(":", "-")
    share(spark)
    now = F.lit(int(dt.datetime.now(dt.timezone.utc).timestamp()))
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    seconds = now if captured is None else F.coalesce(F.unix_timestamp(F.col(captured).cast("timestamp")), now)
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), address_key(F.col(url)).alias("address"), seconds.alias("seconds"), F.sha1(body).alias("sha1"), body.alias("payload"))
    groups = rows.where(F.octet_length("payload") >= least).groupBy("sha1").agg(F.max("key").alias("original"), F.count("*").alias("n"))
    groups = staged(groups.where("n > 1").select("sha1", "original", F.lit(True).alias("repeated")), "repeated-payloads")
    repeats = F.expr("repeated is not null and not key <=> original")
    rows = rows.join(groups, "sha1", "left").select(*rows.columns[:-1], "payload", "original", repeats.alias("repeats"))
    rows = rows.withColumn("key", F.col("key").cast("string")).withColumn("original", F.col("original").cast("string"))

    def write(batches):
        layer, file, name, offset = TaskContext.get().partitionId(), None, "", 0
        try:
            for batch in batches:
                lines = []
                for row in batch.to_pylist():
                    if file is None:
                        name, file = files.create(warc_path, f"{archive}-{layer:06d}")
                        info = record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:x-capture:{archive}:{name}>", "WARC-Date": f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")
                        file.write(info)
                        offset = len(info)
                    data, start = _capture(archive, row)
                    file.write(data)
                    place = {"id": row["key"], "url": row["url"], "filename": name, "offset": offset, "length": len(data)}
                    lines.append(f"{start} {json.dumps(place, separators=(',', ':'))}")
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array([layer] * len(lines), pa.int32()), pa.array(lines, pa.string())], ["layer", "line"])
        finally:
            if file is not None:
                file.close()

    merge_runs(_write_runs(rows.mapInArrow(write, "layer int, line string").sortWithinPartitions("layer", "line"), path), path)


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The index of the archive at ``path``: address, captured (``yyyyMMddHHmmss``, UTC), id, url and the record's place."""
    parts = F.split("value", " ", 3)
    place = F.from_json(parts[2], "id string, url string, filename string, offset long, length long")
    return spark.read.text(f"{path}/index").select(parts[0].alias("address"), parts[1].alias("captured"), place.alias("place")).select("address", "captured", "place.*")


def read_records(captures: DataFrame, path: str, payload: bool = False) -> DataFrame:
    """The records of ``captures`` (rows of ``capture_history``) from the archive's files.

    Columns: id, record_type, payload_bytes, payload_digest and refers_to, the id of the page that
    a revisit repeats; with ``payload`` also the stored payload, null for a revisit.
    """
    warc_path = f"{path}/warc"

    def read(batches):
        name, file = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["filename"] != name:
                    if file is not None:
                        file.close()
                    name, file = place["filename"], files.read(warc_path, place["filename"])
                file.seek(place["offset"])
                headers, block = parse_record(file.read(place["length"]))
                head, _, body = block.partition(b"\r\n\r\n")
                size = next(int(line[15:]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length:"))
                digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
                rows.append((_key_of(headers["WARC-Record-ID"]), headers["WARC-Type"], size, digest, _key_of(headers["WARC-Refers-To"]) if revisit else None, None if revisit else body))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns[: len(names)], names)
        if file is not None:
            file.close()

    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    schema = "id string, record_type string, payload_bytes long, payload_digest string, refers_to string" + ", payload binary" * payload
    names = [field.split()[0] for field in schema.split(", ")]
    order = ["filename", "offset"]
    return captures.select(*order, "length").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, schema)


def page_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored page as its record in a new archive gives it back."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(table_path(base_dir, "pages")), path)
    found = read_records(capture_history(spark, path), path)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
