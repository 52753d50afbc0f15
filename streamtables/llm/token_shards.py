"""Token ids of documents as raw binary shards with a perfect-hash index from key to position.

``write_token_shards`` lays out one folder:

* ``ids/``: one file a task, the ids of its documents one after another and nothing else,
  as little-endian unsigned integers of 2 bytes (4 if the vocabulary needs them);
* ``documents/``: a Parquet table with a row for each document: its key, which copy of the
  key it is, its shard, byte offset and number of ids;
* ``index/`` and ``buckets/``: for each bucket of hashed keys a file with a minimal perfect
  hash and one fixed-size record a key - fingerprint, shard, offset, length - and the table
  of these files.

A lookup hashes the key, opens one bucket, goes to one slot, compares the fingerprint and
reads one range of one shard, however many documents there are.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import files
from streamtables.llm.perfect_hash import PerfectHash
from streamtables.llm.workers import share
from streamtables.session import scratch_path
from streamtables.sources.tables import table_path

#: Keys a bucket of the index holds on average: about 1.5 MB to load for a lookup.
BUCKET_KEYS = 50_000
#: Distinct words whose ids an encoder keeps: about 160 MB.
KEPT_WORDS = 800_000
#: What a byte-level split keeps whole: letters, digits, marks but the apostrophe, and a line end before other text.
RUNS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ϵЀ-ҁҊ-ԯ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n(?!\s)")
#: Byte-level vocabularies write bytes that aren't printable in Latin-1 as the characters from 256 on, in turn.
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
RECORD = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])


class _Words(dict):
    """Ids of words by word; ``encode`` gives those of a word that isn't there yet."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class Encoder:
    """Ids of whole texts as bytes, equal to the tokenizer's own, with the ids of frequent words kept.

    Byte-level vocabularies split a text before every space between two characters that
    aren't white space, so the parts between such spaces can be encoded apart.  Words of
    ``RUNS`` alone are cut into these here and go straight to the merges; all others go
    through the tokenizer.  Texts with other white space beside a space, or with an added
    token, are encoded whole, and so are all texts if the tokenizer isn't plainly byte-level.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or r"(?!)").search
        cut = self.tokenizer.pre_tokenizer
        self.split = isinstance(cut, pre_tokenizers.ByteLevel) and cut.use_regex and not cut.add_prefix_space and self.tokenizer.normalizer is None
        self.merge = self.tokenizer.model.tokenize
        self.words, self.runs = _Words(self._word), _Words(self._run)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of a run, with the space before it if it has one."""
        if run.isascii():
            name = run.replace(" ", "Ġ").replace("\n", "Ċ")
        else:
            name = run.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = [t.id for t in self.merge(name)]
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _cut(self, word: str) -> list[str]:
        """The runs of a word; none if it has anything else.  A KeyError if its ids depend on the text around it."""
        if not word or word != word.strip() or self.has_added(word):
            raise KeyError(word)
        runs = RUNS.findall(word)
        return runs if len("".join(runs)) == len(word) else []

    def _word(self, word: str) -> bytes:
        """Ids of a word after a space."""
        runs = self._cut(word)
        if len(runs) == 1:
            return self._run(" " + word)
        return self.words[runs[0]] + b"".join(map(self.runs.__getitem__, runs[1:])) if runs else self._plain(" " + word)

    def _text(self, text: str, words: list[str]) -> bytes:
        try:
            first = b"".join(map(self.runs.__getitem__, self._cut(words[0]))) or self._plain(words[0])
            return first + b"".join(map(self.words.__getitem__, words[1:]))
        except KeyError:
            return self._plain(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.split:
            return [np.array(e.ids, self.dtype).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        parts = [t.split(" ") for t in texts]
        if len(self.words) + len(self.runs) > KEPT_WORDS:  # the words of one batch are mostly frequent ones
            known, self.words, self.runs = self.words, _Words(self._word), _Words(self._run)
            self.words.update((w, known[w]) for w in set().union(*parts) & known.keys())
        return list(map(self._text, texts, parts))


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """One for each tokenizer and Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(tokenizer_file)


@dataclass
class TokenShards:
    """A written folder of token shards; ``bytes_per_id`` is 2 or 4."""

    path: str
    bytes_per_id: int
    buckets: int

    def documents(self, spark: SparkSession) -> DataFrame:
        """The key, copy, shard, offset and n_tokens of every document, in no order."""
        return _number_copies(spark.read.parquet(f"{self.path}/documents")).drop("file")

    def shards(self, spark: SparkSession) -> DataFrame:
        """The file of every shard and the number of ids in all shards before it; one row a writing task."""
        table = spark.read.parquet(f"{self.path}/documents")
        total, rows = 0, []
        for r in table.groupBy("shard").agg(F.first("file").alias("file"), F.sum("n_tokens").alias("n")).orderBy("shard").collect():
            rows.append((r["shard"], r["file"], total))
            total += r["n"]
        return spark.createDataFrame(rows, "shard int, file string, shard_start long")


def _hashes(key: Column, copy: Column) -> list[Column]:
    """Two independent hashes of a key and the number of its copy; a null key hashes as itself."""
    return [F.xxhash64(F.lit(salt), key.isNull(), key, copy).alias(name) for salt, name in ((1, "h1"), (2, "h2"))]


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> TokenShards:
    """Encode every text, append ``end_id``, write the shards in ascending order of ``key`` and index them.

    Null and empty texts have ``end_id`` alone.  Rows with the same key all stay; they are
    copy 0, 1, ... of the key, ordered by their texts' hashes.  Null keys come first and can
    be looked up like others.  ``tokenizer_file`` must be readable on every executor.
    """
    spark, ids_path = docs.sparkSession, f"{path}/ids"
    share(spark)

    def encode(batches):
        encode_all = encoder(tokenizer_file)
        end, width = np.array([end_id], encode_all.dtype).tobytes(), encode_all.dtype.itemsize
        shard, file, name, offset = TaskContext.get().partitionId(), None, "", 0
        last, copy = object(), 0
        try:
            for batch in batches:
                for begin in range(0, batch.num_rows, 1000):
                    part = batch.slice(begin, 1000)
                    rows = []
                    for k, ids in zip(part.column(0).to_pylist(), encode_all.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                        if file is None:
                            name, file = files.create(ids_path, f"part-{shard:06d}")
                        file.write(ids + end)
                        copy = copy + 1 if k == last else 0
                        last, size = k, len(ids) + width
                        rows.append((k, copy, shard, name, offset, size // width))
                        offset += size
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        finally:
            if file is not None:
                file.close()

    named = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = named.schema["key"].dataType.simpleString()
    names = ["key", "copy", "shard", "file", "offset", "n_tokens"]
    types = [pa.string() if kind == "string" else pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    if kind != "string":
        named = named.withColumn("key", F.col("key").cast("long"))
    schema = f"key {'string' if kind == 'string' else 'long'}, copy long, shard int, file string, offset long, n_tokens long"
    order = [F.col("key"), F.xxhash64("text")]
    named.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema).write.parquet(f"{path}/documents")

    table = _number_copies(spark.read.parquet(f"{path}/documents"))
    width = encoder(tokenizer_file).dtype.itemsize
    buckets = -(-table.count() // BUCKET_KEYS) or 1
    _write_index(table, path, buckets)
    return TokenShards(path, width, buckets)


def _number_copies(table: DataFrame) -> DataFrame:
    """Go on counting copies where a key's rows lie in several shards; each shard has two such keys at most.

    Null is a key like others and comes before them.
    """
    low = F.when(F.count("key") == F.count("*"), F.min("key")).alias("low")
    edges = table.groupBy("shard").agg(low, F.max("key").alias("high")).orderBy("shard").collect()
    shared = {b["low"] for a, b in zip(edges, edges[1:], strict=False) if a["high"] == b["low"]}
    if not shared:
        return table
    spark, kind = table.sparkSession, table.schema["key"].dataType.simpleString()
    before, seen = [], {}
    keys = spark.createDataFrame([(k,) for k in shared], f"_key {kind}")
    for r in table.join(F.broadcast(keys), F.expr("key <=> _key")).groupBy("key", "shard").count().orderBy("key", "shard").collect():
        before.append((r["key"], r["shard"], seen.get(r["key"], 0)))
        seen[r["key"]] = seen.get(r["key"], 0) + r["count"]
    before = spark.createDataFrame(before, f"_key {kind}, _shard int, earlier long")
    joined = table.join(F.broadcast(before), F.expr("key <=> _key and shard = _shard"), "left")
    return joined.withColumn("copy", F.col("copy") + F.coalesce("earlier", F.lit(0))).select(*table.columns)


def _with_hashes(table: DataFrame, buckets: int) -> DataFrame:
    hashed = table.select("*", *_hashes(F.col("key"), F.col("copy")))
    return hashed.withColumn("bucket", F.pmod("h1", F.lit(buckets)).cast("int"))


def _write_index(table: DataFrame, path: str, buckets: int) -> None:
    index_path = f"{path}/index"

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("h1", "h2"))
        hashed = PerfectHash.build(h1, h2)
        records = np.zeros(len(rows), RECORD)
        at = hashed.slots(h1, h2)
        records["fingerprint"][at] = (h2 >> np.uint64(32)).astype(np.uint32)
        for c in ("shard", "offset", "n_tokens"):
            records[c][at] = rows[c].to_numpy()
        bucket = int(rows["bucket"].iloc[0])
        name, file = files.create(index_path, f"bucket-{bucket:06d}")
        with file:
            file.write(hashed.to_bytes() + records.tobytes())
        return pd.DataFrame({"bucket": [bucket], "index_file": [name]})

    hashed = _with_hashes(table, buckets).select("bucket", "h1", "h2", "shard", "offset", "n_tokens")
    hashed.groupBy("bucket").applyInPandas(build, "bucket int, index_file string").write.parquet(f"{path}/buckets")


def find(store: TokenShards, keys: DataFrame) -> DataFrame:
    """Shard, offset and n_tokens from the index for each row of ``keys`` (key, copy); keys it lacks are left out.

    A key that was never indexed passes for another with a chance of one in 2**32.
    """
    index_path = f"{store.path}/index"

    def look_up(rows: pa.Table) -> pa.Table:  # pandas would round large keys beside a null one
        with files.read(index_path, rows["index_file"][0].as_py()) as file:
            data = file.read()
        hashed, length = PerfectHash.from_bytes(data)
        records = np.frombuffer(data, RECORD, -1, length)
        h1, h2 = (rows[c].to_numpy().view(np.uint64) for c in ("h1", "h2"))
        at = hashed.slots(h1, h2)
        found = (at >= 0) & (records["fingerprint"][at] == (h2 >> np.uint64(32)).astype(np.uint32))
        hits = records[at[found]]
        out = rows.select(["key", "copy"]).filter(pa.array(found))
        for c, kind in (("shard", np.int32), ("offset", np.int64), ("n_tokens", np.int64)):
            out = out.append_column(c, pa.array(hits[c].astype(kind)))
        return out

    kind = keys.schema["key"].dataType.simpleString()
    buckets = keys.sparkSession.read.parquet(f"{store.path}/buckets")
    # asked keys of a bucket are split too, so that many questions for one key don't meet in one task
    asked = _with_hashes(keys.select("key", "copy"), store.buckets).join(buckets, "bucket")
    schema = f"key {kind}, copy long, shard int, offset long, n_tokens long"
    return asked.groupBy("bucket", F.pmod(F.xxhash64("h2"), F.lit(4))).applyInArrow(look_up, schema)


def read_ids(store: TokenShards, places: DataFrame, ids: bool = False) -> DataFrame:
    """Read the documents at ``places`` (the columns of ``find``) from the shards.

    Adds ``start``, the number of ids of all documents before this one, and ``ids_crc32``,
    the checksum of the ids as little-endian unsigned 32-bit integers; with ``ids`` also
    the ids themselves.
    """
    ids_path, width = f"{store.path}/ids", store.bytes_per_id
    kept = ["key", "copy", "shard", "n_tokens", "start"]
    start = (F.col("shard_start") + F.col("offset") / width).cast("long").alias("start")
    placed = places.join(F.broadcast(store.shards(places.sparkSession)), "shard").select("key", "copy", "shard", "n_tokens", start, "offset", "file")

    def read(batches):
        name, file = None, None
        for batch in batches:
            sums, found = [], []
            for f, offset, n in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                if f != name:
                    if file is not None:
                        file.close()
                    name, file = f, files.read(ids_path, f)
                file.seek(offset)
                values = np.frombuffer(file.read(n * width), f"<u{width}")
                sums.append(zlib.crc32(values.astype("<u4").tobytes()))
                if ids:
                    found.append(values.astype(np.int32))
            columns = [*(batch.column(c) for c in kept), pa.array(sums, pa.int64())]
            if ids:
                columns.append(pa.array(found, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [*kept, "ids_crc32", "ids"][: len(columns)])
        if file is not None:
            file.close()

    kind = places.schema["key"].dataType.simpleString()
    schema = f"key {kind}, copy long, shard int, n_tokens long, start long, ids_crc32 long" + ", ids array<int>" * ids
    order = [F.col("shard"), F.col("start")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, schema)


def tokenize_documents(spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token shards under ``path`` and report each document as the files give it back.

    Columns: doc_id, start, n_tokens, ids_crc32, shard.  Every document is looked up by its
    key through the index.
    """
    store = write_token_shards(docs, path, tokenizer_file, end_id)
    found = read_ids(store, find(store, store.documents(spark)))
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32", "shard")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token shards of all documents, with the tokenizer file of ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return tokenize_documents(spark, docs, scratch_path(spark, "token-shards"), tokenizer_file)
