"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes, so their token ends are two sorted lists.  Merging these
lists walks a path from (0, 0) to (all of A, all of B).  Binary searches along evenly spaced
diagonals find where the path crosses them, which cuts the merge into pieces of equal work,
whatever the lengths of the texts.  Every piece finds its own overlaps without the others;
groups of tokens that begin in one piece and end in a later one are put together at the end.

How many documents link two ids tells good partners from chance ones; see ``count_links``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtables.llm import files
from streamtables.llm.workers import share
from streamtables.session import scratch_path
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

#: Token ends that one piece merges.
PIECE_ENDS = 1 << 16
#: Characters that are aligned together, and at most kept as words with known ids (a longer text goes alone).
CHUNK_CHARS, KEPT_CHARS = 1 << 20, 1 << 23


@dataclass
class Vocabulary:
    """A tokenizer: the bytes of each id, and the ids of texts that begin with a space which isn't given."""

    tokens: list[bytes]
    encode: Callable[[list[str]], list[list[int]]]
    #: No token goes on past a space that follows another character, so parts between such spaces can be encoded apart.
    by_word: bool


def _ends_at_spaces(tokens: list[bytes]) -> bool:
    return not any(re.search(r"\S ", t.decode(errors="ignore")) for t in tokens)


def byte_level(tokenizer_file: str) -> Vocabulary:
    """A byte-level BPE file of the tokenizers library; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    # printable Latin-1 characters stand for their own byte, the ones from 256 on for all other bytes in turn
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    tokens = [bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode() for name in names]
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]
    return Vocabulary(tokens, encode, _ends_at_spaces(tokens))


def sentence_pieces(model_file: str) -> Vocabulary:
    """A sentencepiece model, which puts the space before a text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Vocabulary(tokens, lambda texts: model.encode(texts, num_threads=1), _ends_at_spaces(tokens))


class PairEncoder:
    """Ids of texts under two vocabularies, with those of the words met so far kept."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = (a, b)
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.kept = 0

    def _plain(self, texts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        """Ids under A and B, or None where the tokens of one aren't the text's own bytes."""
        for text, *ids in zip(texts, *(v.encode(texts) for v in self.sides), strict=True):
            whole = b" " + text.encode()
            same = all(b"".join(map(v.tokens.__getitem__, i)) == whole for v, i in zip(self.sides, ids, strict=True))
            yield tuple(np.array(i, np.int32).tobytes() for i in ids) if same else None

    def _learn(self, words: set[str]) -> None:
        if self.kept > KEPT_CHARS:  # the words of one batch are mostly frequent ones
            self.words = tuple({w: known[w] for w in words & known.keys()} for known in self.words)
            self.kept = sum(map(len, self.words[0]))
        new = [w for w in words - self.words[0].keys() if w and not w[-1].isspace()]
        for word, ids in zip(new, self._plain(new), strict=True):
            if ids is not None:
                self.kept += len(word)
                self.words[0][word], self.words[1][word] = ids

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """For each text its ids under A and B as int32 bytes; None if it is empty or changed by a tokenizer."""
        if not all(v.by_word for v in self.sides):
            return [ids if text else None for text, ids in zip(texts, self._plain(texts), strict=True)]
        parts = [t.split(" ") for t in texts]
        self._learn(set().union(*parts))
        out = []
        for text, part in zip(texts, parts, strict=True):
            try:
                out.append(tuple(b"".join(map(known.__getitem__, part)) for known in self.words) if text else None)
            except KeyError:  # white space beside a space, or a word that a tokenizer changes
                out.append(next(self._plain([text])))
        return out


@cache
def pair_encoder(tokenizer_file: str, model_file: str) -> PairEncoder:
    """One for each pair of files and Python worker, so that later tasks know the words of earlier ones."""
    return PairEncoder(byte_level(tokenizer_file), sentence_pieces(model_file))


def diagonal_crossings(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many ends of ``a`` the merge has taken after 0, step, 2 * step, ... and all ends; of equal ends, A's goes first."""
    taken = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(0, taken - len(b)), np.minimum(taken, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        i, j = np.minimum(middle, len(a) - 1), np.clip(taken - middle - 1, 0, len(b) - 1)
        before = a[i] <= b[j]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and group ends of two sorted lists of token ends whose last ends are equal.

    Returns the A token and the B token of every link, and those links' numbers after which
    both tokens end.  Two tokens overlap in one stretch of bytes, and that stretch ends where one
    of them does: so each different end is one link.
    """
    left, right, shut = [], [], []
    crossings = diagonal_crossings(a, b, step).tolist()
    ends = [*range(0, len(a) + len(b), step), len(a) + len(b)]
    for (i0, i1), (d0, d1) in zip(zip(crossings, crossings[1:]), zip(ends, ends[1:]), strict=True):
        j0, j1 = d0 - i0, d1 - i1
        own_a, own_b = a[i0:i1], b[j0:j1]
        beside_a = j0 + np.searchsorted(own_b, own_a)
        beside_b = i0 + np.searchsorted(own_a, own_b)
        # an end that both have is A's link; where a diagonal parts the two, A's lies in the piece before
        single = a[np.minimum(beside_b, len(a) - 1)] != own_b
        if j0 < j1 and i0 and a[i0 - 1] == b[j0]:
            single[0] = False
        left += [np.arange(i0, i1), beside_b[single]]
        right += [beside_a, np.arange(j0, j1)[single]]
        shut += [b[beside_a] == own_a, np.zeros(int(single.sum()), bool)]
    if not left:
        return (np.zeros(0, np.int64),) * 3
    return np.concatenate(left), np.concatenate(right), np.flatnonzero(np.concatenate(shut))


class _Numbers:
    """Ids as decimal text, each with the mark that follows it, as fixed-width bytes padded with zeros."""

    def __init__(self, size: int, last: str):
        self.size = size
        self.text = np.array([f"{i}{mark}" for mark in (",", last) for i in range(size)], "S")
        self.length = np.char.str_len(self.text)


class Aligner:
    """Aligns batches of texts; ``pairs`` of ids are numbered a * (size of B) + b."""

    def __init__(self, encoder: PairEncoder, step: int = PIECE_ENDS):
        self.encoder, self.step = encoder, step
        self.lengths = [np.array([len(t) for t in v.tokens]) for v in encoder.sides]
        self.numbers = [_Numbers(len(v.tokens), mark) for v, mark in zip(encoder.sides, "|;", strict=True)]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """n_a, n_b, n_groups, n_links, groups as bytes, pairs and how often each is linked, for every text."""
        encoded = self.encoder.encode(texts)
        held = [e for e in encoded if e is not None]
        ids = [np.frombuffer(b"".join(side), np.int32) for side in zip(*held, strict=True)] if held else []
        found = self._aligned(ids, [[len(e[s]) // 4 for e in held] for s in (0, 1)]) if held else iter(())
        nothing = (0, 0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64))
        for e in encoded:
            yield nothing if e is None else next(found)

    def _aligned(self, ids: list[np.ndarray], counts: list[list[int]]) -> Iterator[tuple]:
        # texts one after another: each ends where both tokenizers have an end
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids, strict=True)]
        left, right, shut = overlaps(*ends, self.step)
        first = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
        text_of = np.repeat(np.arange(len(counts[0])), counts[0])

        # groups in order: A's tokens of one, then B's, then the next group
        group_ends = [left[shut] + 1, right[shut] + 1]
        places, lasts = [], []
        for own, other, begun in ((0, 1, 0), (1, 0, 1)):
            last = np.zeros(len(ids[own]), bool)
            last[group_ends[own] - 1] = True
            group = np.cumsum(last) - last
            passed = np.concatenate([[0], group_ends[other]])[group + begun]
            places.append(np.arange(len(last)) + passed)
            lasts.append(last)
        total, width = len(ids[0]) + len(ids[1]), max(n.text.itemsize for n in self.numbers)
        items, sizes = np.zeros(total, f"S{width}"), np.zeros(total, np.int64)
        for n, i, last, at in zip(self.numbers, ids, lasts, places, strict=True):
            number = i + n.size * last
            items[at], sizes[at] = n.text[number], n.length[number]
        flat = items.view(np.uint8)
        flat = flat[flat != 0]
        edges = np.concatenate([[0], np.cumsum(sizes)])[first[0] + first[1]]

        size_b = self.numbers[1].size
        span = self.numbers[0].size * size_b
        link_text = text_of[left]
        keys, times = np.unique(link_text * span + ids[0][left].astype(np.int64) * size_b + ids[1][right], return_counts=True)
        key_edges = np.searchsorted(keys, np.arange(len(counts[0]) + 1) * span)
        links = np.bincount(link_text, minlength=len(counts[0]))
        groups = np.bincount(text_of[left[shut]], minlength=len(counts[0]))
        for t in range(len(counts[0])):
            of_text = slice(key_edges[t], key_edges[t + 1])
            yield counts[0][t], counts[1][t], int(groups[t]), int(links[t]), flat[edges[t] : edges[t + 1] - 1].tobytes(), keys[of_text] - t * span, times[of_text]


def align_documents(docs: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """The alignment of every text under a byte-level BPE file (A) and a sentencepiece model (B).

    Columns: the key, n_a, n_b, n_groups, n_links; ``groups``, the ids of each smallest run of
    bytes that both cut off, as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256 in hex;
    ``pairs`` and ``times``, the linked pairs of ids (numbered a * size of B + b) and how often
    each occurs.  A text that is null or empty, or whose bytes a tokenizer changes, has zeros and
    empty values.  ``row`` numbers the rows, whatever their keys, and is fixed once the result is
    written.  Both files must be readable on every executor.
    """
    share(docs.sparkSession)

    def align(batches):
        aligner = Aligner(pair_encoder(tokenizer_file, model_file))
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            begin = 0
            while begin < len(texts):
                end, chars = begin + 1, len(texts[begin])
                while end < len(texts) and chars + len(texts[end]) <= CHUNK_CHARS:
                    chars += len(texts[end])
                    end += 1
                *counts, groups, pairs, times = zip(*aligner.align(texts[begin:end]), strict=True)
                groups = [sha256(g).hexdigest() if g and digest else g.decode() for g in groups]
                edges = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(v), kind)) for v, kind in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays([keys.slice(begin, end - begin), *(pa.array(c, pa.int64()) for c in counts), pa.array(groups), *lists], names)
                begin = end

    names = [key, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return docs.select(key, F.col(text).cast("string")).mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id())


def count_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """part, pair, ``documents`` that hold the pair linked, and whether no other partner of its A id has more (``best``).

    ``aligned`` is a written table.  A part is what one task wrote of it; a pair has a row for each
    part it occurs in, so what is shuffled grows with the parts' vocabularies and not with their links.
    """
    part = F.shiftrightunsigned("row", 33).alias("part")
    held = staged(aligned.select(part, F.explode("pairs").alias("pair")).groupBy("part", "pair").agg(F.count("*").alias("documents")), "links-by-part")
    pairs = held.groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    return held.select("part", "pair").join(pairs.select("pair", "documents", (F.col("documents") == most).alias("best")), "pair")


def score_documents(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` (a written table) without its lists, with ``n_best`` and ``count_sum``.

    These are the number of links to a best partner, and the sum of ``documents`` over all links.
    The counts of each part are written to a file of their own, and the texts of the part are
    scored with it where they lie.
    """
    path = scratch_path(aligned.sparkSession, "link-counts")

    def write(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pair")
        name, file = files.create(path, f"part-{rows['part'][0].as_py():08d}")
        with file:
            file.write(np.stack([rows[c].to_numpy().astype(np.int64) for c in ("pair", "documents", "best")]).tobytes())
        return pa.table({"_part": rows["part"][:1], "file": [name]})

    def score(batches):
        name, known = None, None
        for batch in batches:
            names = batch.column("file")
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            pairs, times = batch.column("pairs"), batch.column("times")
            edges = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
            pairs, times = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            for found in names.unique().drop_null().to_pylist():
                if found != name:
                    with files.read(path, found) as file:
                        name, known = found, np.frombuffer(file.read(), np.int64).reshape(3, -1)
                rows = np.flatnonzero(np.asarray(names.to_pylist(), object) == found)
                first, last = edges[rows[0]], edges[rows[-1] + 1]
                at = np.minimum(np.searchsorted(known[0], pairs[first:last]), known.shape[1] - 1)
                for total, values in zip(sums, (known[2], known[1]), strict=True):
                    passed = np.concatenate([[0], np.cumsum(values[at] * times[first:last])])
                    total[rows] = passed[edges[rows + 1] - first] - passed[edges[rows] - first]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    written = staged(counts.groupBy("part").applyInArrow(write, "_part long, file string"), "link-count-files")
    kept = [c for c in aligned.columns if c not in ("row", "pairs", "times")]
    schema = StructType([*aligned.select(*kept).schema, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    joined = aligned.join(written, F.shiftrightunsigned("row", 33) == F.col("_part"), "left")
    return joined.select(*kept, "pairs", "times", "file").mapInArrow(score, schema)


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of every document under two public tokenizers match, with files of ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    aligned = staged(align_documents(docs, *tokenizers, digest=True), "alignments")
    counts = count_links(aligned, len(sentence_pieces(tokenizers[1]).tokens))
    return score_documents(aligned, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
