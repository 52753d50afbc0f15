"""Find test items that leaked into training texts: BM25 search with block-max bounds, then overlap.

The test items are indexed; every training passage is a query.  An item's score is divided by
the score it gets from itself, so a threshold means the same for each.  Items lie in blocks, and
for each word a block keeps the most that it adds to any of its items.  A block whose sum of
these for a passage stays under the threshold is skipped; only the others are scored.  What
scores high enough must also share the question's and the answer's word sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import text as T
from streamtables.llm.workers import share
from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
LEAST_SCORE = 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
#: Items of one index, which is broadcast; more items are searched index by index.
INDEX_ITEMS = 20_000

#: Words are runs of letters and digits; marks around them don't matter, whatever their alphabet.
_MARKS = r"[\p{P}\p{S}]+"
_CLASSES = np.where(T.WORDS_AND_MARKS == T.WORD, T.WORD, T.SPACE).astype(np.uint8)


def _hashed(texts: pa.Array):
    """The first row, word hashes and bounds of every slice of the texts in lower case."""
    for part in T.slices(pc.replace_substring_regex(pc.utf8_lower(texts), _MARKS, " ")):
        yield part.first, *T.tokens(part, _CLASSES)


def _words(texts: list[str]) -> list[np.ndarray]:
    """Word hashes of every text."""
    return [w for _, h, bounds in _hashed(pa.array(texts, pa.string())) for w in np.split(h, bounds[1:-1])]


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n words."""
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n if len(out) else 0):
        out = T.mix(out * np.uint64(31) + words[i : len(out) + i])
    return out


def shingles(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Length of the runs that stand for a text, and their hashes: all its words if they are few."""
    n = min(SHINGLE_WORDS, len(words))
    return n, runs(words, n) if n else words


def _overlap(part: tuple[int, np.ndarray], words: np.ndarray) -> float:
    n, hashes = part
    return float(np.isin(hashes, runs(words, n)).mean()) if n else 1.0


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of start, start + 1, ... for each start and count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@dataclass
class ItemIndex:
    """Inverted index of test items with block maxima; shares are parts of an item's own score."""

    ids: np.ndarray
    parts: list[tuple]  # shingles of question and answer
    terms: np.ndarray  # sorted word hashes
    item_terms: list[np.ndarray]
    item_shares: list[np.ndarray]
    first: np.ndarray  # where each term's blocks begin
    blocks: np.ndarray
    most: np.ndarray
    slack: np.ndarray  # what words that aren't listed may add in each block
    longest: int

    @classmethod
    def build(cls, ids: list, questions: list[str], answers: list[str]) -> ItemIndex:
        asked, told = _words(questions), _words(answers)
        words = [np.concatenate(qa) for qa in zip(asked, told, strict=True)]
        terms, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
        lengths = np.array([len(w) for w in words])
        own = [np.unique(p, return_counts=True) for p in np.split(places, np.cumsum(lengths)[:-1])] if len(words) else []
        found_in = np.bincount(np.concatenate([np.zeros(0, np.int64), *(t for t, _ in own)]), minlength=len(terms))
        idf = np.log1p((len(words) - found_in + 0.5) / (found_in + 0.5))
        shares, postings = [], []
        slack = np.zeros(-(-len(words) // BLOCK_ITEMS))
        for i, (t, n) in enumerate(own):
            score = idf[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[i] / max(1, lengths.mean())))
            score = score / max(score.sum(), 1e-12)
            shares.append(score)
            # the most common words are not listed, as far as the rest can still show a match
            order = np.argsort(-found_in[t], kind="stable")
            left_out = np.cumsum(score[order]) <= LEAST_SCORE / 2
            slack[i // BLOCK_ITEMS] = max(slack[i // BLOCK_ITEMS], score[order][left_out].sum())
            listed = order[~left_out]
            postings.append(np.stack([t[listed], np.full(len(listed), i // BLOCK_ITEMS), score[listed]]))
        term, block, score = np.concatenate([np.zeros((3, 0)), *postings], axis=1)
        pairs, at = np.unique(np.stack([term, block]).astype(np.int64), axis=1, return_inverse=True)
        most = np.zeros(pairs.shape[1])
        np.maximum.at(most, at.ravel(), score)
        first = np.searchsorted(pairs[0], np.arange(len(terms) + 1))
        parts = [(shingles(q), shingles(a)) for q, a in zip(asked, told, strict=True)]
        return cls(np.array(ids), parts, terms, [t for t, _ in own], shares, first, pairs[1], most, slack, int(max([1, *lengths])))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) for every leak in a slice of texts.

        Passages are twice as long as the longest item and overlap by half, so that each
        item in a text lies in one of them as a whole.
        """
        if not len(self.terms) or not len(words):
            return []
        term = np.searchsorted(self.terms, words)
        term[term == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[term] == words)
        text = np.searchsorted(bounds, known, "right") - 1
        halves = -(-np.diff(bounds) // self.longest)
        first_half = np.concatenate([[0], np.cumsum(halves)])
        half = first_half[text] + (known - bounds[text]) // self.longest
        # each half is part of the passage that it begins and of the one that it ends
        passage = np.concatenate([half, half[half > first_half[text]] - 1])
        terms = term[known]
        terms = np.concatenate([terms, terms[half > first_half[text]]])
        listed = np.diff(self.first)[terms] > 0
        pairs = np.unique(passage[listed] * len(self.terms) + terms[listed])
        passage, terms = pairs // len(self.terms), pairs % len(self.terms)
        counts = np.diff(self.first)[terms]
        posting = _ranges(self.first[terms], counts)
        cell, at = np.unique(np.repeat(passage, counts) * len(self.slack) + self.blocks[posting], return_inverse=True)
        bound = np.bincount(at, self.most[posting], minlength=len(cell)) + self.slack[cell % len(self.slack)]
        best: dict[tuple[int, int], tuple] = {}
        for c in cell[bound >= LEAST_SCORE].tolist():
            passage, block = divmod(c, len(self.slack))
            t = int(np.searchsorted(first_half, passage, "right")) - 1
            begin = int(bounds[t]) + (passage - int(first_half[t])) * self.longest
            own = slice(begin, min(begin + 2 * self.longest, int(bounds[t + 1])))
            there = np.zeros(len(self.terms), bool)
            there[term[own][self.terms[term[own]] == words[own]]] = True
            for i in range(block * BLOCK_ITEMS, min(len(self.ids), (block + 1) * BLOCK_ITEMS)):
                score = float(self.item_shares[i][there[self.item_terms[i]]].sum())
                if score < LEAST_SCORE:
                    continue
                overlaps = [_overlap(part, words[own]) for part in self.parts[i]]
                if min(overlaps) >= LEAST_OVERLAP:
                    best[t, i] = max(best.get((t, i), ()), (score, *overlaps))
        return [(t, i, *found) for (t, i), found in best.items()]


def _indexes(items: DataFrame):
    """The items' indexes, one after another, each of a bounded number of items."""
    last = None
    while True:
        rest = items if last is None else items.where(F.col("_no") > last)
        rows = rest.orderBy("_no").limit(INDEX_ITEMS).collect()
        if not rows:
            return
        yield ItemIndex.build([r["item_id"] for r in rows], [r["question"] for r in rows], [r["answer"] for r in rows])
        kinds = items.schema["_no"].dataType
        last = F.struct(*(F.lit(value).cast(kind.dataType).alias(kind.name) for value, kind in zip(rows[-1]["_no"], kinds, strict=True)))
        if len(rows) < INDEX_ITEMS:
            return


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document (doc_id, text) and test item (item_id, question, answer) that it holds.

    Returns doc_id, item_id, score, question_overlap and answer_overlap.  Case, punctuation and
    white space don't matter.  An item without an answer is judged by its question alone, one
    without a word is never found; null texts hold nothing.
    """
    spark = docs.sparkSession
    share(spark)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    names = [f.split()[0] for f in schema.split(", ")]
    numbered = items.where("item_id is not null").groupBy("item_id", "question", "answer").count().withColumn("_no", F.struct("item_id", "question", "answer"))
    found = None
    for index in _indexes(numbered):
        sent = spark.sparkContext.broadcast(index)

        def search(batches, sent=sent):
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                for first, words, bounds in _hashed(batch.column(1)):
                    hits = sent.value.search(words, bounds)
                    if hits:
                        rows = [(doc_ids[first + t], int(sent.value.ids[i]), *more) for t, i, *more in hits]
                        yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(zip(*rows, strict=True))], names)

        hits = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else spark.createDataFrame([], schema)


def questions(benchmark: DataFrame) -> DataFrame:
    """Test items (item_id, text) as item_id, question and answer: the last of several lines is the answer."""
    lines = F.split(F.trim(F.coalesce("text", F.lit(""))), "\n")
    several = F.size(lines) > 1
    question = F.when(several, F.array_join(F.slice(lines, F.lit(1), F.size(lines) - 1), "\n")).otherwise(lines[0])
    return benchmark.select("item_id", question.alias("question"), F.when(several, F.element_at(lines, -1)).otherwise("").alias("answer"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows without a doc_id stay."""
    leaks = find_leaks(docs.select("doc_id", "text"), items).select("doc_id").distinct()
    return docs.join(staged(leaks, "leaks"), "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a test item."""
    docs, benchmark = (spark.read.parquet(table_path(base_dir, name)) for name in ("documents", "benchmark"))
    return find_leaks(docs, questions(benchmark))
