"""Language of each text: first its family, then one-versus-one linear classifiers within the family."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import text as T
from streamtables.llm.workers import share
from streamtables.sources.tables import table_path

#: Families of common languages by ISO 639-1 code; a code that isn't here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "malayo-polynesian": "id jv mg ms su tl",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: Texts of each language that the classifiers are trained on, about; they are gathered on the driver.
TEXTS_PER_LANGUAGE = 400
FEATURES = 1 << 13
UNKNOWN = "und"

#: Letters in lower case; ASCII marks, digits and white space are all a space.
_LETTERS = np.array([c if chr(c).isalpha() or c >= 128 else 32 for c in T.LOWER], np.uint8)


def features(part: T.Slice) -> np.ndarray:
    """A row of unit length for each text: square roots of the shares of its hashed byte pairs and triples."""
    out = np.zeros((len(part), FEATURES), np.float32)
    data = _LETTERS[part.data].astype(np.uint32)
    if len(data) > 2:
        row = np.repeat(np.arange(len(part)) * FEATURES, np.diff(part.offsets))
        pair = data[:-1] << np.uint32(8) | data[1:]
        triple = pair[:-1] << np.uint32(8) | data[2:]
        counts = np.zeros(out.size)
        for grams, n in ((pair, 2), (triple, 3)):
            own = (row[: len(grams)] == row[n - 1 :]) & (grams & np.uint32(0xFFFF) != 0x2020)
            hashed = (grams * np.uint32(0x9E3779B1) + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - 13)
            counts += np.bincount(row[: len(grams)][own] + hashed[own], minlength=out.size)
        out = np.sqrt(counts.reshape(out.shape)).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 20, c: float = 10.0) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate ascent on its dual; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    # both sides weigh the same, however many texts they have
    most = np.where(positive, c * len(y) / (2 * max(1, positive.sum())), c * len(y) / (2 * max(1, (~positive).sum())))
    alpha, w, norm = np.zeros(len(y)), np.zeros(x.shape[1]), (x * x).sum(1)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ w) - 1) / norm[i], 0), most[i])
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w.astype(np.float32)


@dataclass
class LanguageModel:
    """Families with their classifiers, and for each family the ones between two of its languages."""

    families: list[str]
    family_weights: np.ndarray  # one column a family
    languages: dict[str, list[str]]
    pair_weights: dict[str, np.ndarray]  # one column for each two languages of a family, in order

    @classmethod
    def train(cls, texts: list[str], langs: list[str]) -> LanguageModel:
        """Learn from texts of known language; no text at all is allowed."""
        parts = list(T.slices(pa.array(texts, pa.string())))
        x = np.vstack([features(p) for p in parts]) if parts else np.zeros((0, FEATURES), np.float32)
        lang = np.array(langs, object)
        family = np.array([FAMILY_OF.get(code, code) for code in langs], object)
        families = sorted(set(family))
        languages = {f: sorted(set(lang[family == f])) for f in families}
        column = lambda ws: np.stack(ws, axis=1) if ws else np.zeros((FEATURES + 1, 0), np.float32)
        pairs = {}
        for f, own in languages.items():
            both = [(np.isin(lang, (a, b)), a) for a, b in combinations(own, 2)]
            pairs[f] = column([train_svm(x[rows], lang[rows] == a) for rows, a in both])
        return cls(families, column([train_svm(x, family == f) for f in families] if len(families) > 1 else []), languages, pairs)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of features."""
        lang, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if not self.families:
            return lang, score
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -9, 9)))
        margins = x @ self.family_weights[:-1] + self.family_weights[-1] if len(self.families) > 1 else np.ones((len(x), 1))
        best = margins.argmax(1)
        for i, f in enumerate(self.families):
            rows, own = np.flatnonzero(best == i), self.languages[f]
            m = x[rows] @ self.pair_weights[f][:-1] + self.pair_weights[f][-1]
            votes, least = np.zeros((len(rows), len(own))), np.ones((len(rows), len(own)))
            for k, (a, b) in enumerate(combinations(range(len(own)), 2)):
                for side, margin in ((a, m[:, k]), (b, -m[:, k])):
                    votes[:, side] += (margin > 0) + 1e-3 * np.tanh(margin)  # margins settle equal votes
                    least[:, side] = np.minimum(least[:, side], sure(margin))
            winner = votes.argmax(1)
            lang[rows] = np.array(own, object)[winner]
            score[rows] = least[np.arange(len(rows)), winner] * sure(margins[rows, i])
        return lang, score


def sample_texts(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id") -> tuple[list[str], list[str]]:
    """About ``TEXTS_PER_LANGUAGE`` whole texts of every language, picked by the hash of key and text, and never twice as many."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share_of = {r[0]: TEXTS_PER_LANGUAGE / r[1] for r in known.groupBy(lang).count().collect()}
    if not share_of:
        return [], []
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 11) / float(1 << 53)
    rates = F.create_map(*[F.lit(v) for kv in share_of.items() for v in kv])
    rows = known.where(place < rates[F.col(lang)]).select(text, lang).orderBy(F.xxhash64(F.col(key), F.col(text)), text)
    rows = rows.limit(2 * TEXTS_PER_LANGUAGE * len(share_of)).collect()
    return [r[0] for r in rows], [r[1] for r in rows]


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """The ``keep`` columns of every document with ``lang_pred`` and ``score``; ``und`` where the text has no letter."""
    spark = docs.sparkSession
    share(spark)
    sent = spark.sparkContext.broadcast(model)
    kept = docs.select(*(keep or [F.col("doc_id")])).schema
    rows = docs.select(*(keep or [F.col("doc_id")]), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("_text"))

    names = [*kept.names, "lang_pred", "score"]

    def predict(batches):
        for batch in batches:
            column, langs, scores = batch.column(batch.num_columns - 1), [], []
            for part in T.slices(column):
                lang, score = sent.value.predict(features(part))
                langs.append(lang)
                scores.append(score)
            none = column.is_null().to_numpy(zero_copy_only=False)
            lang = np.where(none, UNKNOWN, np.concatenate(langs)) if langs else []
            score = np.where(none, 0.0, np.concatenate(scores)) if scores else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(score, pa.float64())], names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return rows.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a known one.

    ``held_out`` marks the third that took no part in training, so accuracy can be read off it.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = LanguageModel.train(*sample_texts(docs.where(~held_out)))
    return predict_language(docs, model, keep=[F.col("doc_id"), held_out.alias("held_out")]).select("doc_id", "held_out", "lang_pred", "score")
