"""Token alignment, web archives and whitening against plain versions, on small tables with odd rows.

All texts, pages and vectors here are made up for the tests.
"""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtables.llm import token_alignment, web_archive, whitening

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "a", "a tale of two tokenizers", " leading", "trailing  ", "two  spaces", "line\nline\r\n", "naïve café — ½ ﬁ", "日本語のテキスト", "😀 emoji 👩‍👩‍👧",
    "<|endoftext|> and </s> are text", "a ▁ mark", "a tale of two tokenizers", "nul \x00 byte", "word " * 3000, "x" * 5000,
]


# ---------------------------------------------------------------- token alignment


def plain_alignment(text, a, b):
    """Token by token: (A ids, B ids, links as id pairs, groups), or None."""
    whole = b" " + text.encode()
    sides = [(v.encode([text])[0], v.tokens) for v in (a, b)]
    if not text or any(b"".join(tokens[i] for i in ids) != whole for ids, tokens in sides):
        return None
    spans = []
    for ids, tokens in sides:
        ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    shared = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
    groups = [tuple([i for s, e, i in side if low < e <= high] for side in spans) for low, high in zip([0, *shared], shared)]
    return [i for *_, i in spans[0]], [i for *_, i in spans[1]], links, groups


@pytest.fixture(scope="module")
def vocabularies():
    return token_alignment.byte_level(FILES[0]), token_alignment.sentence_pieces(FILES[1])


def test_alignment_equals_comparing_all_tokens(spark, vocabularies):
    texts = [t if t is None else t[:3000] for t in TEXTS]
    docs = spark.createDataFrame([(None if i == 4 else i % 15, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, row int")
    aligned = token_alignment.staged(token_alignment.align_documents(docs.repartition(3), *FILES), "alignments")
    counts = token_alignment.count_links(aligned, len(vocabularies[1].tokens))
    found = token_alignment.score_documents(aligned, counts).collect()

    plain = [plain_alignment(t or "", *vocabularies) for t in texts]
    held = Counter(link for p in plain if p for link in set(p[2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = []
    for i, p in enumerate(plain):
        key = None if i == 4 else i % 15
        if p is None:
            expected.append((key, 0, 0, 0, 0, "", 0, 0))
            continue
        groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in p[3])
        expected.append((key, len(p[0]), len(p[1]), len(p[3]), len(p[2]), groups, sum(held[link] == best[link[0]] for link in p[2]), sum(held[link] for link in p[2])))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sum(p is None for p in plain) < len(plain) / 2
    assert token_alignment.align_documents(docs.limit(0), *FILES).count() == 0


@settings(deadline=None, max_examples=200)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_pieces_of_any_size_give_the_same_links(a, b, step):
    a, b = (np.array(sorted(side | {61})) for side in (a, b))
    left, right, shut = token_alignment.overlaps(a, b, step)
    starts = [np.concatenate([[0], side[:-1]]) for side in (a, b)]
    plain = {(i, j) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < b[j] and starts[1][j] < a[i]}
    assert sorted(zip(left.tolist(), right.tolist())) == sorted(plain)
    assert a[left[shut]].tolist() == sorted(set(a) & set(b))


def test_words_are_encoded_as_in_their_texts(vocabularies):
    encoder = token_alignment.PairEncoder(*vocabularies)
    texts = [t for t in TEXTS if t]
    assert all(v.by_word for v in vocabularies)
    assert encoder.encode(texts) == encoder.encode(texts) == list(encoder._plain(texts))


# ---------------------------------------------------------------- web archives

PAGES = "page_id long, url string, html string, seen timestamp, address string, repeated int"


def page_rows(n=60):
    rows = [(i, f"https://www.{'abc'[i % 3]}.example.com/{i % 5}?q={i % 2}#top", f"<p>{i % 40}", None if i % 9 == 0 else f"2024-03-{1 + i % 28:02d} 10:00:00", "own", 3) for i in range(n)]
    rows += [(100, None, None, None, None, None), (101, "", "", None, None, None), (102, "no address\r\nWARC-Type: fake", "ü" * 70_000, "1999-12-31 23:59:59", None, None)]
    return [*rows, (None, "http://x", "<p>null", None, None, None), (None, "http://x", "<p>1", None, None, None), (7, "http://again/", "<p>other", None, None, None), rows[59]]


def test_archive_gives_every_page_back(spark, tmp_path):
    rows = page_rows()
    pages = spark.createDataFrame([(*r[:3], None, *r[4:]) for r in rows], PAGES).repartition(5)
    path = str(tmp_path / "archive")
    web_archive.write_archive(pages, path)
    found = web_archive.read_records(web_archive.capture_history(spark, path), path, payload=True).collect()
    last = {}
    for key, _, html, *_ in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if key is None else key)
    expected = []
    for key, _, html, *_ in rows:
        body, original = (html or "").encode(), last[html or ""]
        first = key == original or key is None and original == -1
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((None if key is None else str(key), "response" if first else "revisit", len(body), digest, None if first else str(original), body if first else None))
    assert sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found), key=repr) == sorted(expected, key=repr)
    assert {r["refers_to"] for r in found} > {None, "101"}


def test_history_is_in_order_over_many_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_BYTES", 300)
    merge = web_archive.merge_runs
    monkeypatch.setattr(web_archive, "merge_runs", lambda blocks, path: merge(blocks, path, fan_in=3, range_lines=20))
    rows = page_rows(300)
    pages = spark.createDataFrame(rows, PAGES.replace("seen timestamp", "seen string")).repartition(13)
    path = str(tmp_path / "archive")
    web_archive.write_archive(pages, path, captured="seen")
    parts = sorted((tmp_path / "archive" / "index").glob("part-*"))
    lines = [line for part in parts for line in part.read_bytes().splitlines()]
    assert len(lines) == len(rows)
    assert lines == sorted(lines)
    assert sum(part.stat().st_size > 0 for part in parts) > 5
    history = web_archive.capture_history(spark, path)
    one = [r["captured"] for r in history.where("address = 'com,example,a)/0?q=0'").orderBy("captured").collect()]
    assert one == sorted(one)
    assert one[0].startswith("202403")
    assert history.where("captured = '19991231235959'").count() == 1


def test_empty_archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame([], PAGES), path)
    assert web_archive.read_records(web_archive.capture_history(spark, path), path).count() == 0


@given(st.lists(st.lists(st.binary(max_size=3).filter(lambda b: b < b"\xff")), max_size=9))
def test_loser_tree_merges_like_sorting(runs):
    assert list(web_archive.merge_sorted([iter(sorted(r)) for r in runs])) == sorted(b for r in runs for b in r)


# ---------------------------------------------------------------- whitening


def plain_whitening(x, components):
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    return centred @ vectors[:, ::-1][:, :components] / np.sqrt(values[::-1][:components]), values[::-1]


@pytest.mark.parametrize("size", [5, 90])
def test_whitening_equals_a_full_decomposition(spark, tmp_path, size):
    rng = np.random.default_rng(size)
    x = np.round(rng.normal(size=(400, size)) * np.linspace(60, 20, size)).astype(int) + 1_000_000
    spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>").repartition(4).write.parquet(str(tmp_path / "x"))
    vectors = spark.read.parquet(str(tmp_path / "x"))
    fitted = whitening.fit(vectors, 12)
    expected, values = plain_whitening(x - 1_000_000, 12)
    found = fitted.project(x)
    assert found.shape == (400, min(size, 12))
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.allclose(fitted.variances / fitted.total_variance, (values / values.sum())[:12], rtol=1e-10)
    assert fitted.identity_error < 1e-10
    rows = vectors.select("x", fitted.transform("x").alias("y")).collect()
    assert np.allclose([r["y"] for r in rows], fitted.project(np.array([r["x"] for r in rows])))


def test_vectors_that_cannot_count(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    # all good vectors lie on a line, so there is one component
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)] + [(20, None), (21, []), (22, [1.0, None, 2.0]), (23, [nan, 1.0, 1.0]), (24, [1.0, -inf, 1.0]), (25, [1.0]), (3, [3.0, 6.0, 5.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.vector_components(spark, str(tmp_path)).collect()
    assert sorted(r["vec_id"] for r in found) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert {(r["component"], r["n"], round(r["explained"], 9)) for r in found} == {(1, 10, 1.0)}
    x = np.floor(64 * np.array([r[1] for r in rows[:9]] + [rows[-1][1]])).astype(int) + 1_000_000
    deviations = ((10 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted(r["deviation"] for r in found) == sorted(deviations)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.vector_components(spark, str(tmp_path)).collect() == []
