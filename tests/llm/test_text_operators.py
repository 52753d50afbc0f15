"""The text operators against plain versions of what they return, on small tables with odd rows.

All texts, labels and pages here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtables.llm import decontamination, exact_dedup, histogram_shards, html_text, importance_resampling
from streamtables.llm import language_id, line_dedup, simhash, source_mix, token_shards
from streamtables.llm.components import components
from streamtables.llm.page_layouts import training_pages
from streamtables.llm.perfect_hash import PerfectHash
from streamtables.llm.ranking import kth_largest

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard int"
WORDS = ["".join(random.Random(i).choices("abcdeghilmnorstu", k=2 + i % 7)) for i in range(300)]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


SHARED = "This line is in several texts, word for word."
TEXTS = [
    None, "", " \t ", "\n\n", "a", "Ünï  çode text — ok 😀", prose(1, 50), prose(1, 50), prose(1, 50).replace(" ", "\n", 3), prose(2, 20_000),
    f"{prose(3, 30)}\n{SHARED}\n{prose(4, 9)}", f"{SHARED.upper()} \n{SHARED}\nshort\nshort", f"  {SHARED}\t\n{prose(5, 40)}", "<|endoftext|> is text", "x " * 500,
]
#: The last rows repeat a doc_id, the last of all with another text.
ROWS = [(i, t, ["en", None][i % 2], ["b", "a", None][i % 3], "own", 7) for i, t in enumerate(TEXTS)]
ROWS += [(None, prose(6, 30), "en", "a", "own", 7), ROWS[6], ROWS[6], (6, prose(7, 60), "en", "a", "own", 7)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows):
    return sorted(rows, key=repr)


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


# ---------------------------------------------------------------- token shards


def test_token_shards_give_every_document_back(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    found = token_shards.tokenize_documents(spark, docs, str(tmp_path / "shards"), file).collect()
    ids = [[*plain.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in ROWS]
    assert by_text((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == by_text((r[0], len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, i in zip(ROWS, ids, strict=True))
    found.sort(key=lambda r: r["start"])
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1]]
    keys = [r["doc_id"] for r in found if r["doc_id"] is not None]
    assert keys == sorted(keys)
    assert token_shards.tokenize_documents(spark, nothing, str(tmp_path / "none"), file).count() == 0


def test_token_ids_of_one_key(spark, docs, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = token_shards.write_token_shards(docs, str(tmp_path / "shards"), file, 2)
    asked = spark.createDataFrame([(4, 0), (4, 1), (999, 0)], "key long, copy long")
    rows = token_shards.read_ids(store, token_shards.find(store, asked), ids=True).collect()
    assert [(r["key"], r["ids"]) for r in rows] == [(4, [*token_shards.encoder(file).tokenizer.encode("a").ids, 2])]


def test_encoder_equals_the_tokenizer_on_any_text():
    encode = token_shards.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    parts = [*"abéßΣЖ01²٣½.,'’_€\n\t\r×ªµ一😀", "\u0301", "\xa0", "\xad", "'s", "<|endoftext|>", *" " * 12, *map(chr, range(33, 0x600, 7))]
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(20_000)]
    plain = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):  # the second time all words are known
        assert [np.frombuffer(ids, encode.dtype).tolist() for ids in encode.encode(texts)] == plain


def test_rows_without_a_key_in_several_shards(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    large = 1 << 60
    rows = [(None if i % 3 else large + i, f"text {i}") for i in range(3000)] + [(large, f"more {i}") for i in range(900)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.createDataFrame(rows, "doc_id long, text string").repartition(4)
    store = token_shards.write_token_shards(docs, str(tmp_path / "shards"), file, 2)
    places = store.documents(session)
    assert places.where("key is null").select("shard").distinct().count() > 1
    found = token_shards.read_ids(store, token_shards.find(store, places)).collect()
    copies = defaultdict(list)
    for r in found:
        copies[r["key"]].append(r["copy"])
    assert {k: len(c) for k, c in copies.items()} == Counter(k for k, _ in rows)
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())
    assert len({r["start"] for r in found}) == len(rows)


def test_perfect_hash_has_a_slot_for_each_key():
    h1, h2 = np.random.default_rng(0).integers(0, 1 << 63, (2, 20_000)).astype(np.uint64)
    hashed, _ = PerfectHash.from_bytes(PerfectHash.build(h1, h2).to_bytes())
    assert sorted(hashed.slots(h1, h2)) == list(range(20_000))
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(h1[[0, 0]], h2[[0, 0]])


# ---------------------------------------------------------------- selection and languages


def test_resampling_keeps_good_texts_and_drops_junk(spark, nothing):
    good = [(i, prose(i, 80)) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i, 80).upper().split())) for i in range(100)]
    docs = spark.createDataFrame([*good, *junk, (5000, ""), (5001, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(1000 + i, 0, 0) for i in range(60)] + [(None, 1, 0), (3, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in importance_resampling.resample(docs, labels).collect()}
    assert len(kept & set(range(300))) >= 297
    assert len(kept - set(range(300))) <= 3
    assert not kept & {5000, 5001}
    assert importance_resampling.resample(docs, labels.limit(0)).count() == 400
    assert importance_resampling.resample(nothing, labels).count() == 0


def test_kth_largest(spark):
    values = [float(v) for v in np.random.default_rng(0).normal(size=12_000)] + [1.5] * 50
    table = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    for k in (1, 700, 12_050):
        assert kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(table, "v", 12_051) is kth_largest(table, "v", 0) is None


def test_languages_are_told_apart_on_texts_not_seen_in_training(spark, nothing):
    letters = {"en": "thewandofsirn", "de": "schungeitrübz", "fr": "leauxéèçoimqn", "es": "cióndelaosñrz"}
    text = lambda lang, i: " ".join("".join(random.Random(f"{lang}{i}{k}").choices(letters[lang], k=6)) for k in range(40))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(list(letters) * 40)]
    model = language_id.LanguageModel.train([r[1] for r in rows[:80]], [r[2] for r in rows[:80]])
    docs = spark.createDataFrame([*rows[80:], (900, None, "en"), (901, "12 + 3!", "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.predict_language(docs, model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[80:]) >= 78
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.predict_language(nothing, language_id.LanguageModel.train([], [])).count() == 0


# ---------------------------------------------------------------- duplicates


@pytest.mark.parametrize("bits", [line_dedup.FILTER_BITS, 64 * 64])
def test_repeated_lines_stay_in_the_first_document_alone(docs, nothing, bits):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    order = lambda i: float("inf") if i is None else i
    has = defaultdict(set)
    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            has[key(line)].add(order(i))
    expected = []
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(has[key(x)]) == order(i)]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    found = line_dedup.dedup_lines(docs, bits).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert by_text(map(tuple, found)) == by_text(expected)
    assert line_dedup.dedup_lines(nothing).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.digest, lambda text: F.length(text).cast("string")])
def test_exact_duplicates_even_if_digests_collide(spark, docs, tmp_path, digest):
    docs.write.parquet(str(tmp_path / "docs"))
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[squeezed(text)].append(i)
    first = lambda ids: min((i for i in ids if i is not None), default=None)
    expected = [(i, first(groups[t := squeezed(text)]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, text, *_ in ROWS]
    found = exact_dedup.exact_duplicates(spark, str(tmp_path / "docs"), digest_of=digest).collect()
    assert by_text((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == by_text(expected)
    assert sum(r["kept"] for r in found) == len(groups)


def test_near_duplicates_equal_all_pairs_compared(docs, nothing):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    prints = sorted({int(r["fingerprint"], 16) for r in found})
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                group = {p: group[a] if g == group[b] else g for p, g in group.items()}
    ids = defaultdict(list)
    for r in found:
        ids[group[int(r["fingerprint"], 16)]].append(r["doc_id"])
    for r in found:
        assert r["component_id"] == min((i for i in ids[group[int(r["fingerprint"], 16)]] if i is not None), default=None)
    assert simhash.near_duplicates(nothing).count() == 0


def test_tree_search_links_all_close_fingerprints():
    r = np.random.default_rng(0)
    seeds = r.integers(0, 1 << 63, 400).astype(np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << r.integers(0, 64, (2, 4000)).astype(np.uint64))
    points = np.unique(np.concatenate([seeds, seeds[r.integers(0, 400, 4000)] ^ flips]))
    pairs = [(i, i + 1 + j) for i in range(len(points)) for j in np.flatnonzero(np.bitwise_count(points[i + 1 :] ^ points[i]) <= 3)]
    labels = np.arange(len(points))
    for mask in simhash._HALVES:  # the groups of both halves together
        own = simhash.link_near(points, np.ones(len(points), bool), 3, mask)
        simhash.merge_labels(labels, np.arange(len(points)), own)
    assert all(labels[a] == labels[b] for a, b in pairs)
    assert len(set(labels)) == len(seeds)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(-5, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys([-5, *range(100, 140)], -5)


# ---------------------------------------------------------------- test items, sources, shards, pages


@pytest.mark.parametrize("index_items", [decontamination.INDEX_ITEMS, 7])
def test_leaked_items_are_found_whole_and_near_misses_are_not(spark, nothing, monkeypatch, index_items):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", index_items)
    items = [(i, prose(900 + i, 25) + ("\n" + prose(950 + i, 7) if i % 2 else "")) for i in range(40)]
    texts = [prose(i, 400) for i in range(60)]
    leaked = {(i, i % 40) for i in range(0, 60, 4)}
    for d, i in leaked:
        texts[d] = texts[d][:700] + " " + items[i][1].upper().replace(" ", "  ") + "!!! " + texts[d][700:]
    texts[1] += " " + " ".join(items[3][1].split()[:12])  # less than half of one
    docs = spark.createDataFrame([*enumerate(texts), (99, None), (98, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    found = decontamination.find_leaks(docs, decontamination.questions(benchmark))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == leaked
    assert decontamination.drop_leaks(docs, decontamination.questions(benchmark)).count() == 62 - len(leaked)
    assert decontamination.find_leaks(nothing, decontamination.questions(benchmark)).count() == 0
    assert decontamination.find_leaks(docs, decontamination.questions(benchmark.limit(0))).count() == 0


def test_mix_comes_near_its_targets(spark, docs, nothing):
    rows = [(i, prose(i, 5 + i % 40), ["a", "b", "c", "d", None][min(4, i % 9)]) for i in range(900)]
    found = source_mix.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"]
    wanted, weights = {}, dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    left = sum(size.values())
    while weights:
        share = left / sum(weights.values())
        full = {s for s, w in weights.items() if share * w > 3 * size[s]}
        for s in full or set(weights):
            wanted[s] = 3 * size[s] if full else share * weights[s]
            left -= wanted[s]
            del weights[s]
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - target[s]) <= 25 for s in size)
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert source_mix.mix_documents(nothing).count() == source_mix.mix_sizes(nothing).count() == 0


def test_mix_draws_documents_by_their_own_odds(spark):
    sizes = [4, 16, 64, 256]
    rows = [(i, prose(i, sizes[i % 4]), "a" if i % 5 else "b") for i in range(12_000)]
    found = source_mix.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "ab":
        mine = [r for r in found if r["source"] == source]
        words = {n: sum(r["size"] for r in mine if r["size"] == n) for n in sizes}
        low, high = 0.0, 9.0  # the factor of the eighth roots that brings the target
        for _ in range(60):
            middle = (low + high) / 2
            enough = sum(min(3, middle * n**0.125) * words[n] for n in sizes) > mine[0]["target"]
            low, high = (low, middle) if enough else (middle, high)
        rates = []
        for n in sizes:
            copies = [r["taken"] // n for r in mine if r["size"] == n]
            rates.append(min(3, low * n**0.125))
            assert {int(rates[-1]), int(rates[-1] - 1e-9) + 1} >= set(copies)
            assert sum(copies) / len(copies) == pytest.approx(rates[-1], abs=2.5 / len(copies) ** 0.5)
        assert rates[0] < rates[1] < rates[2]


def test_mix_comes_near_its_targets_without_distinct_keys(spark):
    rows = [(i if i % 2 else None, prose(i, 20), "a") for i in range(600)] + [(7, prose(7, 20), "b")] * 600
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    taken, target = Counter(), {}
    for r in source_mix.mix_sizes(docs).collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert target == pytest.approx({"a": 24_000 * 5 / 7, "b": 24_000 * 2 / 7})
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    mixed = source_mix.mix_documents(docs).groupBy("source").count().collect()
    assert {r["source"]: r["count"] * 20 for r in mixed} == taken


def test_shards_are_even_though_a_third_of_the_rows_are_equal(spark, docs, nothing):
    rows = [(i, prose(i, 30) if i % 3 else "the same text again and again " * 5) for i in range(3000)]
    found = histogram_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sum(size.values()) == sum(len(t.encode()) + 8 for _, t in rows)
    assert max(size.values()) - min(size.values()) < 600 and len(size) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert histogram_shards.shard_documents(docs).count() == len(ROWS)
    assert histogram_shards.shard_documents(nothing).count() == 0


def test_main_text_of_layouts_not_seen_in_training(spark):
    pages = training_pages(150, seed=9)
    expected = []
    for page in pages:
        tree = html_text.parse(page)
        tree.label[0] = True
        expected.append(html_text.text_of(tree, np.array(tree.label)))
    got = html_text.extract(pages, html_text.train())
    assert sum(a == b for a, b in zip(got, expected, strict=True)) >= 140
    odd = [(1, None), (2, ""), (3, "<<p>>"), (4, "<article><h1>A &amp; B</h1><p>one\n two<br>three" + "<p>more" * 3), (5, "<div>" * 3000 + "deep")]
    rows = html_text.extract_pages(spark.createDataFrame([(i, None, h) for i, h in odd], "page_id long, url string, html string")).collect()
    assert len(rows) == 5 and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert rows[3]["text"] == "A & B\n\none two three\n\nmore\n\nmore\n\nmore"


@pytest.mark.parametrize(
    "before",
    [
        "<head><title>T</title>",
        "<head><meta charset=utf-8><style>p {}</style><script>1</script>",
        "<body><form><input list=a><datalist id=a><option value=x>X<option value=y>Y</datalist></form>",
        "<body><div><datalist><option><div><div>X</div>Y</div><option><b>Z</datalist></div>",
        "<body><select><option>X<option>Y</select>",
    ],
)
def test_text_after_elements_without_end_tags(before):
    page = before + "<article><h1>A title</h1><p>One, two.<p>Three.</article>"
    tree = html_text.parse(page)
    assert html_text.text_of(tree, np.ones(len(tree.tag), bool)) == "A title\n\nOne, two.\n\nThree."
    assert tree.parent[tree.tag.index("article")] == 0


def test_text_alone_ends_a_head():
    tree = html_text.parse("<head><title>T</title>\nOne, two.")
    assert html_text.text_of(tree, np.ones(len(tree.tag), bool)) == "One, two."


def test_decoding_keeps_nothing_inside_a_dropped_element():
    kept = html_text.decode([-1, 0, 1, 1, 0, 4], np.array([0.0, -9, 3, 3, 2, -1]))
    assert kept.tolist() == [True, False, False, False, True, False]
