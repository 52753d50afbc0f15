"""Columns with any name, rows without keys, other punctuation and texts with very many repeated lines.

All texts here are made up for the tests.
"""

import time

import corpus_pipeline
from pyspark.sql import functions as F

from streamtables.llm import decontamination, histogram_shards, language_id, line_dedup

LINE = "a line that both texts have, number"


def test_own_columns_of_any_name_stay(spark, tmp_path):
    names = ["_id", "_drop", "_kept", "row", "id", "drop", "rest", "_before", "_k1", "_row", "log_ratio", "draw"]
    docs = spark.createDataFrame([(i, f"{LINE} 1\nown {i}", *names) for i in range(4)], ["doc_id", "text", *names])
    deduped = line_dedup.dedup_lines(docs)
    assert deduped.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in deduped.collect())[1] == (1, "own 1", 2, 1)
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    good = corpus_pipeline.select_quality(spark, docs, str(tmp_path))
    for found in (deduped, histogram_shards.shard_documents(docs, 2), good):
        assert found.select(*names).distinct().collect() == [tuple(names)]
    assert good.columns == docs.columns


def test_time_grows_with_the_number_of_repeated_lines(spark):
    text = "\n".join(f"{LINE} {i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    line_dedup.dedup_lines(docs.limit(1)).collect()
    begin = time.monotonic()
    assert {r["doc_id"]: r["n_dropped"] for r in line_dedup.dedup_lines(docs).collect()} == {1: 0, 2: 60_000}
    assert time.monotonic() - begin < 40


def test_leaks_with_other_punctuation_are_found(spark):
    item = "What did the keeper say when 'the old lamp' went out at last - and who heard it?\nThe keeper's daughter heard every word of it"
    typed = item.replace("'the old lamp'", "“the old lamp”").replace(" - ", " — ").replace("'", "’").replace("?", "…")
    docs = spark.createDataFrame([(1, f"Before it. {typed} After it."), (2, "Nothing of that kind is in this text at all.")], "doc_id long, text string")
    items = decontamination.questions(spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()] == [2]


def test_texts_without_a_key_are_sampled_too(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TEXTS_PER_LANGUAGE", 100)
    docs = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    assert 50 < len(language_id.sample_texts(docs)[0]) < 200
    assert len(language_id.sample_texts(docs.withColumn("text", F.lit("same")))[0]) <= 200
