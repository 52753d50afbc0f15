"""Mix sources to target weights: whole copies first, then a Pareto sample for the rest.

Long documents carry more context, so one of twice the length is wanted a little more often,
by the factor ``PREFERENCE``; length is taken from size classes, the powers of two.  One wanted 2.4 times gives two
whole copies, and has the probability 0.4 of giving a third.  For these last copies documents
are ranked by random odds divided by their own inclusion odds ``p / (1 - p)``, and the first
ones are taken until the source's words are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.sinks.staging import staged
from streamtables.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Small, so that few short documents are lost to second copies of long ones.
PREFERENCE = 2 ** (1 / 8)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target for every source of ``sizes`` (source, size).

    Sources in order of their names, null last, have the ``weights`` in turn and share the
    size of all.  None gets over ``most`` times its own size; what it can't take goes to the
    others by weight.  Works on the table of sources, one row each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1)
    sources = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    shared = _share(sources, F.sum("source_size").over(Window.partitionBy()), [], "source")
    return shared.select("source", "source_size", F.col("share").alias("target"))


def _share(groups: DataFrame, total: Column, within: list[str], name: str) -> DataFrame:
    """Adds ``share``: what each row gets of ``total`` by its ``weight``, up to its ``cap``.

    What a row can't take goes to the others by weight.  Each value of ``within`` is shared
    out apart; ``name`` tells its rows apart.
    """
    # the rows that reach their cap first are those with the least cap for their weight
    all_of = Window.partitionBy(*within)
    order = all_of.orderBy(F.col("cap") / F.col("weight"), name)
    before = F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    groups = groups.withColumn("level", (total - F.coalesce(before, F.lit(0))) / rest)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), name, "level"))
    level = F.min(fits).over(all_of)["level"]
    return groups.withColumn("share", F.least(F.col("cap"), level * F.col("weight")).cast("double")).drop("level")


def size_class(size: Column) -> Column:
    """0 for no words, 1 for one, 2 for two or three, 3 for four to seven and so on."""
    return F.when(size > 0, F.length(F.bin(size))).otherwise(0)


def class_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often documents are wanted: source, source_size, target, size_class, class_size and ``rate``.

    ``sizes`` has source, size and size_class.  The rates of a source bring its target, grow by
    ``PREFERENCE`` from class to class, and end at ``most``.
    """
    classes = staged(sizes.groupBy("source", "size_class").agg(F.sum("size").alias("class_size")), "mix-classes")
    classes = _beside(classes, source_targets(classes.withColumnRenamed("class_size", "size"), weights, most))
    preference = F.pow(F.lit(PREFERENCE), F.col("size_class"))
    classes = classes.withColumn("weight", F.greatest("class_size", F.lit(1)) * preference).withColumn("cap", F.col("class_size") * most)
    rate = F.when(F.col("class_size") > 0, F.col("share") / F.col("class_size")).otherwise(0.0)
    return _share(classes, F.col("target"), ["source"], "size_class").withColumn("rate", rate).drop("weight", "cap", "share")


def _random_odds(seed: int, *key: Column) -> Column:
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) + F.lit(0.5)) / float(1 << 53)
    return u / (1 - u)


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """For every source and size class how many whole copies it gives and the last rank that the sample takes.

    ``sizes`` has source, size, size_class, ``odds``, the random odds of each document, and
    ``number``, which is another one for each row and orders those with equal odds.  The result is
    source, size_class, source_size, target, copies, p and ``last_rank``, rank and number of the
    source's last document taken (null: the sample is empty).
    """
    rates = class_rates(sizes, weights, most).withColumn("copies", F.floor(F.col("rate") + 1e-12))
    rates = rates.withColumn("p", F.greatest(F.col("rate") - F.col("copies"), F.lit(0.0)))
    rates = staged(rates.withColumn("wanted", F.sum(F.col("p") * F.col("class_size")).over(Window.partitionBy("source"))), "mix-rates")
    order = ["rank", "number"]
    ranked = _beside(sizes, rates, "size_class").where("p > 0").select("source", "size", "wanted", _rank().alias("rank"), "number")
    # even blocks in that order, so that no task holds a whole source or all rows with equal odds
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = staged(ranked.repartitionByRange(parts, "source", *order).withColumn("block", F.spark_partition_id()), "mix-ranks")
    blocks = ranked.groupBy("source", "block").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("inside", F.sum("size").over(inside)).join(blocks, F.expr("source <=> _source and block = _block"))
    # a document is in if the middle of its words still lies before the end of the wanted ones
    taken = placed.where(F.col("before") + F.col("inside") - F.col("size") / 2 < F.col("wanted"))
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct(*order)).alias("last_rank"))
    plan = rates.join(last, F.expr("source <=> _source"), "left")
    return staged(plan.select("source", "size_class", "source_size", "target", "copies", "p", "last_rank"), "mix-plan")


def _rank() -> Column:
    """Random odds over inclusion odds; only for p above 0."""
    return F.col("odds") * (1 - F.col("p")) / F.col("p")


def _beside(rows: DataFrame, groups: DataFrame, *more: str) -> DataFrame:
    """Each row with that of its source, and of its values in the columns ``more``; null is a source."""
    keys = {name: f"_{name}" for name in ("source", *more)}
    same = " and ".join(f"{a} <=> {b}" for a, b in keys.items())
    return rows.join(groups.withColumnsRenamed(keys), F.expr(same)).drop(*keys.values())


def _copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` (with source, size_class, odds and number) with the plan's columns and ``taken_copies``."""
    in_sample = F.struct(_rank().alias("rank"), "number") <= F.col("last_rank")
    more = F.when(F.col("p") > 0, F.when(in_sample, 1).otherwise(0)).otherwise(0)
    return _beside(docs, plan, "size_class").withColumn("taken_copies", (F.col("copies") + more).cast("int"))


def _sizes(docs: DataFrame, seed: int, kept: Column) -> DataFrame:
    """Written once, so that each row keeps its number: ``kept``, source, size, size_class, odds and number."""
    odds = _random_odds(seed, F.col("doc_id"), F.col("text"))
    rows = docs.select(kept, "source", word_count(F.col("text")).alias("size"), odds.alias("odds"), F.monotonically_increasing_id().alias("number"))
    return staged(rows.withColumn("size_class", size_class(F.col("size"))), "mix-sizes")


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, source, size, source_size, target and taken (words with repeats) for every document.

    Texts without a word take no part and have taken 0.  The same rows and seed give the same
    mix; of rows with equal doc_id and text it takes as many, whichever they are.
    """
    sizes = _sizes(docs, seed, F.col("doc_id"))
    return _copies(sizes, plan_mix(sizes)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("taken_copies") * F.col("size")).cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    rows = _sizes(docs, seed, F.struct("*").alias("row"))
    plan = plan_mix(rows).drop("source_size", "target")
    taken = _copies(rows.drop("size"), plan).where("taken_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("taken_copies")))).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sizes(spark.read.parquet(table_path(base_dir, "documents"))).drop("source")
