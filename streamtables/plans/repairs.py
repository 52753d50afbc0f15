"""Rejected quote records whose meaning is clear are repaired and return to the quote stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions import json as J
from streamtables.functions import utf8_text
from streamtables.operators import decode as D
from streamtables.schemas import QUOTE_COLUMNS
from streamtables.sinks.snapshots import VersionedTable
from streamtables.sources.tables import load

PREMIUMS = ("basePremium", "finalPremium")
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def repaired_value(value: Column) -> Column:
    """The JSON text of a quote record after three repairs; null if it isn't one JSON object.

    Fields that quotes don't have are left out; a premium written as text becomes its number if
    the text is a plain decimal; a status loses the spaces around it and gets upper case.
    """

    def field(fields: Column, name: str) -> Column:
        found = F.try_element_at(fields, F.lit(name))
        text = F.when(F.schema_of_variant(found) == "STRING", F.trim(F.try_variant_get(found, "$", "string")))
        json = F.coalesce(F.to_json(found), F.lit("null"))
        if name in PREMIUMS:  # JSON allows no zeros in front
            json = F.when(text.rlike(_DECIMAL), F.regexp_replace(text, r"^(-?)0+(?=[0-9])", "$1")).otherwise(json)
        if name == "status":
            json = F.when(text.isNotNull(), F.to_json(F.upper(text).cast("variant"))).otherwise(json)
        return F.when(F.map_contains_key(fields, name), F.concat(F.lit(f'"{name}":'), json))

    whole = F.filter(F.array(J.object_map(utf8_text(value))), lambda fields: fields.isNotNull())
    texts = F.transform(whole, lambda fields: F.concat(F.lit("{"), F.concat_ws(",", *[field(fields, n) for n in QUOTE_COLUMNS]), F.lit("}")))
    return F.try_element_at(texts, F.lit(1))


def replay_letters(quote_log: DataFrame) -> DataFrame:
    """Every rejected record of ``quote_log`` after repair, with the same checks as all records.

    ``recovered`` tells whether it now passes; if so its fields have values, else ``error`` is
    the first check that it still fails.
    """
    rejected = D.classify_quotes(quote_log).where(F.col("_reason").isNotNull()).select(*quote_log.columns)
    repaired = F.coalesce(repaired_value(F.col("value")).cast("binary"), F.col("value"))
    checked = D.classify_quotes(rejected.withColumn("value", repaired))
    good = F.col("_reason").isNull()
    fields = [F.when(good, F.col(name)).alias(name) for name in QUOTE_COLUMNS]
    return checked.select("partition", "offset", good.alias("recovered"), F.col("_reason").alias("error"), *fields, "_key", "_ts")


def store_replay(replayed: DataFrame, versions: VersionedTable, letters: VersionedTable) -> None:
    """Add recovered records to the quote versions and the others to the dead letters.

    Both tables are keyed by partition and offset, so a second replay adds nothing.
    """
    for table, rows in ((versions, replayed.where("recovered").drop("recovered", "error")), (letters, replayed.where("not recovered").select("partition", "offset", "error"))):
        table.merge(rows, lambda both: both.dropDuplicates(["partition", "offset"]), table.version() + 1)


def dead_letter_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected quote record, recovered by a clear repair or still a dead letter."""
    return replay_letters(load(spark, base_dir, "quote_log")).drop("_key", "_ts")
