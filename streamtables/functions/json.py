"""Strict JSON decoding with Spark's variant type.

``from_json`` is lenient: it ignores unknown fields, reads a number into a string field
and turns bad JSON into a row of nulls.  Validation therefore parses each value once
into a VARIANT, views a JSON object as ``MAP<STRING, VARIANT>`` and checks the JSON kind
of each field with ``schema_of_variant``.  Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def object_map(text: Column) -> Column:
    """``MAP<STRING, VARIANT>`` of a text that is one JSON object and nothing else; null otherwise.

    The parser ignores what follows the first value, so the text is parsed as the first of
    two elements: only if the second one comes out as written was there nothing in between.
    """
    doc = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    whole = (F.try_variant_get(doc, "$[1]", "string") == "end") & F.try_variant_get(doc, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(doc, "$[0]", "map<string,variant>"))


def field_kind(obj: Column, name: str) -> Column:
    """Spark kind of a field's JSON value (``STRING``, ``BIGINT``, ``VOID`` for null ...).

    Null when the field is absent.
    """
    return F.schema_of_variant(F.try_element_at(obj, F.lit(name)))


def kind_matches(kind: Column, expected: str) -> Column:
    """Whether a JSON kind is acceptable for ``expected`` (string, integer, number, boolean, any)."""
    if expected == "any":
        return F.lit(True)
    if expected == "string":
        return kind == "STRING"
    if expected == "boolean":
        return kind == "BOOLEAN"
    if expected == "integer":
        return kind.isin(*_INTEGER_KINDS)
    if expected == "number":
        return kind.isin(*_INTEGER_KINDS, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
    raise ValueError(f"unknown JSON kind {expected!r}")


def field_value(obj: Column, name: str, spark_type: T.DataType) -> Column:
    """The field cast to ``spark_type``; null when absent, JSON null or not castable."""
    return F.try_variant_get(F.try_element_at(obj, F.lit(name)), "$", spark_type.simpleString())


def type_ok(kind: Column, value: Column, expected: str) -> Column:
    """True when a field is absent, null, or of the expected kind and castable.

    ``kind`` is the field's ``field_kind`` and ``value`` its ``field_value``.
    """
    absent = kind.isNull() | (kind == "VOID")
    fits = kind_matches(kind, expected)
    if expected in ("integer", "number"):
        fits = fits & value.isNotNull()
    return absent | fits


def with_field_checks(df, obj: str, fields):
    """Add ``<field>`` (typed value), ``_kind_<field>`` and ``_keys`` from map column ``obj``.

    Each is its own column of one projection, so later checks refer to them by name
    and nothing is evaluated twice.
    """
    o = F.col(obj)
    cols = [F.map_keys(o).alias("_keys")]
    for name, _, spark_type in fields:
        cols.append(field_kind(o, name).alias(f"_kind_{name}"))
        cols.append(field_value(o, name, spark_type).alias(name))
    return df.select("*", *cols)


def checked_types(fields) -> Column:
    """All declared fields typed, from the columns added by ``with_field_checks``."""
    ok = F.lit(True)
    for name, expected, _ in fields:
        ok = ok & type_ok(F.col(f"_kind_{name}"), F.col(name), expected)
    return ok


def checked_keys(names) -> Column:
    """No key outside ``names``, from the ``_keys`` column of ``with_field_checks``."""
    allowed = F.array(*[F.lit(n) for n in names])
    return F.size(F.array_except(F.col("_keys"), allowed)) == 0


def settled(df, fields, results: dict[str, Column]):
    """The fields and ``results`` as columns computed once, without those of ``with_field_checks``.

    Later filters on a field, such as one on the status, don't parse the record again.
    """
    names = [n for n, _, _ in fields]
    # the results get columns of their own first, so that generated code computes them
    df = df.select("*", *[c.alias(f"_new_{n}") for n, c in results.items()])
    once = {n: F.col(n) for n in names} | {n: F.col(f"_new_{n}") for n in results}
    gone = {"_keys", *names, *[f"_kind_{n}" for n in names], *[f"_new_{n}" for n in results]}
    packed = F.struct(*[c.alias(n) for n, c in once.items()])
    return df.select(*[c for c in df.columns if c not in gone], F.inline(F.array(packed)))


def field_text(text: Column, name: str) -> Column:
    """A field as text: string content, or the JSON text of numbers and booleans."""
    return F.get_json_object(text, f"$.{name}")


def with_columns_once(df, cols: dict[str, Column]):
    """Add columns that are computed exactly once per row.

    A filter on a derived column is normally pushed below the projection that derives
    it, which copies the whole expression - here the JSON parse and every field check -
    into the filter.  Producing the columns from a one-row generator (``inline``) keeps
    later filters above it, so each record is parsed and checked once.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))
