"""Percentiles against sorted values."""

import random

import pytest

from streamtables.operators.percentiles import exact_percentiles


def test_exact_percentiles_equal_sorting(spark):
    draw = random.Random(1)
    rows = [(k, draw.randrange(10 ** (k + 1)), draw.choice([None, 1, 2])) for k in (0, 1, 4) for _ in range(997)] + [(9, 5, None)]
    found = exact_percentiles(spark.createDataFrame(rows, "k int, a long, b int"), "k", ["a", "b"], [1, 50, 99, 100]).collect()
    assert len(found) == 4
    for r in found:
        for column, measure in ((1, "a"), (2, "b")):
            values = sorted(row[column] for row in rows if row[0] == r["k"] and row[column] is not None)
            for p in (1, 50, 99, 100):
                assert r[f"p{p}_{measure}"] == (values[-(-p * len(values) // 100) - 1] if values else None)


def off(values, v, q):
    """Whether the rank of v is further from q than one percent."""
    return sum(x <= v for x in values) < (q - 0.01) * len(values) or sum(x < v for x in values) > (q + 0.01) * len(values)
