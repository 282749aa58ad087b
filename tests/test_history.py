"""Attribute histories without overlaps, day by day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from indexguard.operators import history

DAY_ZERO = dt.date(2026, 1, 1)


@pytest.mark.parametrize("seed", range(40))
def test_each_day_has_the_latest_version(seed):
    rng = random.Random(seed)
    versions = sorted(((rng.randrange(30), (rng.choice("abc"),), rng.randrange(12)) for _ in range(rng.randrange(1, 9))))
    versions = [(values, first, first + length) for first, values, length in versions]
    found = list(history.stretches(iter(versions)))
    held = {day: values for values, first, last in found for day in range(first, last + 1)}
    expected = {}
    for values, first, last in versions:
        for day in range(first, last + 1):
            expected[day] = max(expected.get(day, (-1, ())), (first, values))
    assert held == {day: values for day, (_, values) in expected.items()}
    assert all(a[2] + 1 < b[1] or a[0] != b[0] for a, b in zip(found, found[1:]))


def test_cleaning_twice_changes_nothing(spark, odd):
    once = history.clean_attribute_history(spark.read.parquet(f"{odd}/characteristics.parquet")).cache()
    twice = history.clean_attribute_history(once)
    assert once.count() > 0 and once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    again = once.groupBy(*history.GROUP, "valid_from").count()
    assert again.where(F.col("count") > 1).isEmpty()
