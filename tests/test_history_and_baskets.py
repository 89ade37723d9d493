"""Versions over time and pairs within groups, where one key holds a large share of the rows. Rows are made up for the tests."""

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.operators.history import agreeing_moments, dated_versions
from tablekit.plans.baskets import pairs_within
from tablekit.plans.order_history import order_version_history


@pytest.fixture
def many_parts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_versions_of_a_key_that_spans_tasks(spark, many_parts):
    rng = random.Random(6)
    rows = [(1 if rng.random() < 0.4 else rng.randint(2, 60), t, rng.choice([None, 1, 1, 1, 2]), rng.choice([None, "x"])) for t in rng.choices(range(500), k=3000)]
    # Long stretches without a change, also over whole tasks.
    rows += [(99, t, int(t > 3900), None) for t in range(2000, 4000)]
    frame = spark.createDataFrame(rows, "k int, t int, a int, b string").repartition(5)
    moments = agreeing_moments(frame, "k", "t", ["a", "b"])
    got = sorted(map(tuple, dated_versions(moments.where("_agree"), "k", "t").collect()), key=lambda r: r[:2])

    states = {}
    for k, t, *values in rows:
        states.setdefault((k, t), set()).add(tuple(values))
    expected = []
    for k, group in itertools.groupby(sorted(x for x in states if len(states[x]) == 1), key=lambda x: x[0]):
        starts = []
        for _, t in group:
            (values,) = states[k, t]
            if not starts or starts[-1][1] != values:
                starts.append((t, values))
        expected += [(k, n, *v, t, after and after[0], after is None) for n, ((t, v), after) in enumerate(zip(starts, [*starts[1:], None]), 1)]
    assert got == expected
    assert {(r["k"], r["t"]) for r in moments.where("not _agree").collect()} == {x for x in states if len(states[x]) > 1}
    assert dated_versions(moments.where("false"), "k", "t").isEmpty()


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_of_large_groups(spark, block):
    rng = random.Random(7)
    groups = {g: rng.sample(range(100, 200), k=rng.randint(1, 6)) for g in range(40)} | {77: list(range(100, 200))}
    frame = spark.createDataFrame([(f"g{g}", f"p{i}") for g, items in groups.items() for i in items], "g string, p string")
    got = Counter((r["p_a"], r["p_b"]) for r in pairs_within(frame, "g", "p", block).collect())
    assert got == Counter(tuple(sorted((f"p{a}", f"p{b}"))) for items in groups.values() for a, b in itertools.combinations(items, 2))


def test_a_large_order_is_spread_over_tasks(spark, many_parts):
    lines = spark.range(3000).select(F.lit("big").alias("g"), F.col("id").cast("string").alias("p"))
    pairs = pairs_within(lines, "g", "p").select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()
    assert sum(r["count"] for r in pairs) == 3000 * 2999 // 2
    assert len(pairs) > 4 and max(r["count"] for r in pairs) < 3000 * 2999 // 4
