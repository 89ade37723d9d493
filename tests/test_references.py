"""References between columns, recomputed in plain Python from the small tables."""

from collections import Counter

from tablekit.plans.references import discover_references, find_references
from tablekit.plans.specs import SPECS
from tablekit.sources.feeds import read_feed


def test_references_of_the_feeds(spark, odd_dir):
    columns = {}
    for name in SPECS:
        feed = read_feed(spark, odd_dir, name)
        rows = feed.toPandas()
        for column, kind in feed.dtypes:
            values = [v for v in rows[column] if v is not None and v == v and v != ""] if kind in ("bigint", "string") else []
            if values:
                columns[name, column] = (kind, Counter(int(v) if kind == "bigint" else v for v in values))
    expected = set()
    for child, (kind, own) in columns.items():
        for parent, (other, keys) in columns.items():
            matched = sum(n for v, n in own.items() if v in keys)
            if child != parent and kind == other and len(keys) / keys.total() >= 0.95 and matched / own.total() >= 0.95:
                expected.add((*child, *parent, own.total(), matched, len(keys), len(own.keys() & keys.keys())))
    assert expected and {tuple(r) for r in discover_references(spark, odd_dir).collect()} == expected


def test_text_and_numbers_do_not_match(spark):
    # Made-up tables for the test.
    tables = {"a": spark.createDataFrame([(1, "1"), (2, "2")], "k bigint, t string"), "b": spark.createDataFrame([(1, "")] * 3, "k bigint, t string")}
    assert [tuple(r) for r in find_references(tables).collect()] == [("b", "k", "a", "k", 3, 3, 2, 1)]


def test_values_are_matched_without_lists(spark):
    # Made-up tables for the test. Lists of the columns that hold a value would be sorted by every task that makes them.
    tables = {
        "a": spark.createDataFrame([(1, "x"), (1, "x"), (None, None), (2, "")], "k bigint, t string"),
        "b": spark.createDataFrame([(n, str(n)) for n in (1, 2, 3, None)], "k bigint, t string"),
        "c": spark.createDataFrame([], "k bigint, t string"),
    }
    found = find_references(tables)
    assert [tuple(r) for r in found.collect()] == [("a", "k", "b", "k", 3, 3, 3, 2)]
    assert "collect_list" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_shares_at_their_limit_count(spark):
    # Made-up tables for the test: one of twenty rows has no match, and one of twenty keys comes twice.
    tables = {"a": spark.createDataFrame([(n,) for n in range(20)], "k bigint"), "b": spark.createDataFrame([(max(n, 2),) for n in range(1, 21)], "k bigint")}
    assert sorted(map(tuple, find_references(tables).collect())) == [("b", "k", "a", "k", 20, 19, 20, 18)]
