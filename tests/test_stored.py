"""Stored-table changes: copies, row changes, schema changes, cascades and guarded deletes."""

import pytest
from pyspark.sql import functions as F

from tablekit.operators.changes import delete_rows, insert_rows, update_rows
from tablekit.operators.schema_ops import add_column, drop_column, profile, rename_column


def test_update_sees_old_values_and_keeps_count(spark):
    df = spark.createDataFrame([(1, 10, None), (2, 20, 5), (3, None, 7)], "k int, d int, c int")
    out = update_rows(df, {"c": F.lit(500), "d": F.col("c")}, F.col("d") == 20)
    assert sorted(map(tuple, out.collect())) == [(1, 10, None), (2, 5, 500), (3, None, 7)]


def test_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (103, None)], "k int, d int")
    out = delete_rows(df, (F.col("k") == 103) | (F.col("d") == 10))
    assert sorted(r["k"] for r in out.collect()) == [2]
    assert delete_rows(df).count() == 0 and delete_rows(df).columns == df.columns


def test_insert_by_name_and_partial(spark):
    target = spark.createDataFrame([(1, "a", 2.0)], "k bigint, n string, v double")
    batch = spark.createDataFrame([(9, "z")], "k bigint, n string")
    out = insert_rows(target, batch)
    assert sorted(map(tuple, out.collect())) == [(1, "a", 2.0), (9, "z", None)]
    with pytest.raises(ValueError, match="lacks"):
        insert_rows(target, spark.createDataFrame([(1, "x")], "k bigint, email string"))
    mapped = insert_rows(target, spark.createDataFrame([(5, 1.5)], "x bigint, y double"), columns=["k", "v"])
    assert (5, None, 1.5) in map(tuple, mapped.collect())


def test_schema_changes_refuse_bad_names(spark):
    df = spark.createDataFrame([(1, "a")], "k int, n string")
    with pytest.raises(ValueError):
        add_column(df, "N", "string")
    with pytest.raises(ValueError):
        drop_column(df, "missing")
    with pytest.raises(ValueError):
        rename_column(df, "k", "n")
    assert rename_column(drop_column(add_column(df, "e", "string"), "n"), "k", "key").columns == ["key", "e"]


def test_profile(spark):
    df = spark.createDataFrame([(1, "ab"), (None, "héllo"), (3, None)], "k bigint, n string")
    rows = {r["column_name"]: tuple(r) for r in profile(df).collect()}
    assert rows == {"k": ("k", "bigint", 1, 3, 1, None), "n": ("n", "string", 2, 3, 1, 5)}


def test_publish_refuses_existing_and_hides_staging(spark):
    import os
    import tempfile

    from tablekit.sources.store import is_published, publish_parquet

    root = tempfile.mkdtemp(prefix="publish-test-")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    publish_parquet(df, f"{root}/t")
    assert is_published(spark, f"{root}/t")
    assert [n for n in os.listdir(root) if not n.startswith(".")] == ["t"]
    with pytest.raises(FileExistsError):
        publish_parquet(df, f"{root}/t")


def test_shared_key_sets_materialise_once(spark):
    from tablekit.operators.joins import SharedKeySets

    shared = SharedKeySets()
    parent = spark.createDataFrame([(1,), (2,), (None,)], "snum bigint")
    first = shared.lookup("salespeople", parent, "snum", "_a")
    second = shared.lookup("salespeople", parent, "snum", "_b")
    assert sorted(r["_a"] for r in first.collect()) == [1, 2]
    assert sorted(r["_b"] for r in second.collect()) == [1, 2]
    assert len(shared._sets) == 1
