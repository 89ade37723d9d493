"""Distributed positions and the serial two-key load against brute-force versions."""

import random

from pyspark.sql import functions as F

from tablekit.operators.ranking import asc, desc, sorted_by_position, with_position
from tablekit.operators.serial import serial_accept


def brute_rank(rows, key):
    ordered = sorted(rows, key=key)
    pos, out = {}, {}
    for i, r in enumerate(ordered):
        k = key(r)
        pos.setdefault(k, i + 1)
        out[r[0]] = pos[k]
    return out


def test_positions_match_rank_with_ties_and_nulls(spark):
    random.seed(7)
    # Built rows: many repeated sort keys (one key holds a third of the rows) and NULLs.
    rows = []
    for i in range(3000):
        a = None if i % 17 == 0 else ("hot" if i % 3 == 0 else random.choice(["b", "c", "Z", " a", "é"]))
        b = None if i % 11 == 0 else random.randint(0, 20)
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "id int, a string, b int")
    got = {r["id"]: r["pos"] for r in with_position(df, [asc("a"), desc("b", nulls_first=True)]).collect()}

    def key(r):
        a_key = (1, "") if r[1] is None else (0, r[1].encode("utf-8"))
        b_key = (0, 0) if r[2] is None else (1, -r[2])
        return (a_key, b_key)

    assert got == brute_rank(rows, key)


def test_sorted_rows_come_in_position_order(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "id int, v int")
    out = [r["pos"] for r in sorted_by_position(df, [asc("v")]).collect()]
    assert out == sorted(out) and len(out) == 500


def brute_serial(rows, order_key):
    held = {}
    accepted = set()
    for r in sorted(rows, key=order_key):
        rid, k1, k2 = r[0], r[1], r[2]
        if (1, k1) in held or (k2 is not None and (2, k2) in held):
            continue
        accepted.add(rid)
        held[(1, k1)] = True
        if k2 is not None:
            held[(2, k2)] = True
    return accepted


def test_serial_accept_matches_row_by_row_load(spark):
    random.seed(3)
    # Built rows: keys shared in chains so that one accepted row blocks later ones.
    rows = []
    for i in range(2000):
        k1 = random.randint(0, 700)
        k2 = None if i % 9 == 0 else random.choice(["J%d" % random.randint(0, 300), "HOT"])
        rows.append((i, k1, k2, random.randint(0, 50)))
    df = spark.createDataFrame(rows, "rid bigint, k1 bigint, k2 string, t int")
    got = {r["rid"] for r in serial_accept(df, ["t", "k1"], ["k1", "k2"], "rid").collect()}
    want = brute_serial(rows, lambda r: (r[3], r[1], r[0]))
    assert got == want
    acc = df.where(F.col("rid").isin(list(got)))
    assert acc.groupBy("k1").count().where("count > 1").count() == 0
    assert acc.where(F.col("k2").isNotNull()).groupBy("k2").count().where("count > 1").count() == 0
