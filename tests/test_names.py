"""Respelled names against a comparison of all pairs. Names are made up for the test."""

import itertools
import random

from tablekit.plans.companies import respelled_names


def fold(name):
    plain = str.maketrans("éèüß", "eeuß")
    return "".join(c for c in name.lower().translate(plain) if c.isalnum())


def distance(a, b):
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else 2
    return 1 if any(long[:i] + long[i + 1 :] == short for i in range(len(long))) and len(long) == len(short) + 1 else 2


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("abAéè üß-1", k=rng.randint(1, 6))) for _ in range(260)} | {"-", " ", "Orsel Tavik", "orsel  távik", "Orse Tavik", "Xrsel-Tavik"})
    rows = [(n, rng.choice(["x", "y"])) for n in names]
    got = {tuple(r) for r in respelled_names(spark.createDataFrame(rows, "ename string, cname string"), "ename", "cname").collect()}
    fold_all = {n: fold(n.replace("á", "a")) for n in names}
    expected = {
        (a, b, distance(fold_all[a], fold_all[b]), x == y)
        for (a, x), (b, y) in itertools.combinations(rows, 2)
        if fold_all[a] and fold_all[b] and distance(fold_all[a], fold_all[b]) <= 1
    }
    assert got == expected and len([p for p in got if "Tavik" in p[0] + p[1]]) >= 3
