"""Ranked search against a plain computation of every score, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tablekit.llm import ranked_search
from tablekit.llm.ranked_search import rank_documents


def slow(docs, queries, k):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counted = [(i, c) for i, c in ((i, Counter(words(t))) for i, t in docs if i is not None) if c]
    total, df = sum(c.total() for _, c in counted), Counter(w for _, c in counted for w in c)
    found = []
    for name, text in queries:
        scores = []
        for i, c in counted:
            m = 50 + 50 * c.total() * len(counted) // total
            weight = lambda w: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(words(text)) & c.keys()), i))
        found += [(name, n, i, -s) for n, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return found


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_plain_scores(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(ranked_search, "_BLOCK_DOCS", 40)
        monkeypatch.setattr(ranked_search, "_BUNDLE", 3)
    rng = random.Random(1)
    # Few words are in most texts and most words in few, as in real text.
    text = lambda n: " ".join(rng.choice(["", "Ü", "x-"]) + f"w{int(300 ** rng.random())}" for _ in range(n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(300)] + [(300, text(30_000)), (301, None), (302, " .,- "), (None, "w1 w2"), (303, "w7"), (303, "w7"), (304, "W7")]
    queries = [(i, text(rng.randint(1, 15))) for i in range(7)] + [(7, None), (8, "unknown"), (9, "w7"), (9, "w7"), (None, "w200 w200 W200")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, word string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, 5) for q in queries], "item_id long, text string, doc_id int")
    for k in (5, 1000):
        got = sorted((r["item_id"] if r["item_id"] is not None else -1, r["rank"], r["doc_id"], r["score"]) for r in rank_documents(frame, asked, k).collect())
        assert got == sorted((-1 if q is None else q, *rest) for q, *rest in slow(docs, queries, k))
    assert rank_documents(frame.limit(0), asked).isEmpty() and rank_documents(frame, asked.limit(0)).isEmpty()
