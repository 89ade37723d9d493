"""Ranked search: the documents that match a set of queries best, by the words they share.

The words of the queries are dealt to a few owners, rare words first. Queries travel in bundles from owner to
owner, once for every block of documents. A bundle carries the scores that its queries have given to documents so
far, and each owner adds what its words contribute. After the last owner, the best of every block are compared.
All scores are integers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: A word belongs to the first owner whose share of documents it does not exceed.
_OWNERS = (1 / 64, 1 / 8, 1.0)
_ROWS = 1 << 18
_BUNDLE = 256  # queries
_BLOCK_DOCS, _BLOCK_POSTINGS = 1 << 12, 1 << 18
_UNIT = 10**6  # more than a word of weight 1 can contribute
_BUNDLE_SCHEMA = "bundle long, block long, query long, words array<long>, weights array<long>, owners array<int>, docs array<long>, ids array<long>, scores array<long>"


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for every different word of a text, and one for the empty word with the text's length."""
    for batch in batches:
        docs, ids, sizes, words, times = [], [], [], [], []
        for last, (doc, name, text) in enumerate(batch[["doc", "id", "text"]].itertuples(index=False), 1 - len(batch)):
            counts = Counter(_WORD.findall((text or "").translate(_SMALL)))
            if counts:
                counts[""] = counts.total()
                docs.append(doc)
                ids.append(name)
                sizes.append(len(counts))
                words += counts.keys()
                times += counts.values()
            if words and (len(words) >= _ROWS or not last):
                times = np.array(times)
                lengths = times[np.cumsum(sizes) - 1]
                yield pd.DataFrame({"doc": np.repeat(docs, sizes), "id": np.repeat(ids, sizes), "length": np.repeat(lengths, sizes), "word": words, "times": times})
                docs, ids, sizes, words, times = [], [], [], [], []


def count_words(texts: DataFrame) -> DataFrame:
    """Words of texts in ``doc``, ``id`` and ``text``: these two, the ``length`` in words, ``word`` and its ``times``.

    The empty word stands for all words of a text. Texts without words have no rows.
    """
    return texts.select("doc", "id", "text").mapInPandas(_count_words, "doc long, id long, length long, word string, times long")


def _serve(owner: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Add an owner's words to the scores that a bundle carries for a block of documents."""

    def serve(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("word", kind="stable")
        words, starts = np.unique(postings["word"].to_numpy(), return_index=True)
        spans = dict(zip(words, zip(starts, np.append(starts, len(postings))[1:], strict=True), strict=True))
        carried = [np.asarray(d, dtype=np.int64) for d in bundle["docs"]]
        posted = postings["doc"].to_numpy(dtype=np.int64)
        docs, first = np.unique(np.concatenate([posted, *carried]), return_index=True)
        ids = np.concatenate([postings["id"].to_numpy(dtype=np.int64), *(np.asarray(i, dtype=np.int64) for i in bundle["ids"])])[first]
        at, gains = np.searchsorted(docs, posted), postings["gain"].to_numpy(dtype=np.int64)
        out = []
        for query, known in zip(bundle.itertuples(index=False), carried, strict=True):
            scores = np.zeros(len(docs), dtype=np.int64)
            scores[np.searchsorted(docs, known)] = query.scores
            for word, weight, by in zip(query.words, query.weights, query.owners, strict=True):
                if by == owner and word in spans:
                    span = slice(*spans[word])
                    scores[at[span]] += weight * gains[span]
            kept = np.flatnonzero(scores)
            if len(kept) > k:
                # What later owners can add at most does not lift a document above k that are further ahead.
                ahead = -np.partition(-scores[kept], k - 1)[k - 1]
                kept = kept[scores[kept] + _UNIT * int(query.weights[query.owners > owner].sum()) >= ahead]
            out.append((*query[:6], docs[kept], ids[kept], scores[kept]))
        return pd.DataFrame(out, columns=bundle.columns)

    return serve


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_column: str = "item_id",
    query_text_column: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every query: query, ``rank`` from 1, document and ``score``, all above 0.

    Words are runs of letters, digits and characters beyond ASCII; A-Z is lower-cased. A word weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where df of N documents with words hold it. A document in which it stands
    tf times gets that weight times ``10^9 tf div (1000 tf + 20 m)``, where m is 50 for an empty document and 100 for
    one of mean length. Equal scores are ranked by id. NULL and wordless texts match nothing. Documents
    without an id take no part. Rows that share an id are documents of their own, as are queries.
    """
    asked = materialize(queries.select(F.monotonically_increasing_id().alias("doc"), F.col(query_column).alias("name"), F.col(query_text_column).alias("text")))
    terms = materialize(count_words(asked.withColumn("id", F.col("doc"))).where("word != ''").select(F.col("doc").alias("query"), "word"))
    # The empty word is looked up too: its postings tell how many documents there are and how long.
    numbers = terms.select("word").distinct().select("word", F.monotonically_increasing_id().alias("number"))
    every = docs.sparkSession.range(1).select(F.lit("").alias("word"), F.lit(-1).cast("long").alias("number"))
    numbers = bounded_broadcast(numbers.unionByName(every))

    texts = docs.where(F.col(id_column).isNotNull()).select(F.monotonically_increasing_id().alias("doc"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    postings = materialize(count_words(texts).join(numbers, "word").select("doc", "id", "length", "number", "times"))
    held = bounded_broadcast(postings.groupBy("number").agg(F.count("*").alias("df"), F.sum("times").alias("total")))
    total = held.agg(F.sum("df").alias("postings"), *[F.max(F.when(F.col("number") == -1, F.col(c))).alias(c) for c in ("df", "total")]).first()
    count, length = total["df"] or 0, total["total"] or 1

    owner = F.lit(len(_OWNERS) - 1)
    for number, share in reversed([*enumerate(_OWNERS[:-1])]):
        owner = F.when(F.col("df") <= share * count, number).otherwise(owner)
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1))).cast("long")
    weighed = held.where("number >= 0").select("number", owner.cast("int").alias("owner"), weight.alias("weight"))

    bundles = asked.count() // _BUNDLE + 1
    blocks = max(count // _BLOCK_DOCS, (total["postings"] or 0) // _BLOCK_POSTINGS) + 1
    in_bundle = terms.join(numbers, "word").join(weighed, "number").withColumn("bundle", F.col("query") % bundles)
    nothing = F.array().cast("array<long>")
    carried = (
        in_bundle.groupBy("bundle", "query")
        .agg(F.sort_array(F.collect_list(F.struct("number", "weight", "owner"))).alias("t"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .select("bundle", F.col("block").cast("long"), "query", *[F.col(f"t.{c}").alias(a) for c, a in (("number", "words"), ("weight", "weights"), ("owner", "owners"))], *[nothing.alias(c) for c in ("docs", "ids", "scores")])
    )
    users = bounded_broadcast(in_bundle.select("bundle", "number", "owner").distinct())
    m = F.lit(50) + F.expr(f"(50 * length * {count}L) div {length}L")
    gains = postings.withColumn("m", m).select("doc", "id", "number", F.expr("(1000000000 * times) div (1000 * times + 20 * m)").alias("gain"), (F.col("doc") % blocks).alias("block"))
    for number in range(len(_OWNERS)):
        owned = gains.join(users.where(F.col("owner") == number), "number").select("bundle", "block", F.col("number").alias("word"), "doc", "id", "gain")
        carried = carried.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInPandas(_serve(number, k), _BUNDLE_SCHEMA)

    best = carried.select("query", F.explode(F.arrays_zip("scores", "ids", "docs")).alias("d")).select("query", "d.*")
    order = Window.partitionBy("query").orderBy(F.desc("scores"), "ids", "docs")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = asked.select(F.col("doc").alias("query"), "name")
    return ranked.join(bounded_broadcast(names), "query").select(F.col("name").alias(query_column), "rank", F.col("ids").alias(id_column), F.col("scores").alias("score"))
