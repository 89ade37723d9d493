"""Approximate nearest neighbours by Euclidean distance, on a neighbour graph built with NN-descent.

Equal vectors form one node. A first graph links each node to the nearest ones in a few small blocks of
vectors that fall on the same side of random planes. NN-descent then improves it: every node is compared
with the neighbours of its neighbours, and both ends of a pair keep it if it is closer than what they have.
Queries walk the graph greedily: the best nodes found so far are expanded until none is new. Distances
that decide the result are computed on the original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

BLOCK = 512
# Most nodes linking to one node that a task compares at once.
PIECE = 4096
_EDGES = "node long, other long, distance float"


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` is not NULL or zero and has only finite components, of the usual length."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where("id is not null and size(vector) > 0").where(~bad & F.exists("vector", lambda x: x != 0))
    usual = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("vector") == (usual["size"] if usual else 0))


def _nodes(vectors: DataFrame, keep: int) -> DataFrame:
    """One row per different vector: ``node`` (its smallest id), ``vector``, and its ``keep`` smallest ids.

    More ids of one vector can never be among the nearest, since equal distances go to smaller ids.
    A vector that very many rows share is first thinned out in separate parts.
    """
    hashed = vectors.select("id", F.xxhash64("vector").alias("print"))
    part = Window.partitionBy("print", F.pmod(F.xxhash64("id"), F.lit(512))).orderBy("id")
    thinned = hashed.withColumn("place", F.row_number().over(part)).where(F.col("place") <= keep)
    whole = Window.partitionBy("print").orderBy("id")
    few = thinned.withColumn("place", F.row_number().over(whole)).where(F.col("place") <= keep)
    members = few.groupBy("print").agg(F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("members"))
    return members.join(vectors, members["node"] == vectors["id"]).select("node", "vector", "members")


def _distance(a: str, b: str) -> Column:
    squares = F.zip_with(F.col(a), F.col(b), lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float32)


def _nearest_in_block(rows: pd.DataFrame, degree: int) -> pd.DataFrame:
    nodes, vectors = rows["node"].to_numpy(), _matrix(rows["vector"])
    squares = (vectors**2).sum(axis=1)
    apart = np.maximum(squares[:, None] + squares[None, :] - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, : min(degree, len(nodes) - 1)]
    exact = np.sqrt(((vectors[:, None, :] - vectors[near]) ** 2).sum(axis=2))
    return pd.DataFrame({"node": np.repeat(nodes, near.shape[1]), "other": nodes[near].ravel(), "distance": exact.ravel()})


def _blocks(batches: Iterator[pd.DataFrame], degree: int) -> Iterator[pd.DataFrame]:
    rest = pd.DataFrame({"node": [], "vector": []})
    for batch in batches:
        rest = pd.concat([rest, batch]) if len(rest) else batch
        while len(rest) >= 2 * BLOCK:
            yield _nearest_in_block(rest.iloc[:BLOCK], degree)
            rest = rest.iloc[BLOCK:]
    if len(rest) > 1:
        yield _nearest_in_block(rest, degree)


def _closest(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` nearest others of every node, as sorted array ``near`` of (distance, other)."""
    best = F.slice(F.array_sort(F.collect_set(F.struct("distance", "other"))), 1, degree)
    return edges.groupBy("node").agg(best.alias("near"))


def _place(vector: Column, directions: np.ndarray) -> Column:
    """On which side of the planes a vector lies, as one number, and how far along the first direction."""

    @F.pandas_udf("struct<side:long,along:float>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        values = _matrix(vectors).reshape(-1, directions.shape[1]) @ directions.T
        bits = 1 << np.arange(values.shape[1] - 1, dtype=np.int64)
        return pd.DataFrame({"side": (values[:, 1:] > 0) @ bits, "along": values[:, 0].astype(np.float32)})

    return place(vector)


def _first_graph(nodes: DataFrame, count: int, dimensions: int, degree: int, trees: int) -> DataFrame:
    edges = None
    rng = np.random.default_rng(5)
    planes = max(0, int(np.ceil(np.log2(max(1, count / BLOCK)))))
    parts = max(1, count // (8 * BLOCK))
    for _ in range(trees):
        placed = nodes.select("node", "vector", _place(F.col("vector"), rng.normal(size=(planes + 1, dimensions))).alias("place"))
        found = (
            placed.repartitionByRange(parts, "place.side", "place.along", "node")
            .sortWithinPartitions("place.side", "place.along", "node")
            .select("node", "vector")
            .mapInPandas(partial(_blocks, degree=degree), _EDGES)
        )
        edges = found if edges is None else edges.unionByName(found)
    return materialize(_closest(edges, degree))


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distances between the nodes that link to one node and those it links to, offered to both ends.

    Rows come sorted by ``through`` and ``piece``, in each the linked nodes before the linking (``incoming``) ones.
    Only the linked nodes of one node are kept between batches. Pairs whose links are both old were compared before.
    """
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        vectors = np.frombuffer(b"".join(rows["vector"]), dtype=np.float32).reshape(len(rows), -1)
        nodes, worst, fresh, incoming = (rows[c].to_numpy() for c in ("node", "worst", "fresh", "incoming"))
        group = rows.groupby(["through", "piece"], sort=False).ngroup().to_numpy()
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        linked = np.bincount(group, weights=~incoming).astype(np.int64)
        linking = np.flatnonzero(incoming)
        for start in range(0, len(linking), 1024):
            some = linking[start : start + 1024]
            counts = linked[group[some]]
            a = np.repeat(some, counts)
            b = np.repeat(first[group[some]] - np.cumsum(counts) + counts, counts) + np.arange(len(a))
            new = (fresh[a] | fresh[b]) & (nodes[a] != nodes[b])
            a, b = a[new], b[new]
            distance = np.sqrt(((vectors[a] - vectors[b]) ** 2).sum(axis=1))
            closer, welcome = distance < worst[a], distance < worst[b]
            yield pd.DataFrame(
                {
                    "node": np.r_[nodes[a[closer]], nodes[b[welcome]]],
                    "other": np.r_[nodes[b[closer]], nodes[a[welcome]]],
                    "distance": np.r_[distance[closer], distance[welcome]],
                }
            )
        kept = rows[(group == group[-1]) & ~incoming] if len(rows) else None


def _packed(vector: Column) -> Column:
    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, dtype=np.float32).tobytes() for v in vectors], dtype=object)

    return pack(vector)


def _worst(degree: int) -> Column:
    """The distance that a new neighbour of a node must beat."""
    full = F.size("near") >= degree
    return F.when(full, F.element_at("near", -1)["distance"]).otherwise(F.lit(float("inf")).cast("float")).alias("worst")


def _links(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.explode("near.other").alias("other"))


def _offers(graph: DataFrame, packed: DataFrame, degree: int) -> DataFrame:
    """Edges found by comparing the nodes that link to a node with those it links to.

    ``graph`` also has ``had``, the neighbours before the last round. Every row that moves holds one vector.
    The nodes that link to one node are dealt out in pieces if they are many.
    """
    links = graph.select("node", "had", F.explode("near.other").alias("other")).select("node", "other", (~F.array_contains("had", F.col("other"))).alias("fresh"))
    pieces = links.groupBy(F.col("other").alias("through")).agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"))
    pieces = bounded_broadcast(pieces.where("pieces > 1"))
    many = F.coalesce("pieces", F.lit(1))
    linked = links.select(F.col("node").alias("through"), F.col("other").alias("node"), "fresh", F.lit(False).alias("incoming")).join(pieces, "through", "left")
    linking = links.select(F.col("other").alias("through"), "node", "fresh", F.lit(True).alias("incoming")).join(pieces, "through", "left")
    sides = linked.withColumn("piece", F.explode(F.sequence(F.lit(0), many - 1))).unionByName(linking.withColumn("piece", F.pmod(F.hash("node"), many)))
    rows = sides.drop("pieces").join(graph.select("node", _worst(degree)).join(packed, "node"), "node")
    return rows.repartition("through", "piece").sortWithinPartitions("through", "piece", "incoming").mapInPandas(_compare, _EDGES)


def neighbour_graph(nodes: DataFrame, packed: DataFrame, degree: int = 16, trees: int = 4, rounds: int = 4) -> DataFrame:
    """Approximate nearest neighbours of every node: ``node`` and ``near``, a sorted array of (distance, other).

    ``packed`` has the vectors of ``nodes`` as bytes.
    """
    count, dimensions = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    graph = _first_graph(nodes, count, dimensions or 1, degree, trees).withColumn("had", F.array().cast("array<bigint>"))
    for _ in range(rounds):
        current = graph.select("node", F.inline("near")).select("node", "other", "distance")
        closest = _closest(current.unionByName(_offers(graph, packed, degree)), degree)
        graph = materialize(closest.join(graph.select("node", F.col("near.other").alias("had")), "node"))
    return graph.drop("had")


def _apart(a: str, b: str) -> Column:
    """Distance between packed vectors, in single precision."""

    @F.pandas_udf("float")
    def apart(left: pd.Series, right: pd.Series) -> pd.Series:
        one, other = (np.frombuffer(b"".join(side), dtype=np.float32).reshape(len(side), -1) for side in (left, right))
        return pd.Series(np.sqrt(((one - other) ** 2).sum(axis=1)))

    return apart(a, b)


def _search(queries: DataFrame, entries: DataFrame, links: DataFrame, packed: DataFrame, width: int) -> DataFrame:
    """Best ``width`` nodes that each query reaches: ``query``, ``node``.

    ``queries`` has ``query`` and the packed ``target``; ``entries`` the nodes where they start, with
    distances. Every round expands what is among the best and was not expanded before.
    """
    best = Window.partitionBy("query").orderBy("distance", "node")
    known = materialize(entries.withColumn("done", F.lit(False)))
    while True:
        frontier = known.where(~F.col("done")).join(links, "node").select("query", F.col("other").alias("node")).distinct()
        unseen = frontier.join(known.select("query", "node"), ["query", "node"], "left_anti")
        reached = unseen.join(packed, "node").join(queries, "query").select("query", "node", _apart("target", "vector").alias("distance"), F.lit(False).alias("done"))
        merged = known.withColumn("done", F.lit(True)).unionByName(reached)
        known = materialize(merged.withColumn("place", F.row_number().over(best)).where(F.col("place") <= width).drop("place"))
        if known.where(~F.col("done")).isEmpty():
            return known.select("query", "node")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    degree: int = 24,
    trees: int = 4,
    rounds: int = 4,
    width: int = 192,
    starts: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries`` (same columns), itself excepted.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``, the Euclidean distance; ties go to the
    smaller id. Vectors that are NULL, zero, of unusual length or hold a NULL or non-finite component take no
    part on either side. Ids must be unique. Other columns are ignored. With fewer rows, all are returned.
    """
    cut = lambda df: _usable(df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")))
    nodes = materialize(_nodes(cut(vectors), k + 1))
    asked = materialize(cut(queries).select(F.col("id").alias("query"), F.col("vector").alias("target")))
    packed = materialize(nodes.select("node", _packed(F.col("vector")).alias("vector")))
    links = _links(neighbour_graph(nodes, packed, degree, trees, rounds))

    # Walks start at the query's own vector, if it is in the graph, and at a fixed set of nodes.
    fixed = [r["node"] for r in nodes.select("node").orderBy(F.xxhash64("node"), "node").limit(starts).collect()]
    own = asked.join(nodes, F.xxhash64("target") == F.xxhash64("vector")).select("query", "node")
    spread = asked.select("query", F.explode(F.array(*map(F.lit, fixed)).cast("array<bigint>")).alias("node"))
    entries = own.unionByName(spread).distinct().join(nodes.select("node", "vector"), "node").join(asked, "query")
    entries = entries.select("query", "node", _distance("target", "vector").cast("float").alias("distance"))
    reached = _search(asked.select("query", _packed(F.col("target")).alias("target")), entries, links, packed, width)

    near = reached.join(nodes, "node").join(asked, "query").select("query", _distance("target", "vector").alias("score"), F.explode("members").alias("found"))
    best = Window.partitionBy("query").orderBy("score", "found")
    ranked = near.where("found <> query").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("found").alias(id_column), "score")
