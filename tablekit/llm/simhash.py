"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

Fingerprints are ordered by their bit counts and packed into tiles of a fixed number of values.
Two fingerprints within a few bits of each other also have bit counts that close, in total and in
every quarter, so most pairs of tiles are skipped by their ranges of bit counts alone. The others
are compared completely with numpy. A pair of tiles reports a spanning set of links, at most one
per fingerprint, so a group of thousands of near copies never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tablekit.llm.components import connected_components
from tablekit.operators.joins import bounded_broadcast, materialize

TILE = 4096
_COUNTS = ["bits", "q0", "q1", "q2", "q3"]


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, as an unsigned number.

    A-Z are lower-cased, words are separated by ASCII whitespace, and repeated shingles count
    repeatedly. Fewer words than a shingle form one shingle; no words (or NULL) give zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of SimHash fingerprints, as signed longs with the same 64 bits."""

    @F.pandas_udf(LongType())
    def _fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return _fingerprints(text)


def fingerprint_text(value: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _pack(batches: Iterator[pd.DataFrame], tile: int) -> Iterator[pd.DataFrame]:
    """Sorted rows to tiles: packed fingerprints and node numbers with their ranges of bit counts."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        while len(rest) >= tile:
            yield _tile(rest.iloc[:tile])
            rest = rest.iloc[tile:]
    if rest is not None and len(rest):
        yield _tile(rest)


def _tile(rows: pd.DataFrame) -> pd.DataFrame:
    counts = rows[_COUNTS]
    return pd.DataFrame(
        {
            "tile": [int(rows["node"].iloc[0])],
            "low": [counts.min().tolist()],
            "high": [counts.max().tolist()],
            "prints": [rows["print"].to_numpy(np.int64).tobytes()],
            "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
        }
    )


def _join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of linked positions; ``group`` holds each position's smallest member so far."""
    while True:
        a, b = group[left], group[right]
        apart = a != b
        if not apart.any():
            return group
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(group, group[group]):
            group = group[group]


def _spanning_links(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """For the positions of ``a`` followed by ``b``: the smallest position each is linked to."""
    group = np.arange(len(a) + len(b))
    for start in range(0, len(a), 32):
        near = np.bitwise_count(a[start : start + 32, None] ^ b[None, :]) <= radius
        if near.any():
            left, right = np.nonzero(near)
            group = _join_groups(group, left + start, right + len(a))
    return group


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for prints_a, nodes_a, prints_b, nodes_b in batch.itertuples(index=False):
            a, b = np.frombuffer(prints_a, np.uint64), np.frombuffer(prints_b, np.uint64)
            nodes = np.concatenate([np.frombuffer(nodes_a, np.int64), np.frombuffer(nodes_b, np.int64)])
            group = _spanning_links(a, b, radius)
            linked = group != np.arange(len(group))
            yield pd.DataFrame({"node": nodes[linked], "other": nodes[group[linked]]})


def near_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` differing bits of each other.

    ``prints`` has distinct ``print`` values and the ``node`` (bigint) that stands for each.
    The links (``node``, ``other``) connect exactly what the complete list of close pairs would.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("print", s).bitwiseAND(F.lit(0xFFFF))) for s in (0, 16, 32, 48)]
    counted = prints.select("node", "print", F.bit_count("print").alias("bits"), *[q.alias(f"q{i}") for i, q in enumerate(quarters)])
    order = [*_COUNTS, "print"]
    parts = max(1, -(-counted.count() // tile))
    tiles = materialize(
        counted.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInPandas(
            partial(_pack, tile=tile),
            "tile long, low array<int>, high array<int>, prints binary, nodes binary",
        )
    )
    # Tiles meet on a total bit count that one holds and the other can reach, then on all ranges.
    span = tiles.select("tile", "low", "high")
    held = span.select(F.struct("tile", "low", "high").alias("b"), F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("bits"))
    reach = F.sequence(F.col("low")[0] - radius, F.col("high")[0] + radius)
    reached = span.select(F.struct("tile", "low", "high").alias("a"), F.explode(reach).alias("bits"))
    gaps = [F.greatest(F.col("a.low")[i] - F.col("b.high")[i], F.col("b.low")[i] - F.col("a.high")[i], F.lit(0)) for i in range(1, 5)]
    pairs = (
        reached.join(held, "bits")
        .where((F.col("a.tile") <= F.col("b.tile")) & (sum(gaps) <= radius))
        .select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
        .distinct()
    )
    side = lambda name: tiles.select(F.col("tile").alias(name), F.col("prints").alias(f"prints_{name}"), F.col("nodes").alias(f"nodes_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("prints_a", "nodes_a", "prints_b", "nodes_b")
    return both.mapInPandas(partial(_compare, radius=radius), "node long, other long")


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest id
    among all documents reachable through fingerprints that differ in at most ``radius`` bits.
    Documents without words have fingerprint zero and are linked like any other. Rows sharing an id
    count as one document; rows with a NULL id keep a fingerprint but belong to no group of their
    own (``component_id`` is that of equal texts, or NULL). Other columns are ignored.
    """
    prints = materialize(
        docs.select(F.col(id_column).cast("long").alias("id"), fingerprint(F.col(text_column), shingle_words).alias("print"))
    )
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("node")).where("node is not null"))
    groups = connected_components(near_links(nodes, radius))
    known = nodes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(known, "print", "left").select(
        F.col("id").alias(id_column), fingerprint_text("print").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group, with all its columns.

    Rows without an id are kept, since nothing tells which document they are.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, radius)
    repeats = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(bounded_broadcast(repeats), id_column, "left_anti")
