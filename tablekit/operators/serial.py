"""Row-by-row insert semantics under several unique keys, computed in parallel rounds.

A serial loader takes rows one at a time in a given order and accepts a row when no
accepted row holds any of its unique-key values (NULL values hold nothing); rejected rows
block nothing. Scanning in order is inherently sequential, so the same result is reached
in rounds, each a handful of grouped minimums and joins:

* a row that comes first, among undecided rows, in every key group it belongs to is
  accepted: every earlier row of those groups was already decided, and an accepted one
  would have removed it;
* undecided rows that share a key value with a row accepted in this round come after it,
  so they are rejected.

The first undecided row overall is always accepted, so every round makes progress; on real
data a few rounds decide everything. Undecided rows are materialised between rounds, which
bounds the lineage, and the grouped minimums use partial aggregation, so a key value held
by a large share of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

ORDER = "_order"


def order_struct(columns: list[str], tie_breaker: str) -> Column:
    """A struct that compares like ascending ``columns`` with NULLs after values, then ``tie_breaker``."""
    fields = []
    for i, c in enumerate(columns):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields, F.col(tie_breaker).alias("_tb"))


def serial_accept(
    rows: DataFrame, order_columns: list[str], unique_keys: list[str], row_id: str
) -> DataFrame:
    """Ids of the rows a row-by-row load in ``order_columns`` order would accept.

    ``rows`` must hold ``row_id`` (unique), the ``order_columns`` and the ``unique_keys``
    columns. Returns one column, ``row_id``, of accepted rows.
    """
    undecided = materialize(rows.select(row_id, *unique_keys, order_struct(order_columns, row_id).alias(ORDER)))
    accepted_parts: list[DataFrame] = []
    while True:
        winners = undecided
        for k in unique_keys:
            firsts = undecided.where(F.col(k).isNotNull()).groupBy(k).agg(F.min(ORDER).alias("_first"))
            winners = winners.join(firsts, k, "left").where(
                F.col(k).isNull() | (F.col(ORDER) == F.col("_first"))
            ).drop("_first")
        winners = bounded_broadcast(winners.select(row_id, *unique_keys))
        accepted_parts.append(winners.select(row_id))
        remaining = undecided
        for k in unique_keys:
            held = winners.where(F.col(k).isNotNull()).select(k).distinct()
            remaining = remaining.join(held, k, "left_anti")
        undecided = materialize(remaining)
        if undecided.isEmpty():
            break
    result = accepted_parts[0]
    for part in accepted_parts[1:]:
        result = result.unionByName(part)
    return result
