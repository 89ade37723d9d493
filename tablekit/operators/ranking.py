"""Global sort positions without gathering the table into one task.

``with_position`` gives each row ``pos`` = 1 + the number of rows strictly before it in a
total order over the sort columns; rows tied on every sort column share a position (SQL
``RANK``). Spark's own ``rank()`` over an unpartitioned window moves every row into a single
partition, so it is computed here in a distributed way:

1. count rows per distinct sort key (partial aggregation, so repeated keys are cheap);
2. range-partition the distinct keys in sort order and store them with their partition number,
   since the boundaries are sampled and need not come out the same twice;
3. inside each range partition, a running sum of counts gives positions relative to the
   partition; one row per partition, a table bounded by the partition count, gives offsets;
4. join the positions back to the rows on the sort key (null-safe).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize


@dataclass(frozen=True)
class SortKey:
    """One sort column: direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def order(self, name: str | None = None) -> Column:
        c = F.col(name or self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, True, nulls_first)


def with_position(df: DataFrame, keys: list[SortKey], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the rank of each row under ``keys``, ties sharing a position.

    The result is not ordered; call ``sorted_by_position`` to deliver rows in order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [k.column for k in keys]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = materialize(
        counts.repartitionByRange(n_parts, *[k.order() for k in keys]).withColumn("_part", F.spark_partition_id())
    )
    within = Window.partitionBy("_part").orderBy(*[k.order() for k in keys]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ordered.withColumn("_before", F.sum("_cnt").over(within) - F.col("_cnt"))
    # One row per range partition: a table no larger than the partition count.
    sizes = local.groupBy("_part").agg(F.sum("_cnt").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    ranks = local.join(F.broadcast(offsets), "_part").select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
        (F.col("_offset") + F.col("_before") + 1).cast("bigint").alias(name),
    )
    cond = None
    for i, c in enumerate(cols):
        term = df[c].eqNullSafe(ranks[f"_k{i}"])
        cond = term if cond is None else cond & term
    return df.join(ranks, cond, "inner").drop(*[f"_k{i}" for i in range(len(cols))])


def sorted_by_position(df: DataFrame, keys: list[SortKey], name: str = "pos") -> DataFrame:
    """Rows with their positions, delivered in position order (a range-partitioned sort).

    Rows that share a position are ordered by a hash of the whole row, so that very many of them
    spread over several partitions.
    """
    return with_position(df, keys, name).orderBy(F.col(name).asc(), F.xxhash64(*df.columns))
