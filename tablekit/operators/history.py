"""Dated versions: which values a record had from when to when.

Rows are sorted by key and time over all tasks, so a record with very many rows is spread over several of them by
time. Each part is compared row by row with the row before. What happens at the edges of the parts is
worked out on a table of one row per part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize


def agreeing_moments(rows: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """One row per key and time: ``_values``, and whether all rows of that time ``_agree`` on them."""
    state = F.struct(*values)
    moments = rows.groupBy(key, at).agg(F.min(state).alias("_values"), F.max(state).alias("_most"))
    return moments.select(key, at, "_values", F.col("_values").eqNullSafe(F.col("_most")).alias("_agree"))


def dated_versions(moments: DataFrame, key: str, at: str) -> DataFrame:
    """Versions of each key: ``key``, ``version`` from 1, the fields of ``_values``, ``valid_from``, ``valid_to``, ``is_current``.

    Takes one row per key and time ``at``, neither of them NULL. A version starts with the first row of its key and with
    each row whose values differ from those of the row before; NULL equals NULL.
    """
    parts = materialize(moments.repartitionByRange(key, at).select(F.spark_partition_id().alias("_part"), key, at, "_values"))
    in_part = Window.partitionBy("_part").orderBy(key, at)
    by_part = Window.orderBy("_part")  # over tables of one row per part

    last = parts.groupBy("_part").agg(F.max(F.struct(key, at, "_values")).alias("_last"))
    before = last.select("_part", F.lag("_last").over(by_part).alias("_edge"))
    compared = parts.join(F.broadcast(before), "_part").withColumn("_before", F.coalesce(F.lag(F.struct(key, at, "_values")).over(in_part), F.col("_edge")))
    same = F.coalesce(F.col(f"_before.{key}") == F.col(key), F.lit(False)) & F.col("_before._values").eqNullSafe(F.col("_values"))
    counted = compared.withColumn("_starts", (~same).cast("long")).withColumn(
        "_count", F.sum("_starts").over(Window.partitionBy("_part", key).orderBy(at).rowsBetween(Window.unboundedPreceding, 0))
    )
    counted = materialize(counted.select("_part", key, at, "_values", "_starts", "_count"))

    # A key that goes on in the next part goes on counting there.
    ends = counted.groupBy("_part").agg(F.max(F.struct(key, "_count")).alias("_end")).select("_part", "_end.*")
    so_far = ends.withColumn("_count", F.sum("_count").over(Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)))
    carried = so_far.select("_part", F.lag(F.struct(F.col(key).alias("of"), F.col("_count").alias("count"))).over(by_part).alias("_carried"))
    earlier = F.when(F.col("_carried.of") == F.col(key), F.col("_carried.count")).otherwise(0)
    starts = counted.where("_starts = 1").join(F.broadcast(carried), "_part").withColumn("version", (F.col("_count") + earlier).cast("int"))

    following = starts.select(F.col(key).alias("_key"), (F.col("version") - 1).alias("_after"), F.col(at).alias("valid_to"))
    ended = starts.join(following, (F.col(key) == F.col("_key")) & (F.col("version") == F.col("_after")), "left")
    return ended.select(key, "version", "_values.*", F.col(at).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
