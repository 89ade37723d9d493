"""Which columns look like references to a key of another table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize
from tablekit.plans.specs import LOAD_ORDER
from tablekit.sources.feeds import read_feed

TYPES = ("bigint", "string")


def find_references(tables: dict[str, DataFrame], share: float = 0.95) -> DataFrame:
    """Pairs of columns of one type where nearly all child rows find their value in a parent column that is nearly a key.

    ``share`` is the least share of a parent's rows with different values, and of a child's rows with a match. Rows are
    counted per column and value first. Only columns that can form such a pair, by their numbers of rows and values, meet.
    """
    counts, names = [], []
    for table, rows in tables.items():
        for column, kind in rows.dtypes:
            if kind in TYPES:
                value = F.nullif(F.col(column), F.lit("")) if kind == "string" else F.col(column)
                present = rows.select(value.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("n"))
                counts.append(present.select(F.lit(kind == "string").alias("is_text"), F.col("value").cast("string"), F.lit(len(names)).alias("place"), "n"))
                names.append(F.struct(F.lit(table).alias("table"), F.lit(column).alias("column")))
    held = materialize(reduce(DataFrame.unionByName, counts))
    totals = materialize(held.groupBy("is_text", "place").agg(F.sum("n").alias("rows"), F.count("*").alias("values")))
    child = totals.select("is_text", F.col("place").alias("child"), F.col("rows").alias("child_rows"), F.col("values").alias("child_values"))
    parent = totals.where(F.col("values") / F.col("rows") >= share).select("is_text", F.col("place").alias("parent"), F.col("values").alias("parent_values"))
    # Of a child's values, no more than the parent has can match. Each of the others takes up a row at least.
    most = F.col("child_rows") - F.greatest(F.col("child_values") - F.col("parent_values"), F.lit(0))
    pairs = child.join(parent, "is_text").where((F.col("child") != F.col("parent")) & (most / F.col("child_rows") >= share))
    pairs = F.broadcast(materialize(pairs.drop("is_text", "child_values")))
    children = held.withColumnRenamed("place", "child").join(pairs, "child", "left_semi")
    keys = held.withColumnRenamed("place", "parent").join(pairs, "parent", "left_semi").drop("n")
    shared = children.join(keys, ["is_text", "value"]).groupBy("child", "parent").agg(F.sum("n").alias("matched_rows"), F.count("*").alias("used_values"))
    found = shared.join(pairs, ["child", "parent"]).where(F.col("matched_rows") / F.col("child_rows") >= share)
    name = F.array(*names)
    return found.select(
        name[F.col("child")]["table"].alias("child_table"), name[F.col("child")]["column"].alias("child_column"),
        name[F.col("parent")]["table"].alias("parent_table"), name[F.col("parent")]["column"].alias("parent_column"),
        "child_rows", "matched_rows", "parent_values", "used_values",
    )


def discover_references(spark: SparkSession, data_dir: str, share: float = 0.95) -> DataFrame:
    """Columns of the raw feeds that look like foreign keys, to decide which to declare."""
    return find_references({spec.name: read_feed(spark, data_dir, spec.name) for spec in LOAD_ORDER}, share)
