"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize
from tablekit.plans.loads import LOAD_ORDER_DETAILS_SQL, accepted_rows

BLOCK = 256  # products of an order that are paired in one row


def pairs_within(rows: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """Every pair of items of a group once, as ``item_a`` < ``item_b``. Takes each item of a group once.

    Items of large groups are dealt into blocks, and every two blocks are paired on their own. So no task holds a whole
    large group, and a group's pairs come from many tasks.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    large = bounded_broadcast(sizes.where(F.col("_size") > block).select(group, F.ceil(F.col("_size") / block).cast("int").alias("_blocks")))
    dealt = rows.join(large, group, "left").select(
        group, F.col(item).alias("_item"), F.coalesce("_blocks", F.lit(1)).alias("_blocks"), F.coalesce(F.pmod(F.xxhash64(item), "_blocks"), F.lit(0)).cast("int").alias("_own")
    )
    meetings = dealt.select(group, "_item", "_own", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other"))
    of = lambda side: F.sort_array(F.collect_list(F.when(side, F.col("_item"))))
    first = F.col("_own") <= F.col("_other")
    gathered = meetings.groupBy(group, F.least("_own", "_other").alias("_low"), F.greatest("_own", "_other").alias("_high")).agg(
        of(first).alias("_a"), of(~first).alias("_b")
    )
    # Within a block, an item meets those behind it; between blocks, it meets all of the other.
    inside = F.col("_low") == F.col("_high")
    each = gathered.select("_a", "_b", inside.alias("_inside"), F.posexplode("_a").alias("_at", "_x"))
    others = F.when(F.col("_inside"), F.slice("_a", F.col("_at") + 2, F.greatest(F.size("_a") - F.col("_at") - 1, F.lit(0)))).otherwise(F.col("_b"))
    return each.select("_x", F.explode(others).alias("_y")).select(F.least("_x", "_y").alias(f"{item}_a"), F.greatest("_x", "_y").alias(f"{item}_b"))


def products_bought_together(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Pairs of products that share an order: how many they share, and how much more often than by chance (``lift``)."""
    lines = materialize(accepted_rows(spark, data_dir, "order_details", loaded_dir).select("detorder_no", "product_no"))
    orders = lines.agg(F.count_distinct("detorder_no")).first()[0]
    sold = bounded_broadcast(lines.groupBy("product_no").agg(F.count("*").alias("orders")))
    together = pairs_within(lines, "detorder_no", "product_no").groupBy("product_no_a", "product_no_b").agg(F.count("*").alias("orders_together"))
    side = lambda s: sold.select(F.col("product_no").alias(f"product_no_{s}"), F.col("orders").alias(f"orders_{s}"))
    return together.join(side("a"), "product_no_a").join(side("b"), "product_no_b").select(
        F.col("product_no_a").alias("product_a"),
        F.col("product_no_b").alias("product_b"),
        "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS ({LOAD_ORDER_DETAILS_SQL}), sold AS (SELECT product_no, count(*) AS n FROM l GROUP BY 1),
pairs AS (
  SELECT a.product_no AS product_a, b.product_no AS product_b, count(*) AS orders_together
  FROM l a JOIN l b ON a.detorder_no = b.detorder_no AND a.product_no < b.product_no GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, sa.n AS orders_a, sb.n AS orders_b,
       orders_together * (SELECT count(DISTINCT detorder_no) FROM l)::DOUBLE / (sa.n::DOUBLE * sb.n) AS lift
FROM pairs JOIN sold sa ON sa.product_no = product_a JOIN sold sb ON sb.product_no = product_b
"""
