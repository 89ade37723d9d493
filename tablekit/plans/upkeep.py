"""Keeping loaded tables complete and summaries current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.dates import month_start
from tablekit.operators.checked import append_checked, retry_rejected
from tablekit.operators.joins import SharedKeySets, materialize
from tablekit.plans.specs import DEPOSITS, PURCHASE_ORDERS
from tablekit.sources.tables import TableSpace


def tidy_deposits(deposits: DataFrame) -> DataFrame:
    """Raw deposits without blanks around text, and with year-month-day and slashed dates as the load reads them."""
    date = F.regexp_replace(F.trim("a_date"), r"\A(\d{4})-(\d{2})-(\d{2})\z", "$3-$2-$1")
    date = F.regexp_replace(date, r"\A(\d{1,2})/(\d{1,2})/(\d{4})\z", "$1-$2-$3")
    return deposits.withColumns({"cname": F.trim("cname"), "bname": F.trim("bname"), "a_date": date})


def repair_deposits(tables: TableSpace) -> int:
    """Repair the deposits in quarantine and load those that pass now; returns how many.

    They are marked ``repaired``, and their original values are kept in ``deposits_repairs``.
    """
    return retry_rejected(tables, DEPOSITS, marks={"repaired": F.lit(True)}, repair=tidy_deposits)


SUMMARY, CUSTOMERS = "sales_summary", "sales_summary_customers"
_GROUP = ["snum", "month_start"]


def summarise(orders: DataFrame) -> DataFrame:
    """Orders per salesperson, month and customer; those without a customer are together."""
    return orders.groupBy(*_GROUP, "cnum").agg(
        F.count("*").alias("order_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"), F.max("amount").alias("largest_amount")
    )


def add_orders(tables: TableSpace, batch: DataFrame, batch_id: str, parents: dict[str, DataFrame], shared_keys: SharedKeySets | None = None) -> None:
    """Append a batch of orders and add it to the stored summary, both in one step; a batch added before is left out.

    Which customers a salesperson has served in which month is stored too, so that nobody counts twice.
    """
    done = f"tablekit.batch.{batch_id}"
    if done in tables.properties(PURCHASE_ORDERS.name):
        return

    def summary(accepted: DataFrame, since: int) -> dict[str, dict[str, DataFrame]]:
        orders = accepted.where(F.col("snum").isNotNull() & F.col("odate").isNotNull()).withColumn("month_start", month_start("odate"))
        served, started = summarise(orders), SUMMARY in tables.tables()
        known = tables.table(CUSTOMERS, since) if started else served.select(*_GROUP, "cnum").limit(0)
        served = served.join(known.withColumn("known", F.lit(True)), [*_GROUP, "cnum"], "left")
        # Stored, as both tables are made from it.
        added = materialize(served.withColumn("customer_count", (F.col("cnum").isNotNull() & F.col("known").isNull()).cast("bigint")).drop("known"))
        new, added = added.where("customer_count = 1").select(*_GROUP, "cnum"), added.drop("cnum")
        merged = (tables.table(SUMMARY, since).unionByName(added) if started else added).groupBy(*_GROUP).agg(
            F.sum("order_count").alias("order_count"), F.sum("customer_count").alias("customer_count"),
            F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"), F.max("largest_amount").alias("largest_amount"),
        )
        return {"replace": {SUMMARY: merged}, "append": {CUSTOMERS: new}} if started else {"replace": {SUMMARY: merged, CUSTOMERS: new}}

    append_checked(tables, PURCHASE_ORDERS, batch, parents, {done: "added"}, shared_keys, also=summary)
