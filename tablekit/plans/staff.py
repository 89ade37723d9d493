"""Changes of sales staff that reach into several tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.changes import delete_rows, update_rows
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import new_run_folder
from tablekit.sources.tables import TableSpace

# Tables that name a salesperson in column snum, with the key of their rows.
ROW_KEYS = {"salespeople": "snum", "buyers": "cnum", "purchase_orders": "order_no"}


def hand_over(tables: TableSpace, leaver: int, successor: int) -> str | None:
    """Give the customers and orders of ``leaver`` to ``successor`` and delete the leaver's record.

    All three tables change in one step. Returns None, or why the change was refused; then nothing has changed.
    """
    since = tables.version()
    if leaver == successor:
        return "leaver and successor are the same"
    staff = tables.table("salespeople", since)
    known = {r["snum"] for r in staff.where(F.col("snum").isin(leaver, successor)).select("snum").distinct().collect()}
    if missing := sorted({leaver, successor} - known):
        return f"no salesperson {', '.join(map(str, missing))}"
    theirs = F.col("snum") == leaver
    moved = {name: update_rows(tables.table(name, since), {"snum": F.lit(successor)}, theirs) for name in ("buyers", "purchase_orders")}
    tables.change(replace={"salespeople": delete_rows(staff, theirs), **moved}, since=since)
    return None


def retire_salesperson(spark: SparkSession, data_dir: str, leaver: int = 1001, successor: int = 1002, out_dir: str | None = None) -> DataFrame:
    """Retire a salesperson: their customers and orders go to a successor, then their record is deleted.

    The three tables are kept in ``out_dir`` and copied there from the feeds the first time. Returns the salesperson that
    every row of the three tables names afterwards, also when the change was refused.
    """
    tables = TableSpace(spark, out_dir or new_run_folder(spark, "staff"))
    if missing := set(ROW_KEYS) - set(tables.tables()):
        tables.change(replace={name: read_feed(spark, data_dir, name) for name in sorted(missing)})
    if refused := hand_over(tables, leaver, successor):
        logging.getLogger(__name__).warning("salesperson %s was not retired: %s", leaver, refused)
    parts = [tables.table(name).select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.col("snum").alias("snum")) for name, key in ROW_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


RETIRE_SALESPERSON_SQL = """
SELECT 'salespeople' AS table_name, snum AS row_key, snum FROM salespeople WHERE snum <> 1001
UNION ALL SELECT 'buyers', cnum, CASE WHEN snum = 1001 THEN 1002 ELSE snum END FROM buyers
UNION ALL SELECT 'purchase_orders', order_no, CASE WHEN snum = 1001 THEN 1002 ELSE snum END FROM purchase_orders
"""
