"""The orders as they stood at any past time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.history import agreeing_moments, dated_versions
from tablekit.operators.joins import SharedKeySets, bounded_broadcast
from tablekit.operators.rules import CODES, INPUT
from tablekit.operators.validate import REASONS, checked_rows
from tablekit.plans.loads import PASSING_ORDERS_SQL, load_result
from tablekit.plans.specs import PURCHASE_ORDERS
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import new_run_folder
from tablekit.sources.tables import TableSpace

VALUES = ["amount", "odate", "cnum", "snum"]


def order_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every correction of an order as a version with the time it was valid.

    Takes all rows that keep the rules of the orders load, its key rule aside. Rows of one order that came at the same
    time count once if they agree; else none of them can be told right, and all are set aside. Stores
    ``order_versions`` and ``order_versions_rejected`` (input rows with their reasons) under ``out_dir`` in one step.
    """
    shared = SharedKeySets()
    staff = load_result(spark, data_dir, "salespeople", {}, shared).accepted
    parents = {"salespeople": staff, "buyers": load_result(spark, data_dir, "buyers", {"salespeople": staff}, shared).accepted}
    rows = checked_rows(read_feed(spark, data_dir, "purchase_orders"), PURCHASE_ORDERS, parents, shared_keys=shared)
    passing = rows.where(F.size(CODES) == 0)
    moments = agreeing_moments(passing, "order_no", "received_at", VALUES)
    versions = dated_versions(moments.where("_agree").drop("_agree"), "order_no", "received_at")

    contested = bounded_broadcast(moments.where("not _agree").select("order_no", "received_at"))
    broken = rows.where(F.size(CODES) > 0).select(f"{INPUT}.*", F.array_sort(CODES).alias(REASONS))
    unclear = passing.join(contested, ["order_no", "received_at"], "left_semi").select(f"{INPUT}.*", F.array(F.lit("contested_values")).alias(REASONS))
    tables = TableSpace(spark, out_dir or new_run_folder(spark, "order-history"))
    tables.change(replace={"order_versions": versions, "order_versions_rejected": broken.unionByName(unclear)})
    return tables.table("order_versions")


def orders_at(versions: DataFrame, moment) -> DataFrame:
    """The orders as they stood at ``moment``."""
    then = F.lit(moment).cast(versions.schema["valid_from"].dataType)
    return versions.where((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))).select("order_no", *VALUES)


ORDER_VERSION_HISTORY_SQL = f"""
WITH ok AS ({PASSING_ORDERS_SQL}), moments AS (
  SELECT order_no, received_at, any_value(row(amount, odate, cnum, snum)) AS v FROM ok
  GROUP BY order_no, received_at HAVING count(DISTINCT row(amount, odate, cnum, snum)) = 1
), compared AS (
  SELECT *, lag(v) OVER w IS DISTINCT FROM v OR row_number() OVER w = 1 AS starts FROM moments WINDOW w AS (PARTITION BY order_no ORDER BY received_at)
), kept AS (
  SELECT DISTINCT c.order_no, ok.amount, ok.odate, ok.cnum, ok.snum, c.received_at FROM compared c
  JOIN ok ON ok.order_no = c.order_no AND ok.received_at = c.received_at WHERE starts
)
SELECT order_no, row_number() OVER w AS version, CAST(amount AS DECIMAL(18,2)) AS amount, odate, cnum, snum,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to, lead(received_at) OVER w IS NULL AS is_current
FROM kept WINDOW w AS (PARTITION BY order_no ORDER BY received_at)
"""
