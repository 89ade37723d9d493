"""Sales reports over salespeople, customers (buyers), orders and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.dates import month_start, parse_day_month_year
from tablekit.operators.checks import orphans, repeated_values, valid_references
from tablekit.operators.joins import SharedKeySets, bounded_broadcast, flag_reference, key_set, materialize
from tablekit.operators.ranking import asc, with_position
from tablekit.plans.loads import BUYERS_ACCEPTED_SQL, PURCHASE_ORDERS_ACCEPTED_SQL, SALESPEOPLE_ACCEPTED_SQL, accepted_rows, load_result
from tablekit.plans.sqltext import dmy_date_sql
from tablekit.sources.feeds import read_feed


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, data_dir, name)


# ---------------------------------------------------------------- order lines


def product_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ordered quantity per product code (exact codes; NULL is its own group).

    Partial aggregation before the shuffle keeps a product on a large share of the lines
    from landing whole in one task."""
    od = _read(spark, data_dir, "order_details")
    return od.groupBy("product_no").agg(F.sum("qty_order").cast("decimal(20,0)").alias("total_quantity"))


PRODUCT_QUANTITY_TOTALS_SQL = """
SELECT product_no, CAST(sum(qty_order) AS DECIMAL(20,0)) AS total_quantity FROM order_details GROUP BY product_no
"""


def selected_product_totals(
    spark: SparkSession, data_dir: str, products: tuple[str, ...] = ("P004417", "P000420")
) -> DataFrame:
    """Total ordered quantity of the listed products only; the IN filter reaches the scan."""
    od = _read(spark, data_dir, "order_details").where(F.col("product_no").isin(list(products)))
    return od.groupBy("product_no").agg(F.sum("qty_order").cast("decimal(20,0)").alias("total_quantity"))


SELECTED_PRODUCT_TOTALS_SQL = """
SELECT product_no, CAST(sum(qty_order) AS DECIMAL(20,0)) AS total_quantity FROM order_details
WHERE product_no IN ('P004417', 'P000420') GROUP BY product_no
"""


def order_line_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, product) pairs used by more than one line, or with a missing part."""
    od = _read(spark, data_dir, "order_details").select("detorder_no", "product_no")
    return repeated_values(od, ["detorder_no", "product_no"], include_nulls=True)


ORDER_LINE_KEY_VIOLATIONS_SQL = """
SELECT detorder_no, product_no, count(*) AS row_count FROM order_details GROUP BY detorder_no, product_no
HAVING count(*) > 1 OR detorder_no IS NULL OR product_no IS NULL
"""


# ---------------------------------------------------------------- customers


def buyers_in_cities(
    spark: SparkSession, data_dir: str, cities: tuple[str, ...] = ("Etreetrathoapur", "Daipithainford", "Virar")
) -> DataFrame:
    """Customers located in any of ``cities`` (exact comparison)."""
    b = _read(spark, data_dir, "buyers")
    return b.where(F.col("city").isin(list(cities))).select("cnum", "cname", "city")


BUYERS_IN_CITIES_SQL = """
SELECT cnum, cname, city FROM buyers WHERE city IN ('Etreetrathoapur', 'Daipithainford', 'Virar')
"""


def buyers_with_valid_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose salesperson reference is NULL or names an existing salesperson."""
    return valid_references(_read(spark, data_dir, "buyers"), "snum", _read(spark, data_dir, "salespeople"), "snum")


BUYERS_WITH_VALID_SALESPERSON_SQL = """
SELECT * FROM buyers WHERE snum IS NULL OR snum IN (SELECT snum FROM salespeople)
"""


# ---------------------------------------------------------------- orders as given


def approx_distinct_buyers_per_salesperson(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per salesperson, by mergeable HyperLogLog++ sketches.

    Each task builds a fixed-size sketch per salesperson before the shuffle, so a busy
    salesperson costs no more than any other."""
    po = _read(spark, data_dir, "purchase_orders").where(F.col("snum").isNotNull() & F.col("cnum").isNotNull())
    return po.groupBy("snum").agg(F.approx_count_distinct("cnum", rsd=rsd).cast("double").alias("est_customers"))


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order numbers used by more than one row, and the NULL order number if present."""
    po = _read(spark, data_dir, "purchase_orders").select("order_no")
    return repeated_values(po, ["order_no"], include_nulls=True)


ORDER_KEY_VIOLATIONS_SQL = """
SELECT order_no, count(*) AS row_count FROM purchase_orders GROUP BY order_no HAVING count(*) > 1 OR order_no IS NULL
"""


def order_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer number names no customer; NULL is never an orphan."""
    return orphans(_read(spark, data_dir, "purchase_orders"), "cnum", _read(spark, data_dir, "buyers"), "cnum")


ORDER_ORPHANS_SQL = """
SELECT * FROM purchase_orders WHERE cnum IS NOT NULL AND cnum NOT IN (SELECT cnum FROM buyers WHERE cnum IS NOT NULL)
"""


def order_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with one flag per parent: customer and salesperson reference valid or NULL."""
    po = _read(spark, data_dir, "purchase_orders").select("order_no", "cnum", "snum")
    po = flag_reference(po, "cnum", key_set(_read(spark, data_dir, "buyers"), "cnum", "_cust"), "customer_ok")
    po = flag_reference(po, "snum", key_set(_read(spark, data_dir, "salespeople"), "snum", "_sales"), "salesperson_ok")
    return po.select("order_no", "customer_ok", "salesperson_ok")


ORDER_REFERENCE_FLAGS_SQL = """
SELECT order_no,
       (cnum IS NULL OR cnum IN (SELECT cnum FROM buyers WHERE cnum IS NOT NULL)) AS customer_ok,
       (snum IS NULL OR snum IN (SELECT snum FROM salespeople WHERE snum IS NOT NULL)) AS salesperson_ok
FROM purchase_orders
"""


def _rule_counts(df: DataFrame, table: str, key: str, key_rule: str, row_rules: dict[str, Column]) -> DataFrame:
    """Violations per rule of one table in one pass: a key rule plus row rules.

    Rows are grouped by key once (partial aggregation first); the key rule counts rows whose
    key is NULL or shared, and each row rule counts rows where its condition holds.
    """
    flags = [F.coalesce(cond, F.lit(False)).cast("long").alias(f"_r{i}") for i, cond in enumerate(row_rules.values())]
    per_key = df.select(key, *flags).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(row_rules))]
    )
    totals = per_key.agg(
        F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("_k"),
        *[F.sum(f"_r{i}").alias(f"_r{i}") for i in range(len(row_rules))],
    )
    rows = [F.struct(F.lit(key_rule).alias("rule_name"), F.col("_k").alias("violations"))]
    rows += [F.struct(F.lit(n).alias("rule_name"), F.col(f"_r{i}").alias("violations")) for i, n in enumerate(row_rules)]
    return totals.select(F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "rule_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each named rule of the sales tables as given: keys, NOT NULL names,
    foreign keys and the order-date format. All nine rules always appear."""
    sp = _read(spark, data_dir, "salespeople")
    by = _read(spark, data_dir, "buyers")
    po = _read(spark, data_dir, "purchase_orders")
    sales_keys = key_set(sp, "snum", "_sales")
    cust_keys = key_set(by, "cnum", "_cust")

    by_flagged = flag_reference(by, "snum", sales_keys, "_sp_ok")
    po_flagged = flag_reference(flag_reference(po, "cnum", cust_keys, "_c_ok"), "snum", sales_keys, "_s_ok")
    parts = [
        _rule_counts(sp, "salespeople", "snum", "pk_snum",
                     {"nn_sname": F.col("sname").isNull() | (F.col("sname") == "")}),
        _rule_counts(by_flagged, "buyers", "cnum", "pk_cnum", {
            "nn_cname": F.col("cname").isNull() | (F.col("cname") == ""),
            "fk_salesperson": ~F.col("_sp_ok"),
        }),
        _rule_counts(po_flagged, "purchase_orders", "order_no", "pk_order_no", {
            "fk_customer": ~F.col("_c_ok"),
            "fk_salesperson": ~F.col("_s_ok"),
            "odate_format": F.col("odate").isNotNull() & parse_day_month_year("odate").isNull(),
        }),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CONSTRAINT_REPORT_SQL = f"""
SELECT 'salespeople' AS table_name, 'pk_snum' AS rule_name,
       (SELECT count(*) FROM salespeople s WHERE snum IS NULL OR (SELECT count(*) FROM salespeople t WHERE t.snum = s.snum) > 1) AS violations
UNION ALL SELECT 'salespeople', 'nn_sname', (SELECT count(*) FROM salespeople WHERE sname IS NULL OR sname = '')
UNION ALL SELECT 'buyers', 'pk_cnum',
       (SELECT count(*) FROM buyers b WHERE cnum IS NULL OR cnum IN (SELECT cnum FROM buyers GROUP BY cnum HAVING count(*) > 1))
UNION ALL SELECT 'buyers', 'nn_cname', (SELECT count(*) FROM buyers WHERE cname IS NULL OR cname = '')
UNION ALL SELECT 'buyers', 'fk_salesperson',
       (SELECT count(*) FROM buyers WHERE snum IS NOT NULL AND snum NOT IN (SELECT snum FROM salespeople WHERE snum IS NOT NULL))
UNION ALL SELECT 'purchase_orders', 'pk_order_no',
       (SELECT count(*) FROM purchase_orders WHERE order_no IS NULL
                OR order_no IN (SELECT order_no FROM purchase_orders GROUP BY order_no HAVING count(*) > 1))
UNION ALL SELECT 'purchase_orders', 'fk_customer',
       (SELECT count(*) FROM purchase_orders WHERE cnum IS NOT NULL AND cnum NOT IN (SELECT cnum FROM buyers WHERE cnum IS NOT NULL))
UNION ALL SELECT 'purchase_orders', 'fk_salesperson',
       (SELECT count(*) FROM purchase_orders WHERE snum IS NOT NULL AND snum NOT IN (SELECT snum FROM salespeople WHERE snum IS NOT NULL))
UNION ALL SELECT 'purchase_orders', 'odate_format',
       (SELECT count(*) FROM purchase_orders WHERE odate IS NOT NULL AND {dmy_date_sql('odate')} IS NULL)
"""


# ---------------------------------------------------------------- accepted orders


def _accepted(spark: SparkSession, data_dir: str, loaded_dir: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted salespeople, buyers and orders: from ``loaded_dir`` when they were loaded there, else loaded now."""
    if loaded_dir:
        return tuple(accepted_rows(spark, data_dir, t, loaded_dir) for t in ("salespeople", "buyers", "purchase_orders"))
    shared = SharedKeySets()
    sp = load_result(spark, data_dir, "salespeople", {}, shared).accepted
    by = load_result(spark, data_dir, "buyers", {"salespeople": sp}, shared).accepted
    po = load_result(spark, data_dir, "purchase_orders", {"salespeople": sp, "buyers": by}, shared).accepted
    return sp, by, po


def salesperson_order_totals(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted orders per accepted salesperson, with name and city.

    Orders are aggregated per salesperson before the join, so only one row per salesperson
    meets the salespeople table."""
    sp, _, po = _accepted(spark, data_dir, loaded_dir)
    per = po.where(F.col("snum").isNotNull()).groupBy("snum").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return sp.join(per, "snum").select("snum", "sname", "city", "order_count", "amount_count", "total_amount")


SALESPERSON_ORDER_TOTALS_SQL = f"""
WITH sp AS ({SALESPEOPLE_ACCEPTED_SQL}), po AS ({PURCHASE_ORDERS_ACCEPTED_SQL})
SELECT sp.snum, sp.sname, sp.city, count(*) AS order_count, count(po.amount) AS amount_count,
       CAST(sum(po.amount) AS DECIMAL(28,2)) AS total_amount
FROM sp JOIN po ON sp.snum = po.snum GROUP BY sp.snum, sp.sname, sp.city
"""


def monthly_order_amounts(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted orders per calendar month of the order date: count and total amount."""
    _, _, po = _accepted(spark, data_dir, loaded_dir)
    return (
        po.where(F.col("odate").isNotNull())
        .groupBy(month_start("odate").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    )


MONTHLY_ORDER_AMOUNTS_SQL = f"""
WITH po AS ({PURCHASE_ORDERS_ACCEPTED_SQL})
SELECT CAST(date_trunc('month', odate) AS DATE) AS month_start, count(*) AS order_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM po WHERE odate IS NOT NULL GROUP BY 1
"""


def customer_order_summary(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Each accepted customer with its rating and accepted-order count, total and date span;
    customers without orders are kept with a zero count."""
    _, by, po = _accepted(spark, data_dir, loaded_dir)
    per = po.where(F.col("cnum").isNotNull()).groupBy("cnum").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.min("odate").alias("first_order"),
        F.max("odate").alias("last_order"),
    )
    return by.join(per, "cnum", "left").select(
        "cnum",
        "cname",
        "rating",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "total_amount",
        "first_order",
        "last_order",
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH b AS ({BUYERS_ACCEPTED_SQL}), po AS ({PURCHASE_ORDERS_ACCEPTED_SQL})
SELECT b.cnum, b.cname, b.rating, count(po.order_no) AS order_count, CAST(sum(po.amount) AS DECIMAL(28,2)) AS total_amount,
       min(po.odate) AS first_order, max(po.odate) AS last_order
FROM b LEFT JOIN po ON b.cnum = po.cnum GROUP BY b.cnum, b.cname, b.rating
"""


def orphan_salesperson_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per salesperson number that names no salesperson, how many customers and orders refer
    to it; the choice between loading the missing parent and quarantining the children."""
    known = key_set(_read(spark, data_dir, "salespeople"), "snum", "_known")
    refs = None
    for table, label in (("buyers", "buyer_rows"), ("purchase_orders", "order_rows")):
        rows = _read(spark, data_dir, table).where(F.col("snum").isNotNull())
        orphan = rows.join(known, rows["snum"] == known["_known"], "left_anti")
        counted = orphan.groupBy("snum").agg(F.count(F.lit(1)).alias(label))
        refs = counted if refs is None else refs.join(counted, "snum", "full")
    return refs.select(
        "snum",
        F.coalesce("buyer_rows", F.lit(0)).cast("bigint").alias("buyer_rows"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
    )


ORPHAN_SALESPERSON_REFERENCES_SQL = """
WITH b AS (
  SELECT snum, count(*) AS n FROM buyers
  WHERE snum IS NOT NULL AND snum NOT IN (SELECT snum FROM salespeople WHERE snum IS NOT NULL) GROUP BY snum
), o AS (
  SELECT snum, count(*) AS n FROM purchase_orders
  WHERE snum IS NOT NULL AND snum NOT IN (SELECT snum FROM salespeople WHERE snum IS NOT NULL) GROUP BY snum
)
SELECT coalesce(b.snum, o.snum) AS snum, coalesce(b.n, 0) AS buyer_rows, coalesce(o.n, 0) AS order_rows
FROM b FULL JOIN o ON b.snum = o.snum
"""


def salesperson_commission_due(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Commission due per accepted salesperson on the orders that name them, exact to four decimals.

    A rate above 1 is applied as it stands and flagged, since it is likely a percentage."""
    sp, _, po = _accepted(spark, data_dir, loaded_dir)
    per = po.where(F.col("snum").isNotNull()).groupBy("snum").agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    return sp.join(per, "snum").select(
        "snum", "sname", "comm", "total_amount",
        (F.col("total_amount") * F.col("comm")).cast("decimal(34,4)").alias("commission_due"),
        F.coalesce(F.col("comm") > 1, F.lit(False)).alias("rate_above_one"),
    )


SALESPERSON_COMMISSION_DUE_SQL = f"""
WITH sp AS ({SALESPEOPLE_ACCEPTED_SQL}), po AS ({PURCHASE_ORDERS_ACCEPTED_SQL}),
per AS (SELECT snum, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount FROM po WHERE snum IS NOT NULL GROUP BY snum)
SELECT snum, sname, comm, total_amount, CAST(total_amount * comm AS DECIMAL(34,4)) AS commission_due, coalesce(comm > 1, false) AS rate_above_one
FROM sp JOIN per USING (snum)
"""


def customer_order_cohorts(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Customers by the month of their first order, and how many of them order again in each later month.

    Orders are reduced to one row per customer and month first, so a customer's own rows are no more than the
    months on record, however much they order."""
    _, _, po = _accepted(spark, data_dir, loaded_dir)
    active = po.where(F.col("cnum").isNotNull() & F.col("odate").isNotNull()).select("cnum", month_start("odate").alias("month")).distinct()
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("cnum")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = first.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


CUSTOMER_ORDER_COHORTS_SQL = f"""
WITH po AS ({PURCHASE_ORDERS_ACCEPTED_SQL}),
active AS (SELECT DISTINCT cnum, CAST(date_trunc('month', odate) AS DATE) AS m FROM po WHERE cnum IS NOT NULL AND odate IS NOT NULL),
first AS (SELECT cnum, min(m) AS cohort_month FROM active GROUP BY cnum),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size)::DOUBLE AS retention
FROM active JOIN first USING (cnum) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def customer_value_scores(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Score customers from 1 to 5 on how recently, how often and for how much they order.

    A score is the fifth of all customers in which a value lies, by the share of customers with a lower value. Positions
    are found without gathering the customers in one task."""
    _, _, po = _accepted(spark, data_dir, loaded_dir)
    customers = materialize(
        po.where(F.col("cnum").isNotNull() & F.col("odate").isNotNull())
        .groupBy("cnum")
        .agg(
            F.max("odate").alias("last_order"),
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        )
    )
    count, scored = customers.count(), customers
    for column, score in (("last_order", "recency_score"), ("order_count", "frequency_score"), ("total_amount", "amount_score")):
        lower = with_position(scored, [asc(column)], "_pos").withColumn(score, F.expr(f"cast(1 + 5 * (_pos - 1) div {max(count, 1)} as int)"))
        scored = lower.drop("_pos")
    return scored


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH c AS (
  SELECT cnum, max(odate) AS last_order, count(*) AS order_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM ({PURCHASE_ORDERS_ACCEPTED_SQL}) WHERE cnum IS NOT NULL AND odate IS NOT NULL GROUP BY cnum
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM c
"""


def unusual_order_amounts(spark: SparkSession, data_dir: str, least: int = 8, loaded_dir: str | None = None) -> DataFrame:
    """Orders whose amount is more than three times the middle spread outside the quartiles of their customer.

    Customers with fewer than ``least`` orders are left out. Quartiles are amounts that occur. They are read off counts
    per customer and amount, so equal amounts of a customer with very many orders are one row."""
    _, _, po = _accepted(spark, data_dir, loaded_dir)
    orders = materialize(po.where(F.col("cnum").isNotNull() & F.col("amount").isNotNull()).select("order_no", "cnum", "amount"))
    counts = orders.groupBy("cnum", "amount").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("cnum").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("upto", upto).withColumn("all", F.sum("n").over(Window.partitionBy("cnum"))).where(F.col("all") >= least)
    quartile = lambda k: F.min(F.when(F.col("upto") * 4 >= F.col("all") * k, F.col("amount")))
    limits = ranked.groupBy("cnum").agg(quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile"))
    spread = (F.col("upper_quartile") - F.col("lower_quartile")) * 3
    side = F.when(F.col("amount") > F.col("upper_quartile") + spread, "high").when(F.col("amount") < F.col("lower_quartile") - spread, "low")
    found = orders.join(bounded_broadcast(limits), "cnum").withColumn("side", side).where(F.col("side").isNotNull())
    return found.select("order_no", "cnum", "amount", "lower_quartile", "upper_quartile", "side")


UNUSUAL_ORDER_AMOUNTS_SQL = f"""
WITH o AS (SELECT order_no, cnum, amount FROM ({PURCHASE_ORDERS_ACCEPTED_SQL}) WHERE cnum IS NOT NULL AND amount IS NOT NULL),
q AS (
  SELECT cnum, quantile_disc(amount, 0.25) AS lower_quartile, quantile_disc(amount, 0.75) AS upper_quartile
  FROM o GROUP BY cnum HAVING count(*) >= 8
)
SELECT order_no, cnum, amount, lower_quartile, upper_quartile,
       CASE WHEN amount > upper_quartile THEN 'high' ELSE 'low' END AS side
FROM o JOIN q USING (cnum)
WHERE amount > upper_quartile + 3 * (upper_quartile - lower_quartile) OR amount < lower_quartile - 3 * (upper_quartile - lower_quartile)
"""
