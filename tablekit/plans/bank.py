"""Banking reports over deposits and loans: dates typed as text, type limits and name matching."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_day_month_year
from tablekit.operators.checks import length_violations
from tablekit.plans.loads import LOAD_DEPOSITS_SQL, LOAD_LOANS_SQL, accepted_rows
from tablekit.plans.sqltext import dmy_date_sql
from tablekit.sources.feeds import read_feed


def _deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "deposits")


def parse_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deposit's date text next to the date it means under the lenient day-month-year rule."""
    d = _deposits(spark, data_dir)
    return d.select("a_no", "a_date", parse_day_month_year("a_date").alias("parsed_date"))


PARSE_DATE_TEXT_SQL = f"SELECT a_no, a_date, {dmy_date_sql('a_date')} AS parsed_date FROM deposits"


def deposits_in_date_range(
    spark: SparkSession,
    data_dir: str,
    low: datetime.date = datetime.date(2021, 1, 1),
    high: datetime.date = datetime.date(2021, 7, 25),
) -> DataFrame:
    """Accounts and amounts of deposits dated between ``low`` and ``high`` inclusive."""
    d = _deposits(spark, data_dir)
    day = parse_day_month_year("a_date")
    return d.where(day.between(F.lit(low), F.lit(high))).select("a_no", "amount")


DEPOSITS_IN_DATE_RANGE_SQL = f"""
SELECT a_no, amount FROM deposits WHERE {dmy_date_sql('a_date')} BETWEEN DATE '2021-01-01' AND DATE '2021-07-25'
"""


def deposits_after_date(spark: SparkSession, data_dir: str, after: str = "09-OCT-2022") -> DataFrame:
    """Depositor names of deposits dated strictly after ``after``, a date written as text in any
    form the lenient rule reads (such as '09-OCT-2022' or '09-10-2022')."""
    cutoff = spark.range(1).select(parse_day_month_year(F.lit(after)).alias("d")).first()["d"]
    if cutoff is None:
        raise ValueError(f"not a day-month-year date: {after!r}")
    d = _deposits(spark, data_dir)
    return d.where(parse_day_month_year("a_date") > F.lit(cutoff)).select("cname")


DEPOSITS_AFTER_DATE_SQL = f"SELECT cname FROM deposits WHERE {dmy_date_sql('a_date')} > DATE '2022-10-09'"


def deposit_type_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deposit value that does not fit its declared type: text over 15 characters,
    or an amount outside decimal(10,2)."""
    d = _deposits(spark, data_dir)
    return length_violations(d, {"a_no": 15, "cname": 15, "bname": 15}, {"amount": (10, 2)}, keep=["a_no"])


DEPOSIT_TYPE_LIMIT_VIOLATIONS_SQL = """
SELECT a_no, 'a_no' AS column_name, CAST(length(a_no) AS INTEGER) AS length FROM deposits WHERE length(a_no) > 15
UNION ALL SELECT a_no, 'cname', CAST(length(cname) AS INTEGER) FROM deposits WHERE length(cname) > 15
UNION ALL SELECT a_no, 'bname', CAST(length(bname) AS INTEGER) FROM deposits WHERE length(bname) > 15
UNION ALL SELECT a_no, 'amount', CAST(NULL AS INTEGER) FROM deposits WHERE abs(amount) >= 100000000
"""


def _name_totals(df: DataFrame, prefix: str) -> DataFrame:
    key = F.upper(F.trim(F.col("cname")))
    return (
        df.select(key.alias("name_key"), "amount")
        .where(F.col("name_key") != "")
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("amount").cast("decimal(22,2)").alias(f"{prefix}_amount"),
        )
    )


def depositor_borrower_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who both deposit and borrow, matched on the trimmed upper-case name, with the
    row counts and totals on each side. Each side is aggregated before the join, so the join
    moves one row per name."""
    dep = _name_totals(_deposits(spark, data_dir), "deposit")
    loan = _name_totals(read_feed(spark, data_dir, "loans"), "loan")
    return dep.join(loan, "name_key").select(
        "name_key", "deposit_rows", "loan_rows", "deposit_amount", "loan_amount"
    )


DEPOSITOR_BORROWER_OVERLAP_SQL = """
WITH d AS (
  SELECT upper(trim(cname, ' ')) AS name_key, count(*) AS deposit_rows, sum(amount) AS deposit_amount
  FROM deposits WHERE upper(trim(cname, ' ')) <> '' GROUP BY 1
), l AS (
  SELECT upper(trim(cname, ' ')) AS name_key, count(*) AS loan_rows, sum(amount) AS loan_amount
  FROM loans WHERE upper(trim(cname, ' ')) <> '' GROUP BY 1
)
SELECT name_key, deposit_rows, loan_rows, deposit_amount, loan_amount FROM d JOIN l USING (name_key)
"""


def branch_deposit_totals(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted deposits per branch, branch names compared trimmed and lower-cased: count,
    total amount, and first and last deposit date."""
    acc = accepted_rows(spark, data_dir, "deposits", loaded_dir)
    return (
        acc.select(F.lower(F.trim("bname")).alias("branch"), "amount", "a_date")
        .groupBy("branch")
        .agg(
            F.count(F.lit(1)).alias("deposit_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
            F.min("a_date").alias("first_date"),
            F.max("a_date").alias("last_date"),
        )
    )


BRANCH_DEPOSIT_TOTALS_SQL = f"""
WITH acc AS ({LOAD_DEPOSITS_SQL})
SELECT lower(trim(bname, ' ')) AS branch, count(*) AS deposit_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(a_date) AS first_date, max(a_date) AS last_date
FROM acc GROUP BY 1
"""


def late_deposit_arrivals(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Per branch (trimmed, lower case), deposits that reached the system at least ``min_days``
    after their deposit date: how many, and the mean and longest delay in days. Rows whose
    date text does not parse are left out."""
    d = _deposits(spark, data_dir).select(
        F.lower(F.trim("bname")).alias("branch"),
        F.date_diff(F.to_date("entered_at"), parse_day_month_year("a_date")).alias("delay_days"),
    )
    late = d.where(F.col("delay_days") >= min_days)
    return late.groupBy("branch").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.avg("delay_days").cast("double").alias("avg_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    )


LATE_DEPOSIT_ARRIVALS_SQL = f"""
SELECT lower(trim(bname, ' ')) AS branch, count(*) AS late_rows, avg(delay_days) AS avg_delay_days,
       CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM (SELECT bname, date_diff('day', {dmy_date_sql('a_date')}, CAST(entered_at AS DATE)) AS delay_days FROM deposits)
WHERE delay_days >= 30
GROUP BY 1
"""


def branch_loan_exposure(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted loans against accepted deposits per branch, branch names compared trimmed and lower-cased.

    ``loan_to_deposit`` above 1 means that a branch lends more than it holds; it is NULL where deposits sum to 0."""
    sides = []
    for table, kind in (("loans", "loan"), ("deposits", "deposit")):
        rows = accepted_rows(spark, data_dir, table, loaded_dir)
        totals = rows.groupBy(F.lower(F.trim("bname")).alias("branch")).agg(
            F.count("*").alias(f"{kind}_count"), F.sum("amount").cast("decimal(20,2)").alias(f"{kind}_total")
        )
        sides.append(totals)
    both = sides[0].join(sides[1], "branch", "full").na.fill(0)
    ratio = F.when(F.col("deposit_total") != 0, F.col("loan_total").cast("double") / F.col("deposit_total").cast("double"))
    return both.select("branch", "loan_count", "deposit_count", "loan_total", "deposit_total", ratio.alias("loan_to_deposit"))


BRANCH_LOAN_EXPOSURE_SQL = f"""
WITH l AS (SELECT lower(trim(bname, ' ')) AS branch, count(*) AS n, sum(amount) AS total FROM ({LOAD_LOANS_SQL}) GROUP BY 1),
d AS (SELECT lower(trim(bname, ' ')) AS branch, count(*) AS n, sum(amount) AS total FROM ({LOAD_DEPOSITS_SQL}) GROUP BY 1)
SELECT branch, coalesce(l.n, 0) AS loan_count, coalesce(d.n, 0) AS deposit_count,
       CAST(coalesce(l.total, 0) AS DECIMAL(20,2)) AS loan_total, CAST(coalesce(d.total, 0) AS DECIMAL(20,2)) AS deposit_total,
       coalesce(l.total, 0)::DOUBLE / nullif(coalesce(d.total, 0)::DOUBLE, 0) AS loan_to_deposit
FROM l FULL JOIN d USING (branch)
"""
