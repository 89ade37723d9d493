"""Set operations over employee names and sales-customer names.

Columns match by position and NULL equals NULL. Spark plans INTERSECT and EXCEPT as
null-safe semi and anti joins on the distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.feeds import read_feed


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    emp = read_feed(spark, data_dir, "employees").select(F.col("emp_name").alias("first_name"))
    cust = read_feed(spark, data_dir, "buyers").select(F.col("cname").alias("first_name"))
    return emp, cust


def names_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names found among employees or sales customers."""
    emp, cust = _sides(spark, data_dir)
    return emp.union(cust).distinct()


NAMES_UNION_SQL = "SELECT emp_name AS first_name FROM employees UNION SELECT cname FROM buyers"


def names_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee name and every customer name, repeats kept."""
    emp, cust = _sides(spark, data_dir)
    return emp.union(cust)


NAMES_UNION_ALL_SQL = "SELECT emp_name AS first_name FROM employees UNION ALL SELECT cname FROM buyers"


def names_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names present both among employees and among customers."""
    emp, cust = _sides(spark, data_dir)
    return emp.intersect(cust)


NAMES_INTERSECT_SQL = "SELECT emp_name AS first_name FROM employees INTERSECT SELECT cname FROM buyers"


def names_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employee names that no customer has."""
    emp, cust = _sides(spark, data_dir)
    return emp.subtract(cust)


NAMES_MINUS_SQL = "SELECT emp_name AS first_name FROM employees EXCEPT SELECT cname FROM buyers"
