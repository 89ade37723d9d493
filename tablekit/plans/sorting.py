"""Employee listings in a stated order, each row with its position (ties share it).

Positions are computed without an unpartitioned window (see ``operators.ranking``); the
rows are then delivered in position order by a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.operators.ranking import asc, desc, sorted_by_position
from tablekit.sources.feeds import read_feed


def employees_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employee rows ordered by name (code point order, NULL last), then number."""
    e = read_feed(spark, data_dir, "employees")
    return sorted_by_position(e, [asc("emp_name"), asc("emp_no")])


EMPLOYEES_BY_NAME_SQL = """
SELECT *, rank() OVER (ORDER BY emp_name ASC NULLS LAST, emp_no ASC NULLS LAST) AS pos FROM employees
"""


def employees_by_dept_comm(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employee rows by department ascending, then commission descending; NULL is highest."""
    e = read_feed(spark, data_dir, "employees")
    return sorted_by_position(e, [asc("dept_no", nulls_first=False), desc("emp_comm", nulls_first=True)])


EMPLOYEES_BY_DEPT_COMM_SQL = """
SELECT *, rank() OVER (ORDER BY dept_no ASC NULLS LAST, emp_comm DESC NULLS FIRST) AS pos FROM employees
"""


def commission_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees by commission with missing commissions first, then by pay descending."""
    e = read_feed(spark, data_dir, "employees").select("emp_no", "emp_comm", "emp_sal")
    return sorted_by_position(e, [asc("emp_comm", nulls_first=True), desc("emp_sal", nulls_first=True)])


COMMISSION_NULLS_FIRST_SQL = """
SELECT emp_no, emp_comm, emp_sal, rank() OVER (ORDER BY emp_comm ASC NULLS FIRST, emp_sal DESC NULLS FIRST) AS pos
FROM employees
"""


def commission_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees by commission with missing commissions last, then by number descending."""
    e = read_feed(spark, data_dir, "employees").select("emp_comm", "emp_no")
    return sorted_by_position(e, [asc("emp_comm", nulls_first=False), desc("emp_no", nulls_first=False)])


COMMISSION_NULLS_LAST_SQL = """
SELECT emp_comm, emp_no, rank() OVER (ORDER BY emp_comm ASC NULLS LAST, emp_no DESC NULLS LAST) AS pos FROM employees
"""
