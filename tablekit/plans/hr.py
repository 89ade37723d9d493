"""Employee feed reports: filters, aggregates, data-quality views and text, number and date columns.

All jobs read the employee feed as given (repeats included) and return lazy DataFrames.
Filters on plain columns reach the Parquet scan; text and calendar work stays in JVM
expressions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.dates import add_months_keep_month_end, months_between_calendar, next_weekday
from tablekit.functions.numbers import checked_sqrt, plain_digits_to_decimal, round_half_up
from tablekit.functions.text import initcap_words, money_mask, pad_or_cut, remove_chars
from tablekit.operators.checks import missing_values, rule_violations
from tablekit.operators.schema_ops import profile
from tablekit.sources.feeds import read_feed

EMPLOYEE_COLUMNS = ["emp_no", "emp_name", "emp_sal", "emp_comm", "dept_no", "job_id", "phone", "hire_date"]


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "employees")


# ---------------------------------------------------------------- aggregates


def employee_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: head count, paid count, departments, and pay mean, minimum, maximum and total,
    plain and over distinct pay values. Means are exact decimal totals divided by counts."""
    e = _employees(spark, data_dir)
    return e.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("emp_sal").alias("sal_count"),
        F.count_distinct("dept_no").alias("distinct_depts"),
        F.try_divide(F.sum("emp_sal").cast("double"), F.count("emp_sal")).alias("avg_sal"),
        F.try_divide(F.sum_distinct("emp_sal").cast("double"), F.count_distinct("emp_sal")).alias("avg_distinct_sal"),
        F.min("emp_sal").alias("min_sal"),
        F.max("emp_sal").alias("max_sal"),
        F.sum("emp_sal").cast("decimal(22,2)").alias("sum_sal"),
        F.sum_distinct("emp_sal").cast("decimal(22,2)").alias("sum_distinct_sal"),
    )


EMPLOYEE_SALARY_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(emp_sal) AS sal_count, count(DISTINCT dept_no) AS distinct_depts,
       CAST(sum(emp_sal) AS DOUBLE) / count(emp_sal) AS avg_sal,
       CAST(sum(DISTINCT emp_sal) AS DOUBLE) / count(DISTINCT emp_sal) AS avg_distinct_sal,
       min(emp_sal) AS min_sal, max(emp_sal) AS max_sal, sum(emp_sal) AS sum_sal, sum(DISTINCT emp_sal) AS sum_distinct_sal
FROM employees
"""


def well_paid_headcount(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Rows paid above ``threshold`` and the number of departments they work in."""
    e = _employees(spark, data_dir).where(F.col("emp_sal") > threshold)
    return e.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct("dept_no").alias("distinct_dept_no"))


WELL_PAID_HEADCOUNT_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT dept_no) AS distinct_dept_no FROM employees WHERE emp_sal > 1000
"""


# ---------------------------------------------------------------- data quality


def employees_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row and missing required value (NULL, or empty text)."""
    e = _employees(spark, data_dir)
    return missing_values(e, ["emp_no", "emp_name", "emp_sal", "dept_no"], keep=["emp_no"])


EMPLOYEES_MISSING_REQUIRED_SQL = """
SELECT emp_no, 'emp_no' AS column_name FROM employees WHERE emp_no IS NULL
UNION ALL SELECT emp_no, 'emp_name' FROM employees WHERE emp_name IS NULL OR emp_name = ''
UNION ALL SELECT emp_no, 'emp_sal' FROM employees WHERE emp_sal IS NULL
UNION ALL SELECT emp_no, 'dept_no' FROM employees WHERE dept_no IS NULL
"""


def employee_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row and broken pay rule: pay must be positive, commission not negative."""
    e = _employees(spark, data_dir)
    rules = [
        ("emp_sal_positive", "emp_sal", lambda c: c > 0),
        ("emp_comm_not_negative", "emp_comm", lambda c: c >= 0),
    ]
    return rule_violations(e, rules, keep=["emp_no"], value_type="decimal(12,2)")


EMPLOYEE_RULE_VIOLATIONS_SQL = """
SELECT emp_no, 'emp_sal_positive' AS rule_name, CAST(emp_sal AS DECIMAL(12,2)) AS value FROM employees WHERE emp_sal <= 0
UNION ALL
SELECT emp_no, 'emp_comm_not_negative', CAST(emp_comm AS DECIMAL(12,2)) FROM employees WHERE emp_comm < 0
"""


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee column's type, position, row and NULL counts and longest text."""
    return profile(_employees(spark, data_dir))


DESCRIBE_PROFILE_SQL = """
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE emp_no IS NULL) AS n1, count(*) FILTER (WHERE emp_name IS NULL) AS n2,
         count(*) FILTER (WHERE emp_sal IS NULL) AS n3, count(*) FILTER (WHERE emp_comm IS NULL) AS n4,
         count(*) FILTER (WHERE dept_no IS NULL) AS n5, count(*) FILTER (WHERE job_id IS NULL) AS n6,
         count(*) FILTER (WHERE phone IS NULL) AS n7, count(*) FILTER (WHERE hire_date IS NULL) AS n8,
         max(length(emp_name)) AS l2, max(length(job_id)) AS l6, max(length(phone)) AS l7
  FROM employees
)
SELECT 'emp_no' AS column_name, 'bigint' AS data_type, 1 AS position, n AS row_count, n1 AS null_count, CAST(NULL AS INTEGER) AS max_length FROM s
UNION ALL SELECT 'emp_name', 'string', 2, n, n2, CAST(l2 AS INTEGER) FROM s
UNION ALL SELECT 'emp_sal', 'decimal(12,2)', 3, n, n3, NULL FROM s
UNION ALL SELECT 'emp_comm', 'decimal(9,1)', 4, n, n4, NULL FROM s
UNION ALL SELECT 'dept_no', 'bigint', 5, n, n5, NULL FROM s
UNION ALL SELECT 'job_id', 'string', 6, n, n6, CAST(l6 AS INTEGER) FROM s
UNION ALL SELECT 'phone', 'string', 7, n, n7, CAST(l7 AS INTEGER) FROM s
UNION ALL SELECT 'hire_date', 'date', 8, n, n8, NULL FROM s
"""


# ---------------------------------------------------------------- filters


def employees_in_departments(spark: SparkSession, data_dir: str, departments: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Employees of the listed departments (a pushed-down IN filter)."""
    e = _employees(spark, data_dir)
    return e.where(F.col("dept_no").isin(list(departments))).select("emp_no", "emp_name", "dept_no")


EMPLOYEES_IN_DEPARTMENTS_SQL = "SELECT emp_no, emp_name, dept_no FROM employees WHERE dept_no IN (10, 20)"


def employees_outside_departments(
    spark: SparkSession, data_dir: str, excluded: tuple[int | None, ...] = (15, 30), also_excluded: int = 25
) -> DataFrame:
    """Employees outside the excluded departments and outside one more; NULL is unknown."""
    e = _employees(spark, data_dir)
    cond = ~F.col("dept_no").isin(list(excluded)) & (F.col("dept_no") != also_excluded)
    return e.where(cond).select("emp_no", "emp_name", "dept_no")


EMPLOYEES_OUTSIDE_DEPARTMENTS_SQL = """
SELECT emp_no, emp_name, dept_no FROM employees WHERE dept_no NOT IN (15, 30) AND dept_no <> 25
"""


def employees_dept_between(spark: SparkSession, data_dir: str, low: int = 15, high: int = 25) -> DataFrame:
    """Employees whose department lies in an inclusive range."""
    e = _employees(spark, data_dir)
    return e.where(F.col("dept_no").between(low, high)).select("emp_no", "emp_name", "dept_no")


EMPLOYEES_DEPT_BETWEEN_SQL = "SELECT emp_no, emp_name, dept_no FROM employees WHERE dept_no BETWEEN 15 AND 25"


def employees_with_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with any commission recorded, zero included."""
    e = _employees(spark, data_dir)
    return e.where(F.col("emp_comm").isNotNull()).select("emp_no", "emp_name")


EMPLOYEES_WITH_COMMISSION_SQL = "SELECT emp_no, emp_name FROM employees WHERE emp_comm IS NOT NULL"


def employees_missing_details(spark: SparkSession, data_dir: str, third_char: str = "a") -> DataFrame:
    """Employees lacking pay or phone whose name has the given third character."""
    e = _employees(spark, data_dir)
    cond = (F.col("emp_sal").isNull() | F.col("phone").isNull()) & (F.substring("emp_name", 3, 1) == third_char)
    return e.where(cond)


EMPLOYEES_MISSING_DETAILS_SQL = """
SELECT * FROM employees WHERE (emp_sal IS NULL OR phone IS NULL) AND substring(emp_name, 3, 1) = 'a'
"""


def name_prefix_or_third_char(spark: SparkSession, data_dir: str, prefix: str = "A", third_char: str = "a") -> DataFrame:
    """Employees whose name starts with ``prefix`` or has ``third_char`` in third place."""
    e = _employees(spark, data_dir)
    return e.where(F.col("emp_name").startswith(prefix) | (F.substring("emp_name", 3, 1) == third_char))


NAME_PREFIX_OR_THIRD_CHAR_SQL = """
SELECT * FROM employees WHERE starts_with(emp_name, 'A') OR substring(emp_name, 3, 1) = 'a'
"""


def name_length_and_prefix(spark: SparkSession, data_dir: str, length: int = 5, prefix: str = "Kos") -> DataFrame:
    """Employees whose name has exactly ``length`` characters and starts with ``prefix``."""
    e = _employees(spark, data_dir)
    cond = (F.length("emp_name") == length) & F.col("emp_name").startswith(prefix)
    return e.where(cond).select("emp_name", "emp_no", "emp_sal")


NAME_LENGTH_AND_PREFIX_SQL = """
SELECT emp_name, emp_no, emp_sal FROM employees WHERE length(emp_name) = 5 AND starts_with(emp_name, 'Kos')
"""


def name_second_char(spark: SparkSession, data_dir: str, chars: tuple[str, ...] = ("m", "n")) -> DataFrame:
    """Employees whose name has one of ``chars`` in second place."""
    e = _employees(spark, data_dir)
    return e.where(F.substring("emp_name", 2, 1).isin(list(chars)))


NAME_SECOND_CHAR_SQL = "SELECT * FROM employees WHERE substring(emp_name, 2, 1) IN ('m', 'n')"


# ---------------------------------------------------------------- number columns


def salary_math(spark: SparkSession, data_dir: str, reference: int = 1000) -> DataFrame:
    """Distance from ``reference``, exact square, rounded pay and square root per employee.

    Employees with negative pay are left out; the square root itself fails the job on a
    negative argument rather than returning NaN.
    """
    e = _employees(spark, data_dir).where(F.col("emp_sal").isNull() | (F.col("emp_sal") >= 0))
    sal = F.col("emp_sal")
    return e.select(
        "emp_no",
        "emp_name",
        "emp_sal",
        F.abs(sal - F.lit(reference)).cast("decimal(13,2)").alias("abs_diff"),
        (sal * sal).cast("decimal(25,4)").alias("salary_squared"),
        round_half_up(sal, 2, 12).alias("rounded_salary"),
        checked_sqrt(sal, "salary").alias("salary_sqrt"),
    )


SALARY_MATH_SQL = """
SELECT emp_no, emp_name, emp_sal, CAST(abs(emp_sal - 1000) AS DECIMAL(13,2)) AS abs_diff,
       CAST(emp_sal * emp_sal AS DECIMAL(25,4)) AS salary_squared, CAST(round(emp_sal, 2) AS DECIMAL(12,2)) AS rounded_salary,
       sqrt(CAST(emp_sal AS DOUBLE)) AS salary_sqrt
FROM employees WHERE emp_sal IS NULL OR emp_sal >= 0
"""


def salary_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay as a number, and phone text read as a whole number when it is plain digits."""
    e = _employees(spark, data_dir)
    return e.select(
        "emp_no",
        F.col("emp_sal").cast("decimal(12,2)").alias("numeric_salary"),
        plain_digits_to_decimal("phone", 20).alias("phone_number"),
    )


SALARY_TO_NUMBER_SQL = r"""
SELECT emp_no, emp_sal AS numeric_salary,
       CASE WHEN regexp_matches(phone, '^[0-9]{1,20}$') THEN CAST(phone AS DECIMAL(20,0)) END AS phone_number
FROM employees
"""


def salary_mask_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay formatted as '999,999,999.00' text, right-aligned in 15 characters."""
    e = _employees(spark, data_dir)
    return e.select("emp_no", "emp_sal", money_mask("emp_sal").alias("formatted_salary"))


SALARY_MASK_TEXT_SQL = r"""
SELECT emp_no, emp_sal,
       CASE WHEN emp_sal IS NULL THEN NULL
            WHEN abs(round(emp_sal, 2)) >= 1000000000 THEN repeat('#', 15)
            ELSE lpad(regexp_replace(format('{:,.2f}', round(emp_sal, 2)), '^(-?)0\.', '\1.'), 15, ' ') END AS formatted_salary
FROM employees
"""


# ---------------------------------------------------------------- text columns


def name_case_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name in lower case, upper case and with capitalised words."""
    e = _employees(spark, data_dir)
    return e.select(
        "emp_no",
        "emp_name",
        F.lower("emp_name").alias("lower_name"),
        F.upper("emp_name").alias("upper_name"),
        initcap_words("emp_name").alias("initcap_name"),
    )


NAME_CASE_FORMS_SQL = r"""
SELECT emp_no, emp_name, lower(emp_name) AS lower_name, upper(emp_name) AS upper_name,
       array_to_string(list_transform(regexp_extract_all(emp_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                      lambda w: upper(w[1]) || lower(w[2:])), '') AS initcap_name
FROM employees
"""


def name_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three characters and the character length of each name."""
    e = _employees(spark, data_dir)
    name = F.nullif(F.col("emp_name"), F.lit(""))
    return e.select("emp_no", "emp_name", F.substring(name, 1, 3).alias("first_three"), F.length(name).alias("name_length"))


NAME_SLICES_SQL = """
SELECT emp_no, emp_name, substring(NULLIF(emp_name, ''), 1, 3) AS first_three,
       CAST(length(NULLIF(emp_name, '')) AS INTEGER) AS name_length
FROM employees
"""


def name_letter_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name with every 'A' and 'a' removed; nothing left gives NULL."""
    e = _employees(spark, data_dir)
    return e.select("emp_no", "emp_name", remove_chars("emp_name", "Aa").alias("modified_name"))


NAME_LETTER_REMOVAL_SQL = """
SELECT emp_no, emp_name, NULLIF(replace(replace(emp_name, 'A', ''), 'a', ''), '') AS modified_name FROM employees
"""


def name_padding(spark: SparkSession, data_dir: str, width: int = 10, fill: str = "*") -> DataFrame:
    """Each name filled with ``fill`` to ``width`` on the right and on the left, or cut."""
    e = _employees(spark, data_dir)
    return e.select(
        "emp_no",
        "emp_name",
        pad_or_cut("emp_name", width, fill, "right").alias("right_padded"),
        pad_or_cut("emp_name", width, fill, "left").alias("left_padded"),
    )


NAME_PADDING_SQL = """
SELECT emp_no, emp_name, rpad(NULLIF(emp_name, ''), 10, '*') AS right_padded, lpad(NULLIF(emp_name, ''), 10, '*') AS left_padded
FROM employees
"""


# ---------------------------------------------------------------- calendar columns


def hire_date_calendar(
    spark: SparkSession,
    data_dir: str,
    months: int = 6,
    weekday: str = "MONDAY",
    as_of: datetime.date = datetime.date(2025, 1, 1),
) -> DataFrame:
    """Hiring date moved by ``months``, its month end, the next ``weekday`` after it, and the
    months elapsed from it to ``as_of`` (a fixed day, not the clock)."""
    e = _employees(spark, data_dir)
    hd = F.col("hire_date")
    return e.select(
        "emp_no",
        "hire_date",
        add_months_keep_month_end(hd, months).alias("plus_months"),
        F.last_day(hd).alias("month_end"),
        next_weekday(hd, weekday).alias("next_weekday"),
        months_between_calendar(F.lit(as_of), hd).alias("months_since"),
    )


HIRE_DATE_CALENDAR_SQL = """
SELECT emp_no, hire_date,
       CASE WHEN hire_date = last_day(hire_date) THEN last_day(CAST(hire_date + INTERVAL 6 MONTH AS DATE))
            ELSE CAST(hire_date + INTERVAL 6 MONTH AS DATE) END AS plus_months,
       last_day(hire_date) AS month_end,
       CAST(hire_date + CAST(CASE WHEN (8 - isodow(hire_date)) % 7 = 0 THEN 7 ELSE (8 - isodow(hire_date)) % 7 END AS INTEGER) AS DATE)
         AS next_weekday,
       (year(DATE '2025-01-01') - year(hire_date)) * 12 + month(DATE '2025-01-01') - month(hire_date)
         + CASE WHEN day(hire_date) = 1 OR (hire_date = last_day(hire_date) AND DATE '2025-01-01' = last_day(DATE '2025-01-01'))
                THEN 0.0 ELSE (1 - day(hire_date)) / 31.0 END AS months_since
FROM employees
"""
