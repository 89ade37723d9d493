"""Job catalogue reports: pay bounds, code patterns, range text, and pay outside a job's range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import shortest_decimal_text
from tablekit.plans.loads import accepted_rows
from tablekit.sources.feeds import read_feed


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "jobs")


def job_salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest minimum pay and the highest maximum pay over the catalogue."""
    return _jobs(spark, data_dir).agg(F.min("min_sal").alias("minimum_sal"), F.max("max_sal").alias("maximum_sal"))


JOB_SALARY_BOUNDS_SQL = "SELECT min(min_sal) AS minimum_sal, max(max_sal) AS maximum_sal FROM jobs"


def job_code_patterns(
    spark: SparkSession, data_dir: str, code_pattern: str = "FIN_%", title_pattern: str = "%_MGR", min_max_sal: int = 12000
) -> DataFrame:
    """Jobs whose code matches ``code_pattern`` (matched = 'code'), and jobs whose title matches
    ``title_pattern`` with a maximum pay above ``min_max_sal`` (matched = 'title'). In patterns
    '%' is any run of characters and '_' exactly one character."""
    j = _jobs(spark, data_dir).select("job_id", "job_title", "max_sal")
    by_code = j.where(F.col("job_id").like(code_pattern)).withColumn("matched", F.lit("code"))
    by_title = j.where(F.col("job_title").like(title_pattern) & (F.col("max_sal") > min_max_sal)).withColumn(
        "matched", F.lit("title")
    )
    return by_code.unionByName(by_title)


JOB_CODE_PATTERNS_SQL = """
SELECT job_id, job_title, max_sal, 'code' AS matched FROM jobs WHERE job_id LIKE 'FIN_%'
UNION ALL
SELECT job_id, job_title, max_sal, 'title' FROM jobs WHERE job_title LIKE '%_MGR' AND max_sal > 12000
"""


def job_salary_range_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's pay range as text: shortest minimum, ' - ', shortest maximum."""
    j = _jobs(spark, data_dir)
    text = F.concat_ws("", shortest_decimal_text("min_sal"), F.lit(" - "), shortest_decimal_text("max_sal"))
    return j.select("job_id", text.alias("combin_sal"))


JOB_SALARY_RANGE_TEXT_SQL = r"""
SELECT job_id,
       coalesce(regexp_replace(regexp_replace(regexp_replace(CAST(min_sal AS VARCHAR), '(\.\d*?[1-9])0+$', '\1'),
                '\.0*$', ''), '^(-?)0\.', '\1.'), '')
       || ' - ' ||
       coalesce(regexp_replace(regexp_replace(regexp_replace(CAST(max_sal AS VARCHAR), '(\.\d*?[1-9])0+$', '\1'),
                '\.0*$', ''), '^(-?)0\.', '\1.'), '') AS combin_sal
FROM jobs
"""


def pay_outside_job_range(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Loaded employees whose pay lies outside their job's pay range (bounds in either order).
    """
    emp = accepted_rows(spark, data_dir, "employees", loaded_dir).where(F.col("job_id").isNotNull())
    jobs = _jobs(spark, data_dir).select(
        "job_id",
        F.least("min_sal", "max_sal").alias("low_sal"),
        F.greatest("min_sal", "max_sal").alias("high_sal"),
    )
    joined = emp.join(jobs, "job_id")
    side = F.when(F.col("emp_sal") < F.col("low_sal"), F.lit("below")).when(
        F.col("emp_sal") > F.col("high_sal"), F.lit("above")
    )
    return joined.select("emp_no", "job_id", "emp_sal", "low_sal", "high_sal", side.alias("side")).where(
        F.col("side").isNotNull()
    )


PAY_OUTSIDE_JOB_RANGE_SQL = """
WITH emp AS (
  SELECT DISTINCT emp_no, emp_name, CAST(emp_sal AS DECIMAL(8,2)) AS emp_sal, job_id
  FROM employees e
  WHERE emp_no IS NOT NULL AND NULLIF(emp_name, '') IS NOT NULL AND length(emp_name) <= 30
    AND emp_sal IS NOT NULL AND emp_sal > 0 AND abs(emp_sal) < 1000000
    AND (emp_comm IS NULL OR (emp_comm >= 0 AND abs(emp_comm) < 100000))
    AND dept_no IS NOT NULL AND abs(dept_no) < 1000
    AND (NULLIF(job_id, '') IS NULL OR length(job_id) <= 30)
    AND (NULLIF(phone, '') IS NULL OR length(phone) <= 10)
    AND emp_no IN (
      SELECT emp_no FROM employees
      WHERE emp_no IS NOT NULL AND NULLIF(emp_name, '') IS NOT NULL AND length(emp_name) <= 30
        AND emp_sal IS NOT NULL AND emp_sal > 0 AND abs(emp_sal) < 1000000
        AND (emp_comm IS NULL OR (emp_comm >= 0 AND abs(emp_comm) < 100000))
        AND dept_no IS NOT NULL AND abs(dept_no) < 1000
        AND (NULLIF(job_id, '') IS NULL OR length(job_id) <= 30)
        AND (NULLIF(phone, '') IS NULL OR length(phone) <= 10)
      GROUP BY emp_no
      HAVING count(DISTINCT (NULLIF(emp_name, ''), emp_sal, emp_comm, dept_no, NULLIF(job_id, ''), NULLIF(phone, ''), hire_date)) = 1)
), j AS (
  SELECT job_id, least(min_sal, max_sal) AS low_sal, greatest(min_sal, max_sal) AS high_sal FROM jobs
)
SELECT emp_no, emp.job_id, emp_sal, low_sal, high_sal,
       CASE WHEN emp_sal < low_sal THEN 'below' ELSE 'above' END AS side
FROM emp JOIN j ON emp.job_id = NULLIF(j.job_id, '')
WHERE emp_sal < low_sal OR emp_sal > high_sal
"""
