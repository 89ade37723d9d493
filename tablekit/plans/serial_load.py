"""Employees loaded as a row-by-row insert would load them under two unique keys.

Employee number and job code are both unique: a row is accepted when it passes the employee
row rules, no accepted row holds its number, and no accepted row holds its job code (when it
has one). Rows are taken in ascending (hire_date, emp_no, emp_sal, emp_name, emp_comm,
dept_no, job_id, phone) with NULLs after values; identical rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import key_set, materialize
from tablekit.operators.rules import CODES, INPUT, ROW_ID, conform
from tablekit.operators.serial import serial_accept
from tablekit.operators.validate import LoadResult
from tablekit.plans.specs import EMPLOYEES
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import new_run_folder, publish_parquet

ORDER_COLUMNS = ["hire_date", "emp_no", "emp_sal", "emp_name", "emp_comm", "dept_no", "job_id", "phone"]
UNIQUE_KEYS = ["emp_no", "job_id"]


def serial_two_key_result(spark: SparkSession, data_dir: str) -> LoadResult:
    """Accepted employees and the quarantine of the two-key serial load."""
    rows = materialize(conform(read_feed(spark, data_dir, "employees"), EMPLOYEES))
    passing = rows.where(F.size(CODES) == 0)
    winners = serial_accept(passing, ORDER_COLUMNS, UNIQUE_KEYS, ROW_ID)
    marked = passing.join(winners.withColumn("_accepted", F.lit(True)), ROW_ID, "left")
    accepted = marked.where(F.col("_accepted").isNotNull())

    held_no = key_set(accepted, "emp_no", "_held_no", distinct=False)
    held_job = key_set(accepted, "job_id", "_held_job", distinct=False)
    losers = (
        marked.where(F.col("_accepted").isNull())
        .join(held_no, F.col("emp_no") == F.col("_held_no"), "left")
        .join(held_job, F.col("job_id") == F.col("_held_job"), "left")
    )
    loser_codes = F.array_compact(
        F.array(
            F.when(F.col("_held_no").isNotNull(), F.lit("duplicate_key")),
            F.when(F.col("_held_job").isNotNull(), F.lit("duplicate_job_id")),
        )
    )
    rejected = rows.where(F.size(CODES) > 0).select(f"{INPUT}.*", F.array_sort(CODES).alias("reasons")).unionByName(
        losers.select(f"{INPUT}.*", loser_codes.alias("reasons"))
    )
    return LoadResult(accepted=accepted.select(*EMPLOYEES.columns), rejected=rejected)


def serial_load_two_unique_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the accepted employees and the quarantine of the two-key serial load; return
    the accepted table."""
    out_dir = (out_dir or new_run_folder(spark, "serial-load")).rstrip("/")
    result = serial_two_key_result(spark, data_dir)
    publish_parquet(result.rejected, f"{out_dir}/employees_rejected")
    publish_parquet(result.accepted, f"{out_dir}/employees")
    return spark.read.parquet(f"{out_dir}/employees")
