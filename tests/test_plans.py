"""Plan shape: filters and columns reach the scan, no Python or cartesian work in reports,
and estimates stay within their stated error."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tablekit.plans import bank, catalog, hr, sales, sorting


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_in_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan_text(hr.employees_in_departments(spark, small_dir))
    assert "PushedFilters: [In(dept_no" in text
    assert "ReadSchema: struct<emp_no:bigint,emp_name:string,dept_no:bigint>" in text


def test_product_filter_pushed_and_aggregated_in_two_phases(spark, small_dir):
    text = plan_text(sales.selected_product_totals(spark, small_dir))
    assert "PushedFilters: [In(product_no" in text
    assert text.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "job",
    [hr.name_case_forms, hr.salary_mask_text, hr.hire_date_calendar, bank.parse_date_text,
     bank.depositor_borrower_overlap, sorting.employees_by_name, catalog.job_salary_range_text],
)
def test_reports_stay_in_the_jvm(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_positions_do_not_gather_rows_into_one_partition(spark, small_dir):
    text = plan_text(sorting.employees_by_name(spark, small_dir))
    # The only single-partition step is over one row per range partition.
    single = [line for line in text.splitlines() if "SinglePartition" in line]
    assert len(single) <= 1


def test_approx_distinct_within_five_percent(spark, odd_dir):
    est = sales.approx_distinct_buyers_per_salesperson(spark, odd_dir)
    po = spark.read.parquet(f"{odd_dir}/purchase_orders.parquet").where("snum IS NOT NULL AND cnum IS NOT NULL")
    exact = po.groupBy("snum").agg(F.count_distinct("cnum").alias("exact"))
    joined = est.join(exact, "snum", "full")
    assert joined.where(F.col("exact").isNull() | F.col("est_customers").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("est_customers") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05
