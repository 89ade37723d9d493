"""Loads that are stopped, rerun, or run while the cluster changes, and joins on either side of the broadcast limit."""

import datetime
import decimal

import pytest

from tablekit.operators import joins
from tablekit.operators.ranking import asc, desc, sorted_by_position
from tablekit.operators.validate import validated_split
from tablekit.plans import loads, sales
from tablekit.plans.specs import BUYERS, EMPLOYEES
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import is_published, new_run_folder


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_accepted_rows_do_not_depend_on_file_splits(spark, small_dir):
    many = new_run_folder(spark, "many-files")
    read_feed(spark, small_dir, "employees").repartition(24).write.parquet(many)
    whole = loads.load_result(spark, small_dir, "employees").accepted.count()
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "3")
        result = validated_split(spark.read.parquet(many), EMPLOYEES)
        spark.conf.set("spark.sql.files.minPartitionNum", "24")
        assert result.accepted.count() == whole
        assert result.accepted.count() + result.rejected.count() == read_feed(spark, small_dir, "employees").count()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_rows_that_differ_in_blanks_are_not_identical(spark):
    # Made-up rows for the test: one phone number with and without a trailing blank.
    row = lambda phone: (7, "Wexo", decimal.Decimal("10.00"), None, 10, None, phone, datetime.date(2020, 1, 1))
    df = spark.createDataFrame([row("12345"), row("12345 ")], "emp_no bigint, emp_name string, emp_sal decimal(12,2), emp_comm decimal(9,1), dept_no bigint, job_id string, phone string, hire_date date")
    result = validated_split(df, EMPLOYEES)
    assert result.accepted.isEmpty() and result.rejected.count() == 2


def test_omitted_columns_take_their_default(spark):
    df = spark.createDataFrame([(1, "Quilda", 5)], "cnum bigint, cname string, snum bigint")
    result = validated_split(df, BUYERS, {"salespeople": spark.createDataFrame([(5,)], "snum bigint")})
    assert [tuple(r) for r in result.accepted.collect()] == [(1, "Quilda", None, 10, 5)]
    with pytest.raises(ValueError, match="cname"):
        validated_split(df.drop("cname"), BUYERS, {"salespeople": df})


def test_rerun_after_a_stop(spark, small_dir):
    out = new_run_folder(spark, "stopped-load")
    wrong = spark.range(3).withColumnRenamed("id", "loanno")
    wrong.write.parquet(f"{out}/loans")  # as an interrupted copy leaves it: no completion marker
    wrong.write.parquet(f"{out}/_staging-0123")
    assert not is_published(spark, f"{out}/loans")
    again = loads.load_loans(spark, small_dir, out)
    assert same(again, loads.load_result(spark, small_dir, "loans").accepted)
    assert is_published(spark, f"{out}/loans")


def test_reports_read_loaded_tables(spark, small_dir):
    out = new_run_folder(spark, "loaded")
    loads.load_purchase_orders(spark, small_dir, out)
    assert same(sales.salesperson_order_totals(spark, small_dir, out), sales.salesperson_order_totals(spark, small_dir))


def test_loads_without_any_broadcast(spark, odd_dir, monkeypatch):
    expected = {n: loads.load_result(spark, odd_dir, n).accepted for n in ("employees", "purchase_orders")}
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for name, accepted in expected.items():
        assert same(loads.load_result(spark, odd_dir, name).accepted, accepted)


def test_positions_without_exchange_reuse(spark, small_dir):
    employees = read_feed(spark, small_dir, "employees").select("emp_no", "dept_no", "emp_comm")
    keys = [asc("dept_no"), desc("emp_comm")]
    try:
        spark.conf.set("spark.sql.exchange.reuse", "false")
        rows = sorted_by_position(employees, keys).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    positions = [r["pos"] for r in rows]
    assert positions == sorted(positions)
    order = lambda r: (r["dept_no"] is None, r["dept_no"] or 0, r["emp_comm"] is None, -(r["emp_comm"] or 0))
    ranked = sorted(map(order, rows))
    first = {}
    for i, key in enumerate(ranked, 1):
        first.setdefault(key, i)
    assert all(r["pos"] == first[order(r)] for r in rows)


def test_date_text_with_a_line_end_is_refused(spark):
    from tablekit.functions.dates import parse_day_month_year
    from tablekit.functions.numbers import plain_digits_to_decimal

    df = spark.createDataFrame([("01-02-2021\n", "12\n"), ("01-02-2021", "12")], "d string, n string")
    got = df.select(parse_day_month_year("d"), plain_digits_to_decimal("n").cast("int")).collect()
    assert [tuple(r) for r in got] == [(None, None), (datetime.date(2021, 2, 1), 12)]
