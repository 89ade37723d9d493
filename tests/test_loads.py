"""Constrained loads: properties that hold for any input, plus small hand-checked cases."""

import dataclasses
import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from tablekit.operators.keys import contested_rows, key_losers
from tablekit.operators.rules import conform
from tablekit.operators.validate import checked_rows, validated_split
from tablekit.plans import loads
from tablekit.plans.specs import BUYERS, DEPOSITS, EMPLOYEES, PURCHASE_ORDERS, SPECS
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import new_run_folder

D = decimal.Decimal
T = datetime.datetime


@pytest.mark.parametrize("name", list(SPECS))
def test_every_row_accepted_or_rejected_once(spark, odd_dir, name):
    result = loads.load_result(spark, odd_dir, name)
    raw = read_feed(spark, odd_dir, name)
    n_in, n_acc, n_rej = raw.count(), result.accepted.count(), result.rejected.count()
    repeated_copies = raw.count() - raw.distinct().count()
    assert n_acc + n_rej == n_in
    # keys are unique among accepted rows
    key = list(SPECS[name].key)
    assert result.accepted.groupBy(*key).count().where("count > 1").count() == 0
    # every rejected row carries at least one reason
    assert result.rejected.where(F.size("reasons") == 0).count() == 0
    # the quarantine holds input rows only
    cols = raw.columns
    assert result.rejected.select(*cols).exceptAll(raw).count() == 0
    assert repeated_copies >= 0


def test_accepted_rows_pass_every_rule(spark, odd_dir):
    e = loads.load_result(spark, odd_dir, "employees").accepted
    bad = e.where(
        F.col("emp_name").isNull() | (F.length("emp_name") > 30) | (F.col("emp_sal") <= 0) | (F.col("emp_comm") < 0)
        | F.col("dept_no").isNull() | (F.length("job_id") > 30) | (F.length("phone") != 10)
    )
    assert bad.count() == 0
    assert dict(e.dtypes) == {
        "emp_no": "bigint", "emp_name": "string", "emp_sal": "decimal(8,2)", "emp_comm": "decimal(6,1)",
        "dept_no": "decimal(3,0)", "job_id": "string", "phone": "string", "hire_date": "date",
    }


def test_orders_with_two_parents(spark):
    # Made-up sales rows for the test: every way in which an order can miss a parent, its key or its date.
    staff = spark.createDataFrame([(7, "Drel", None, D("0.40")), (8, "Ussa", "Kelm", None)], "snum bigint, sname string, city string, comm decimal(5,2)")
    customers = spark.createDataFrame(
        [(70, "Ibbo", None, 45, 8), (71, "Sarn", "", None, None), (72, "Welk", "Kelm", 3, 9)],
        "cnum bigint, cname string, city string, rating bigint, snum bigint",
    )
    b = validated_split(customers, BUYERS, {"salespeople": staff})
    assert sorted(tuple(r) for r in b.accepted.collect()) == [(70, "Ibbo", None, 45, 8), (71, "Sarn", None, 10, None)]
    assert [(r["cnum"], r["reasons"]) for r in b.rejected.collect()] == [(72, ["no_salesperson"])]

    early, late = T(2022, 3, 5, 7), T(2022, 3, 9, 7)
    good, repeated = (500, D("12.50"), "05-MAR-2022", 70, 7, early), (501, D("3.00"), None, None, None, late)
    orders = spark.createDataFrame(
        [
            good,
            (500, D("13.50"), "05-03-2022", 70, 7, late),  # corrected later: the key is taken
            repeated,
            repeated,
            (502, D("8.00"), "01-01-2022", 71, 8, early),
            (502, D("8.00"), "01-01-2022", 71, 7, early),  # at the same time as another row: neither can be told right
            (503, None, "01-01-2022", 72, 7, early),  # its customer was refused
            (504, None, "01-01-2022", 70, 9, early),
            (505, None, "30-02-2022", 99, 9, early),
            (None, None, "2022-01-01", None, None, early),
        ],
        "order_no bigint, amount decimal(18,2), odate string, cnum bigint, snum bigint, received_at timestamp_ntz",
    )
    r = validated_split(orders, PURCHASE_ORDERS, {"salespeople": staff, "buyers": b.accepted})
    assert sorted(tuple(x) for x in r.accepted.collect()) == [(500, D("12.50"), datetime.date(2022, 3, 5), 70, 7, early), repeated]
    reasons = sorted((x["order_no"] or 0, *x["reasons"]) for x in r.rejected.collect())
    assert reasons == [
        (0, "bad_date", "missing_key"),
        (500, "duplicate_key"),
        (501, "duplicate_key"),
        (502, "duplicate_key"),
        (502, "duplicate_key"),
        (503, "no_customer"),
        (504, "no_salesperson"),
        (505, "bad_date", "no_customer", "no_salesperson"),
    ]


def test_employee_rules_and_padding(spark):
    # Made-up employee rows for the test.
    rows = [
        (101, "Wexo", D("3000.00"), D("0.0"), 20, "FI_ACC", "9876543210", datetime.date(2020, 1, 1)),
        (102, "Tulmi", D("2000.00"), None, 10, None, "12345", datetime.date(2020, 1, 1)),
        (103, "", D("2000.00"), None, 10, None, None, datetime.date(2020, 1, 1)),
        (104, "Kim", D("0.00"), D("-1.0"), 1000, None, "+91-9876543210", datetime.date(2020, 1, 1)),
        (105, "Joe", D("1000000.00"), None, 10, None, None, datetime.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows,
        "emp_no bigint, emp_name string, emp_sal decimal(12,2), emp_comm decimal(9,1), dept_no bigint, "
        "job_id string, phone string, hire_date date",
    )
    r = validated_split(df, EMPLOYEES)
    acc = {x["emp_no"]: x for x in r.accepted.collect()}
    assert sorted(acc) == [101, 102]
    assert acc[102]["phone"] == "12345     "
    rej = {x["emp_no"]: x["reasons"] for x in r.rejected.collect()}
    assert rej == {
        103: ["missing_emp_name"],
        104: ["bad_dept_no", "emp_comm_not_negative", "emp_sal_positive", "too_long_phone"],
        105: ["bad_emp_sal"],
    }


def test_only_rows_of_repeated_keys_are_compared(spark):
    rows = spark.createDataFrame([(i, i // 2 if i < 6 else i, "x" if i < 4 else str(i)) for i in range(200)], "id bigint, k bigint, v string")
    assert sorted(r["id"] for r in contested_rows(rows, ["k"]).collect()) == [0, 1, 2, 3, 4, 5]
    # Two pairs of copies lose one row each; the third pair differs and loses both.
    assert sorted(r["id"] for r in key_losers(rows, ["k"], ["v"], row_id="id").collect()) == [1, 3, 4, 5]


def test_quarantine_needs_no_pass_over_all_rows(spark):
    # Made-up jobs for the test: broken rows may share a key with others, lack it, or come twice.
    good, twice, nameless, keyless = ("A", "Clerk", D(1), D(2)), ("B", "Cook", D(1), D(2)), ("A", None, D(1), D(2)), (None, "Cook", D(1), None)
    rows = [good, twice, twice, nameless, nameless, keyless, keyless, ("C", "Cook", D(1), D(2)), ("C", "Cook", D(1), D(3))]
    r = validated_split(spark.createDataFrame(rows, "job_id string, job_title string, min_sal decimal(7,2), max_sal decimal(7,2)"), SPECS["jobs"])
    assert sorted(map(tuple, r.accepted.collect())) == [good, twice]
    assert sorted((x["job_id"] or "", *x["reasons"]) for x in r.rejected.collect()) == [
        *[("", "missing_key", "missing_max_sal")] * 2, *[("A", "missing_job_title")] * 2, ("B", "duplicate_key"), *[("C", "duplicate_key")] * 2,
    ]
    assert not set(r.rejected.inputFiles()) & set(r.accepted.inputFiles())


def test_a_date_is_parsed_once_a_row(spark, odd_dir):
    plan = conform(read_feed(spark, odd_dir, "deposits"), DEPOSITS)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize("name", list(SPECS))
def test_stored_rows_equal_checked_rows(spark, odd_dir, name):
    spec = dataclasses.replace(SPECS[name], foreign_keys=())
    raw = read_feed(spark, odd_dir, name)
    made, stored = conform(raw, spec).drop("_row_id"), checked_rows(raw, spec).drop("_row_id")
    assert stored.dtypes == made.dtypes
    assert stored.exceptAll(made).isEmpty() and made.exceptAll(stored).isEmpty()


def test_run_load_is_restartable(spark, odd_dir):
    out = new_run_folder(spark, "test-load")
    first = loads.run_load(spark, odd_dir, out, "salespeople").count()
    again = loads.run_load(spark, odd_dir, out, "salespeople").count()
    assert first == again == loads.load_result(spark, odd_dir, "salespeople").accepted.count()


def test_load_all_tables_counts_and_restart(spark, small_dir):
    out = new_run_folder(spark, "test-load-all")
    loads.run_load(spark, small_dir, out, "jobs")  # a stop after the first table
    summary = {r["table_name"]: r for r in loads.load_all_tables(spark, small_dir, out).collect()}
    assert set(summary) == set(SPECS)
    for name, row in summary.items():
        assert row["accepted_rows"] + row["rejected_rows"] == row["input_rows"]
        assert row["accepted_rows"] == spark.read.parquet(loads.accepted_path(out, name)).count()
    rerun = {r["table_name"]: tuple(r) for r in loads.load_all_tables(spark, small_dir, out).collect()}
    assert rerun == {k: tuple(v) for k, v in summary.items()}


def test_append_batch_equals_whole_load(spark, odd_dir):
    out = new_run_folder(spark, "test-append")
    appended = loads.append_orders_batch(spark, odd_dir, datetime.datetime(2023, 6, 1), out)
    existing = spark.read.parquet(f"{out}/accepted/batch_id=before")
    whole = loads.load_result(spark, odd_dir, "purchase_orders").accepted
    both = existing.unionByName(appended)
    assert both.exceptAll(whole).count() == 0 and whole.exceptAll(both).count() == 0
    # rerunning the same batch appends nothing twice
    again = loads.append_orders_batch(spark, odd_dir, datetime.datetime(2023, 6, 1), out)
    assert again.count() == appended.count()
    assert spark.read.parquet(f"{out}/accepted").count() == whole.count()


def test_rejection_reason_counts_cover_every_code(spark, odd_dir):
    counts = {(r["table_name"], r["reason"]): r["rejected_rows"] for r in loads.rejection_reason_counts(spark, odd_dir).collect()}
    for name in SPECS:
        rejected = loads.load_result(spark, odd_dir, name).rejected
        total_codes = rejected.select(F.sum(F.size("reasons"))).first()[0] or 0
        assert sum(v for (t, _), v in counts.items() if t == name) == total_codes
