"""Jobs over empty tables: global aggregates give one row, reports give none, loads split nothing."""

import tempfile

import pytest

from tablekit.plans import hr, loads, sales
from tests.conftest import TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name in TABLES:
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


def test_summary_on_empty_input(spark, empty_dir):
    row = hr.employee_salary_summary(spark, empty_dir).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, None, None, None, None, None, None)]
    assert [tuple(r) for r in hr.well_paid_headcount(spark, empty_dir).collect()] == [(0, 0)]


def test_profile_on_empty_input(spark, empty_dir):
    rows = hr.describe_profile(spark, empty_dir).collect()
    assert len(rows) == 8
    assert all(r["row_count"] == 0 and r["null_count"] == 0 and r["max_length"] is None for r in rows)


def test_constraint_report_always_lists_every_rule(spark, empty_dir):
    rows = sales.constraint_report(spark, empty_dir).collect()
    assert len(rows) == 9 and all(r["violations"] == 0 for r in rows)


def test_loads_on_empty_input(spark, empty_dir):
    result = loads.load_result(spark, empty_dir, "purchase_orders")
    assert result.accepted.count() == 0 and result.rejected.count() == 0
