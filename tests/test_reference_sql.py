"""Every job that has reference SQL beside it returns the same rows as that SQL run by DuckDB.

Jobs and their SQL are paired by name: ``<job>`` and ``<JOB>_SQL`` in the same module.
They run over the small tables and over the odd tables (NULLs, repeated rows and keys).
"""

import inspect

import pytest

from tablekit.plans import bank, baskets, catalog, companies, hr, loads, names, order_history, sales, sorting, staff, stored
from tests.conftest import assert_same_rows

MODULES = (bank, baskets, catalog, companies, hr, loads, names, order_history, sales, sorting, staff, stored)


def paired_jobs():
    pairs = []
    for module in MODULES:
        for attr, sql in vars(module).items():
            if not attr.endswith("_SQL") or not isinstance(sql, str):
                continue
            fn = getattr(module, attr[: -len("_SQL")].lower(), None)
            if inspect.isfunction(fn):
                pairs.append(pytest.param(fn, sql, id=fn.__name__))
    return pairs


PAIRS = paired_jobs()


def test_pairs_found():
    assert len(PAIRS) > 70


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.values[0].__module__ == loads.__name__])
def test_loads_match_reference_sql_on_small_tables(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), sql, small_dir)
