"""Column helpers on small rows built here, odd values included."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from tablekit.functions import (
    add_months_keep_month_end,
    checked_sqrt,
    fits_decimal,
    initcap_words,
    money_mask,
    months_between_calendar,
    next_weekday,
    pad_or_cut,
    parse_day_month_year,
    plain_digits_to_decimal,
    remove_chars,
    shortest_decimal_text,
)


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_day_month_year_forms(spark):
    cases = {
        "09-10-2022": datetime.date(2022, 10, 9),
        "9-1-2022": datetime.date(2022, 1, 9),
        "09-OCT-2022": datetime.date(2022, 10, 9),
        "09-oct-22": datetime.date(2022, 10, 9),
        "1-January-2021": datetime.date(2021, 1, 1),
        "1-MAY-99": datetime.date(2099, 5, 1),
        "29-02-2024": datetime.date(2024, 2, 29),
        "29-02-2023": None,
        "31-02-2021": None,
        "2024-03-13": None,
        "15/07/2022": None,
        " 01-01-2021": None,
        "01-01-2021 ": None,
        "001-01-2021": None,
        "01-01-021": None,
        "01-Sept-2021": None,
        "00-01-2021": None,
        "01-13-2021": None,
        "n/a": None,
        "": None,
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("x", parse_day_month_year("x").alias("d"))
    got = {r["x"]: r["d"] for r in df.collect()}
    assert got == cases


def test_initcap_words(spark):
    cases = {
        "mary-ann o": "Mary-Ann O",
        "  éLODIE  dupont": "  Élodie  Dupont",
        "o'neil mc3x": "O'Neil Mc3x",
        "": "",
        None: None,
    }
    df = one_column(spark, list(cases), "string").select("x", initcap_words("x").alias("y"))
    assert {r["x"]: r["y"] for r in df.collect()} == cases


def test_shortest_decimal_text(spark):
    cases = ["4000.00", "4200.50", "0.50", "0.00", "-0.50", "10.05", "-4000.10", None]
    want = ["4000", "4200.5", ".5", "0", "-.5", "10.05", "-4000.1", None]
    df = spark.createDataFrame([(decimal.Decimal(c) if c else None,) for c in cases], "x decimal(7,2)")
    got = [r[0] for r in df.select(shortest_decimal_text("x")).collect()]
    assert got == want


def test_money_mask(spark):
    vals = ["3000", "0.5", "-1234.5", "999999999.99", "1000000000", "-0.005", None]
    df = spark.createDataFrame([(decimal.Decimal(v) if v else None,) for v in vals], "x decimal(15,3)")
    got = [r[0] for r in df.select(money_mask("x")).collect()]
    assert got == [
        "       3,000.00",
        "            .50",
        "      -1,234.50",
        " 999,999,999.99",
        "###############",
        "           -.01",
        None,
    ]
    assert all(g is None or len(g) == 15 for g in got)


def test_pad_or_cut_and_remove(spark):
    df = one_column(spark, ["Aralen", "abcdefghijkl", "", None], "string")
    rows = df.select(
        pad_or_cut("x", 10, "*", "right").alias("r"),
        pad_or_cut("x", 10, "*", "left").alias("l"),
        remove_chars("x", "Aa").alias("m"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Aralen****", "****Aralen", "rlen"),
        ("abcdefghij", "abcdefghij", "bcdefghijkl"),
        (None, None, None),
        (None, None, None),
    ]


def test_calendar(spark):
    days = [datetime.date(2023, 2, 28), datetime.date(2024, 1, 31), datetime.date(2024, 8, 29), datetime.date(2024, 9, 2)]
    df = one_column(spark, days, "date").select(
        "x",
        add_months_keep_month_end("x", 1).alias("m1"),
        add_months_keep_month_end("x", 6).alias("m6"),
        next_weekday("x", "MONDAY").alias("mon"),
        months_between_calendar(F.lit(datetime.date(2025, 1, 1)), "x").alias("mb"),
    )
    got = {r["x"]: r for r in df.collect()}
    assert got[days[0]]["m1"] == datetime.date(2023, 3, 31)
    assert got[days[1]]["m1"] == datetime.date(2024, 2, 29)
    assert got[days[2]]["m6"] == datetime.date(2025, 2, 28)
    assert got[days[3]]["mon"] == datetime.date(2024, 9, 9)
    assert got[days[0]]["mon"] == datetime.date(2023, 3, 6)
    assert got[days[3]]["mb"] == pytest.approx(4 - 1 / 31)
    assert got[days[1]]["mb"] == pytest.approx(12 + (1 - 31) / 31)


def test_months_between_whole_months(spark):
    df = spark.createDataFrame([(datetime.date(2025, 7, 1), datetime.date(2025, 1, 1))], "a date, b date")
    assert df.select(months_between_calendar("a", "b")).first()[0] == 6.0


def test_numbers(spark):
    df = spark.createDataFrame(
        [(decimal.Decimal("999999.99"), "0123456789"), (decimal.Decimal("1000000.00"), "+91-98765"), (None, None)],
        "x decimal(12,2), p string",
    )
    rows = df.select(fits_decimal("x", 8, 2).alias("f"), plain_digits_to_decimal("p").alias("n")).collect()
    assert [r["f"] for r in rows] == [True, False, True]
    assert [r["n"] for r in rows] == [decimal.Decimal(123456789), None, None]


def test_checked_sqrt_fails_on_negative(spark):
    ok = one_column(spark, [4.0, None], "double").select(checked_sqrt("x")).collect()
    assert [r[0] for r in ok] == [2.0, None]
    with pytest.raises(Exception, match="negative"):
        one_column(spark, [-1.0], "double").select(checked_sqrt("x")).collect()
