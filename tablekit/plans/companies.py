"""Employee-to-company records: pay per company and the unique-name rule."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.checks import repeated_values
from tablekit.operators.joins import materialize
from tablekit.plans.loads import accepted_rows
from tablekit.sources.feeds import read_feed


def _employments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "employments")


def company_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest salary each company pays."""
    return _employments(spark, data_dir).groupBy("cname").agg(F.max("salary").alias("max_salary"))


COMPANY_MAX_SALARY_SQL = "SELECT cname, max(salary) AS max_salary FROM employments GROUP BY cname"


def company_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean salary of each company, as double."""
    return _employments(spark, data_dir).groupBy("cname").agg(F.avg("salary").cast("double").alias("avg_salary"))


COMPANY_AVG_SALARY_SQL = "SELECT cname, avg(salary) AS avg_salary FROM employments GROUP BY cname"


def companies_above_mean(spark: SparkSession, data_dir: str, threshold: float = 1500) -> DataFrame:
    """Companies whose mean salary is strictly above ``threshold``; only the name is returned."""
    means = _employments(spark, data_dir).groupBy("cname").agg(F.avg("salary").alias("_mean"))
    return means.where(F.col("_mean") > threshold).select("cname")


COMPANIES_ABOVE_MEAN_SQL = "SELECT cname FROM employments GROUP BY cname HAVING avg(salary) > 1500"


def company_avg_excluding(spark: SparkSession, data_dir: str, excluded: str = "Kaithemed Systems") -> DataFrame:
    """The mean salary of each company except ``excluded`` (exact, case-sensitive)."""
    e = _employments(spark, data_dir).where(F.col("cname") != excluded)
    return e.groupBy("cname").agg(F.avg("salary").cast("double").alias("avg_salary"))


COMPANY_AVG_EXCLUDING_SQL = "SELECT cname, avg(salary) AS avg_salary FROM employments WHERE cname <> 'Kaithemed Systems' GROUP BY cname"


def duplicate_employment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one record, with how many; NULL names may repeat."""
    return repeated_values(_employments(spark, data_dir).select("ename"), ["ename"])


DUPLICATE_EMPLOYMENT_NAMES_SQL = """
SELECT ename, count(*) AS row_count FROM employments WHERE ename IS NOT NULL GROUP BY ename HAVING count(*) > 1
"""


def folded_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, and with letters and digits only."""

    def fold(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] in "LN")

    return names.map(fold, na_action="ignore")


def respelled_names(rows: DataFrame, name: str, other: str) -> DataFrame:
    """Pairs of different names whose folded forms are at most one character apart, and whether ``other`` is the same.

    Two such forms are equal after at most one character is left out of each, so names meet by what is left and are then
    compared. Takes each name once; names without letters and digits are left out.
    """
    folded = rows.select(name, other, F.pandas_udf(folded_name, "string")(name).alias("form")).where("form != ''")
    lesser = F.transform(F.sequence(F.lit(1), F.length("form")), lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.length("form"))))
    keyed = materialize(folded.withColumn("key", F.explode(F.array_distinct(F.transform(F.array_append(lesser, F.col("form")), lambda t: F.xxhash64(t))))))
    a, b = (keyed.select("key", *[F.col(c).alias(f"{c}_{side}") for c in (name, other, "form")]) for side in "ab")
    pairs = a.join(b, "key").where(F.col(f"{name}_a") < F.col(f"{name}_b")).withColumn("edits", F.levenshtein("form_a", "form_b"))
    return (
        pairs.where("edits <= 1")
        .select(F.col(f"{name}_a").alias("name_a"), F.col(f"{name}_b").alias("name_b"), "edits", F.col(f"{other}_a").eqNullSafe(F.col(f"{other}_b")).alias("same_company"))
        .distinct()
    )


def respelled_employment_names(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted employments whose names differ only in spelling, so that the unique-name rule takes them for two people."""
    return respelled_names(accepted_rows(spark, data_dir, "employments", loaded_dir), "ename", "cname")
