"""Rule checks that report violations instead of loading: one DataFrame per kind of rule.

These are the data-quality views of the declared rules. They read a table as given and never
change it; every check is a narrow pass or a grouped count, so none needs more than one
shuffle of the checked columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import flag_reference, key_set


def _unpivot_hits(df: DataFrame, keep: list[Column], hits: list[tuple[str, Column, Column | None]], name: str, value: str | None):
    """One output row per input row and hit; ``hits`` are (label, condition, value) triples."""
    structs = []
    for label, cond, val in hits:
        fields = [F.lit(label).alias(name)]
        if value is not None:
            fields.append(val.alias(value))
        structs.append(F.when(F.coalesce(cond, F.lit(False)), F.struct(*fields)))
    exploded = df.select(*keep, F.explode(F.array_compact(F.array(*structs))).alias("_hit"))
    return exploded.select(*[c for c in exploded.columns if c != "_hit"], "_hit.*")


def missing_values(df: DataFrame, required: list[str], keep: list[str], label: str = "column_name") -> DataFrame:
    """One row per row and required column that is NULL or, for text, empty."""
    dtypes = dict(df.dtypes)
    hits = []
    for c in required:
        cond = F.col(c).isNull()
        if dtypes[c] == "string":
            cond = cond | (F.col(c) == "")
        hits.append((c.lower(), cond, None))
    return _unpivot_hits(df, [F.col(k) for k in keep], hits, label, None)


def rule_violations(
    df: DataFrame, rules: list[tuple[str, str, Callable[[Column], Column]]], keep: list[str], value_type: str
) -> DataFrame:
    """One row per row and broken CHECK rule: ``rules`` are (rule_name, column, predicate).

    A rule is broken only when its predicate is false; NULL passes.
    """
    hits = [(name, ~pred(F.col(col)), F.col(col).cast(value_type)) for name, col, pred in rules]
    return _unpivot_hits(df, [F.col(k) for k in keep], hits, "rule_name", "value")


def length_violations(df: DataFrame, limits: dict[str, int], decimals: dict[str, tuple[int, int]], keep: list[str]) -> DataFrame:
    """One row per row and value that does not fit its declared type.

    Text longer than its limit reports its character count; a number outside its decimal
    type reports NULL as length. NULL never breaks a limit.
    """
    hits = [(c.lower(), F.length(c) > n, F.length(c)) for c, n in limits.items()]
    for c, (p, s) in decimals.items():
        too_big = (F.abs(F.col(c)) >= F.lit(10 ** (p - s))) | (F.col(c) != F.round(F.col(c), s))
        hits.append((c.lower(), too_big, F.lit(None).cast("int")))
    return _unpivot_hits(df, [F.col(k) for k in keep], hits, "column_name", "length")


def repeated_values(df: DataFrame, columns: list[str], count_name: str = "row_count", include_nulls: bool = False) -> DataFrame:
    """Values of ``columns`` held by more than one row, with their row counts.

    With ``include_nulls`` a group with a NULL in any column is reported whatever its size,
    as a primary key forbids NULL; otherwise NULL groups are never reported, as a UNIQUE
    rule lets NULLs repeat.
    """
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    if include_nulls:
        return counts.where((F.col(count_name) > 1) | any_null)
    return counts.where((F.col(count_name) > 1) & ~any_null)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    keys = key_set(parent, parent_column, "_parent_key")
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def valid_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows a foreign key accepts: reference NULL or found among the parent's keys.

    Each child row appears at most once, however often its parent key repeats.
    """
    keys = key_set(parent, parent_column, "_parent_key")
    flagged = flag_reference(child, column, keys, "_ok")
    return flagged.where("_ok").drop("_ok")
