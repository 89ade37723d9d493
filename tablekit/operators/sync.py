"""Bringing a stored table in line with a complete delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import materialize
from tablekit.sources.tables import TableSpace


def compare_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What became of each key: ``action`` (inserted, deleted, updated or unchanged) and ``changed_columns``.

    Both tables have the same columns and each key once. NULL equals NULL.
    """
    rest = [c for c in new.columns if c != key]
    row = lambda table, name: table.select(F.col(key).alias(f"_{name}"), F.struct(F.lit(1), *rest).alias(name))
    both = row(old, "was").join(row(new, "is"), F.col("_was") == F.col("_is"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"is.{c}")), F.lit(c)) for c in rest]))
    one_sided = F.when(F.col("was").isNull(), "inserted").when(F.col("is").isNull(), "deleted")
    changed = F.when(one_sided.isNull(), differing).otherwise(F.array().cast("array<string>"))
    return both.select(F.coalesce("_was", "_is").alias(key), one_sided.alias("_side"), changed.alias("changed_columns")).select(
        key, F.coalesce("_side", F.when(F.size("changed_columns") > 0, "updated").otherwise("unchanged")).alias("action"), "changed_columns"
    )


def sync_delivery(tables: TableSpace, name: str, delivery: DataFrame, key: str) -> DataFrame:
    """Make table ``name`` hold exactly the rows of ``delivery``, and return the change log.

    The log is stored as ``<name>_changes`` in the same step. A delivery that changes nothing writes nothing. One with a
    missing or repeated key is refused with a ``ValueError``.
    """
    since = tables.version()
    delivery = materialize(delivery.select(*tables.table(name, since).columns))
    broken = delivery.groupBy(key).agg(F.count("*").alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
    if found := broken.limit(3).collect():
        raise ValueError(f"delivery for {name} refused: {key} missing or repeated, such as {[r[key] for r in found]}")
    log = materialize(compare_tables(tables.table(name, since), delivery, key))
    if not log.where("action != 'unchanged'").isEmpty():
        tables.change(replace={name: delivery, f"{name}_changes": log}, since=since)
    return log
