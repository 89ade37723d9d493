"""Schema changes and table profiles.

Column changes are projections; they refuse names that clash or do not exist. ``profile``
describes a table's columns together with a one-pass summary of its data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _find(df: DataFrame, name: str) -> str | None:
    return next((c for c in df.columns if c.lower() == name.lower()), None)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a nullable column, NULL in every existing row; refuses an existing name."""
    if _find(df, name):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column; refuses a name the table lacks."""
    found = _find(df, name)
    if not found:
        raise ValueError(f"column {name!r} does not exist")
    return df.drop(found)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column in place; refuses a missing source or a clashing target."""
    found = _find(df, old)
    if not found:
        raise ValueError(f"column {old!r} does not exist")
    if _find(df, new) and new.lower() != old.lower():
        raise ValueError(f"column {new!r} already exists")
    return df.withColumnRenamed(found, new)


def too_long(df: DataFrame, column: str, width: int) -> DataFrame:
    """Rows whose text in ``column`` is longer than ``width`` characters."""
    return df.where(F.length(column) > width)


def to_fixed_width(df: DataFrame, column: str, width: int) -> DataFrame:
    """Store ``column`` as fixed-width text: values padded with blanks on the right.

    NULL stays NULL and the empty string becomes ``width`` blanks. The caller checks first
    that no value is longer (``too_long``); such a value would be cut, never stored whole.
    The width is recorded in the column's metadata.
    """
    padded = F.rpad(F.col(column), width, " ").alias(column, metadata={"fixed_width": width})
    return df.select(*[padded if c == column else F.col(c) for c in df.columns])


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type, position, row count, NULL count and longest text.

    All counts come from one aggregation over the table; the per-column rows are then made
    from that single result row, so the table is read once whatever its width.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.max(F.length(F.col(f.name))).alias(f"_l{i}"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"_l{i}"))
    summary = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(i + 1).alias("position"),
                F.col("_rows").cast("bigint").alias("row_count"),
                F.col(f"_n{i}").cast("bigint").alias("null_count"),
                F.col(f"_l{i}").cast("int").alias("max_length"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return summary.select(F.inline(rows))
