"""Row changes as DataFrame transforms: insert, update and delete.

Each change returns the new contents of the table; ``TableSpace.replace`` stores it. All
assignments of one update see the old row values, as in SQL, and a delete keeps rows for
which its predicate is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(target: DataFrame, batch: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Append ``batch`` to ``target`` by column name.

    With ``columns``, the batch's columns are renamed to those target columns in order (as
    ``INSERT INTO t (a, b) SELECT x, y``). Target columns the batch omits become NULL; a batch
    column the target lacks refuses the whole insert.
    """
    if columns is not None:
        if len(columns) != len(batch.columns):
            raise ValueError(f"insert names {len(columns)} columns but supplies {len(batch.columns)}")
        batch = batch.toDF(*columns)
    lower = {c.lower(): c for c in target.columns}
    unknown = [c for c in batch.columns if c.lower() not in lower]
    if unknown:
        raise ValueError(f"insert names columns the table lacks: {unknown}")
    types = dict(target.dtypes)
    cols = []
    for c in target.columns:
        src = next((b for b in batch.columns if b.lower() == c.lower()), None)
        cols.append((F.col(src) if src else F.lit(None)).cast(types[c]).alias(c))
    return target.unionByName(batch.select(*cols))


def update_rows(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns to new values on rows where ``where`` is true; other rows are unchanged.

    All new values are computed from the old row, and every column keeps its type.
    """
    types = dict(df.dtypes)
    unknown = [c for c in assignments if c not in types]
    if unknown:
        raise ValueError(f"update names columns the table lacks: {unknown}")
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return df.select(
        *[
            (F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def delete_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is false or unknown stay.

    Without a predicate every row is removed and the columns are kept.
    """
    if where is None:
        return df.limit(0)
    return df.where(~F.coalesce(where, F.lit(False)))
