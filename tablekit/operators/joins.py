"""Join helpers that decide broadcast versus shuffle from a measured size.

A small side is broadcast only after it has been stored once and its files are known to be
within a limit in bytes; beyond the limit the join is left to a shuffle (sort-merge with
adaptive skew splitting). Storing it also cuts the lineage, so the small side is not
recomputed by every join that uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.store import new_run_folder, stored_bytes

# Bytes of stored Parquet that may be broadcast. Decoded, such a table takes a few times as much,
# which every executor can hold.
BROADCAST_BYTES = 16 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared work folder and continue from it.

    Unlike ``checkpoint()``, which computes its input twice, this runs one job; the written
    table survives the loss of any executor and cuts the lineage.
    """
    return df.sparkSession.read.parquet(_store(df))


def _store(df: DataFrame) -> str:
    path = new_run_folder(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return path


def sized(df: DataFrame) -> tuple[DataFrame, bool]:
    """Store ``df`` and report whether its files are within ``BROADCAST_BYTES``."""
    path = _store(df)
    return df.sparkSession.read.parquet(path), stored_bytes(df.sparkSession, path) <= BROADCAST_BYTES


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Store ``df``; mark it for broadcast only when its files are within ``BROADCAST_BYTES``."""
    stored, small = sized(df)
    return F.broadcast(stored) if small else stored


def key_set(df: DataFrame, column: str, alias: str, distinct: bool = True) -> DataFrame:
    """Non-NULL values of one column under a new name, as a size-checked lookup side."""
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias))
    if distinct:
        keys = keys.distinct()
    return bounded_broadcast(keys)


class SharedKeySets:
    """Key sets of parent tables, materialised once and shared by every check in one job.

    Several loads of one job often check references to the same parent (customers and orders
    both refer to salespeople); the parent's keys are then written and counted only once.
    Entries are named by the caller (table and column) and live as long as this object.
    """

    def __init__(self) -> None:
        self._sets: dict[tuple[str, str], tuple[DataFrame, bool]] = {}

    def lookup(self, name: str, df: DataFrame, column: str, alias: str, distinct: bool = True) -> DataFrame:
        """The non-NULL values of ``column`` of table ``name`` as a lookup side named ``alias``."""
        if (name, column) not in self._sets:
            keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias("_key"))
            self._sets[(name, column)] = sized(keys.distinct() if distinct else keys)
        stored, small = self._sets[(name, column)]
        side = stored.select(F.col("_key").alias(alias))
        return F.broadcast(side) if small else side


def flag_reference(child: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: True when ``column`` is NULL or found among ``parent_keys``.

    ``parent_keys`` has one column of distinct values (see ``key_set``). The flag is never NULL.
    """
    pk = parent_keys.columns[0]
    joined = child.join(parent_keys, child[column] == parent_keys[pk], "left")
    return joined.withColumn(flag, F.col(column).isNull() | F.col(pk).isNotNull()).drop(pk)
