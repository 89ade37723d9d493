"""Key rules over a whole batch: which row, if any, holds each key.

Rules: identical rows with one key load once; with an arrival-time column the earliest row
wins and later ones are refused, as a row-by-row insert refuses a used key; differing rows
that tie (all of them without an arrival column, or the earliest ones with it) are all refused.

The work is split so that full rows move only for keys that are actually repeated:

1. a count per hash of a key (partial aggregation makes a hot key cheap);
2. the repeated hashes are stored, and broadcast when they are few; the rows that have them are stored apart;
3. only these rows are aggregated in full width, to find the winner of each key;
4. they are matched to the winners, which leaves the rows that lose their key.

No window or grouping ever gathers all rows of one key into a single task, so a key that
holds a large share of the rows is split by partial aggregation and by adaptive skew joins.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablekit.operators.joins import bounded_broadcast, materialize
from tablekit.operators.rules import ROW_ID


def _micros(df: DataFrame, column: str) -> Column:
    """An exact, order-preserving long for a timestamp column."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampNTZType):
        # Field arithmetic, so no time zone (and no daylight-saving gap) is involved.
        c = F.col(column)
        days = F.date_diff(F.to_date(c), F.lit(datetime.date(1970, 1, 1))).cast("long")
        seconds = F.hour(c) * 3600 + F.minute(c) * 60
        return days * 86_400_000_000 + seconds.cast("long") * 1_000_000 + (
            F.date_part(F.lit("SECOND"), c) * 1_000_000
        ).cast("long")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(column))
    return F.col(column).cast("long")


def contested_rows(rows: DataFrame, key: list[str], broken: Column | None = None) -> DataFrame:
    """The rows whose key another row may hold too, stored.

    Keys are counted by a hash of eight bytes, so a few rows with a key of their own may be among them.
    Rows that are ``broken`` contest no key. They are stored too, so that nobody has to look for them again.
    """
    broken = F.lit(False) if broken is None else broken
    counts = rows.where(~broken).groupBy(F.xxhash64(*key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = bounded_broadcast(counts.where(F.col("_n") > 1).select("_repeated"))
    # Broken rows may all lack a key. Hashed with their other values, they do not meet in one task of a shuffle join.
    hashed = rows.withColumn("_hash", F.xxhash64(*key, F.when(broken, F.struct(*rows.columns))))
    found = hashed.join(repeated, F.col("_hash") == F.col("_repeated"), "left")
    return materialize(found.where(broken | F.col("_repeated").isNotNull()).drop("_hash", "_repeated"))


def key_losers(
    rows: DataFrame,
    key: list[str],
    values: list[str],
    arrival: str | None = None,
    row_id: str = ROW_ID,
    broken: Column | None = None,
) -> DataFrame:
    """The rows that do not hold their key; every other row holds its own.

    ``values`` are the columns that decide whether two rows are identical (key columns may be
    included; they are ignored). ``row_id`` must identify rows uniquely and be stored with them, not
    computed anew by every scan; among identical winners the smallest id is kept. Rows that are ``broken``
    never hold a key.
    """
    others = [v for v in values if v not in key and v != arrival]
    apart = contested_rows(rows, key, broken)
    dups = apart if broken is None else apart.where(~broken)
    if arrival is not None:
        t = _micros(dups, arrival)
        first = F.min(F.struct(t.alias("_t"), *[F.col(c) for c in others], F.col(row_id).alias("_id")))
        last = F.max(F.struct((-t).alias("_t"), *[F.col(c) for c in others]))
    else:
        first = F.min(F.struct(*[F.col(c) for c in others], F.col(row_id).alias("_id")))
        last = F.max(F.struct(*[F.col(c) for c in others]))
    stats = dups.groupBy(*key).agg(first.alias("_first"), last.alias("_last"))
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))
    stats = bounded_broadcast(stats.select(*key, F.col("_first._id").alias("_winner"), same.alias("_unique")))
    holds = (F.col(row_id) == F.col("_winner")) & F.col("_unique")
    losers = dups.join(stats, key).where(~holds).drop("_winner", "_unique")
    return losers if broken is None else apart.where(broken).unionByName(losers)
