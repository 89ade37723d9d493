"""Constrained loads into stored tables, with a quarantine beside each table.

Table ``t`` and its quarantine ``t_rejected`` always change in one step, so every input row is in exactly one
of them wherever a job stops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tablekit.operators.joins import SharedKeySets
from tablekit.operators.rules import TableSpec
from tablekit.operators.validate import DUPLICATE_KEY, REASONS, validated_split
from tablekit.sources.tables import RANGE_COLUMN, TableSpace


_ORIGINAL = "_original"


def rejected_name(spec: TableSpec) -> str:
    return f"{spec.name}_rejected"


def _store(tables: TableSpace, spec: TableSpec, accepted: DataFrame, rejected: DataFrame) -> None:
    ranged = {RANGE_COLUMN: spec.key[0]}
    tables.change(replace={spec.name: accepted, rejected_name(spec): rejected}, properties={spec.name: ranged, rejected_name(spec): ranged})


def create_checked(tables: TableSpace, spec: TableSpec, raw_schema: StructType) -> None:
    """Create an empty table and an empty quarantine for rows of ``raw_schema``."""
    empty = tables.spark.createDataFrame
    rejected = StructType([*raw_schema.fields, StructField(REASONS, ArrayType(StringType()))])
    _store(tables, spec, empty([], spec.schema), empty([], rejected))


def load_checked(tables: TableSpace, spec: TableSpec, raw: DataFrame, parents: dict[str, DataFrame] | None = None, marks: Mapping[str, Column] | None = None) -> None:
    """Load a whole feed as table ``spec.name``. ``marks`` are further columns of the table."""
    result = validated_split(raw, spec, parents)
    _store(tables, spec, result.accepted.withColumns(dict(marks or {})), result.rejected)


def decided_keys(tables: TableSpace, spec: TableSpec, rows: DataFrame, since: int) -> DataFrame:
    """Keys that new ``rows`` can no longer take, from the stored batches whose keys their range touches.

    These are the keys of the table. If rows have an arrival time, so are keys whose earliest rows tied: they were
    decided when these came.
    """
    low, high = rows.agg(F.min(spec.key[0]), F.max(spec.key[0])).first()
    held = tables.table_between(spec.name, low, high, since).select(*spec.key)
    if spec.arrival is None:
        return held
    waiting = tables.table_between(rejected_name(spec), low, high, since)
    return held.unionByName(waiting.where(F.col(REASONS) == F.array(F.lit(DUPLICATE_KEY))).select(*spec.key))


def append_checked(
    tables: TableSpace,
    spec: TableSpec,
    batch: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    properties: Mapping[str, str] | None = None,
    shared_keys: SharedKeySets | None = None,
    also: Callable[[DataFrame, int], dict[str, dict[str, DataFrame]]] | None = None,
) -> None:
    """Append the rows of a batch that keep the rules and whose key is not decided; the others go to the quarantine.

    Omitted columns take their default, else NULL. A batch that lacks a required column or has an unknown one is
    refused as a whole, and nothing changes. ``properties`` of the table are set in the same step. ``also`` gets the
    accepted rows and the version they are added to, and returns further tables to ``replace`` or ``append`` to.
    """
    if unknown := [c for c in batch.columns if c not in spec.columns]:
        raise ValueError(f"{spec.name}: batch has unknown columns {unknown}")
    if missing := [c for c in spec.key if c not in batch.columns]:
        raise ValueError(f"{spec.name}: batch lacks key columns {missing}")
    since = tables.version()
    result = validated_split(batch, spec, parents, decided_keys(tables, spec, batch, since), shared_keys)
    more = also(result.accepted, since) if also else {}
    appended = {spec.name: result.accepted, rejected_name(spec): result.rejected, **more.get("append", {})}
    tables.change(more.get("replace"), appended, since, {spec.name: properties or {}})


def retry_rejected(
    tables: TableSpace,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    marks: Mapping[str, Column] | None = None,
    repair: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Try the quarantined rows once more, with the parents as they are now; returns how many were accepted.

    Accepted rows move from the quarantine to the table; the rest stay, with their present reasons. Rows
    already in the table stay as they are, and decided keys stay decided. When no row is accepted, nothing changes.
    ``repair`` changes the values that are tried. The original values of rows accepted that way go to table
    ``<name>_repairs``, and those of the others stay in the quarantine.
    """
    since = tables.version()
    waiting = tables.table(rejected_name(spec), since).drop(REASONS)
    tried = repair(waiting.withColumn(_ORIGINAL, F.struct(*waiting.columns))) if repair else waiting
    result = validated_split(tried, spec, parents, decided_keys(tables, spec, tried, since))
    count = result.accepted.count()
    if count:
        replace, append = {rejected_name(spec): result.rejected}, {spec.name: result.accepted.withColumns(dict(marks or {}))}
        if repair:
            replace = {rejected_name(spec): result.rejected.select(f"{_ORIGINAL}.*", REASONS)}
            repairs, name = result.accepted_input.select(f"{_ORIGINAL}.*"), f"{spec.name}_repairs"
            (append if tables.exists(name) else replace)[name] = repairs
        tables.change(replace, append, since)
    return count
