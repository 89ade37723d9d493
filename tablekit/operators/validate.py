"""Constrained loads: split a raw batch into accepted rows and a quarantine with reasons.

Order of evaluation:

1. row rules and typing in one narrow pass (``conform``);
2. foreign keys, by a join of each reference to the parent's key set (broadcast when the
   measured key set is small, a shuffle join otherwise);
3. keys already held by an existing table, when loading into one;
4. the checked rows are stored once, with their ids and rule codes;
5. the key rule among the passing rows (``key_losers``) works on the stored rows and sets apart, in one pass,
   all rows that break a rule or may lose their key; the quarantine is made of these alone.

The input is read once, and every input row ends up in exactly one of the two outputs. Rows that break any row or
reference rule are listed with every code that applies; a row that passes them all but
loses its key is listed as ``duplicate_key``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import blank_to_null
from tablekit.operators.joins import SharedKeySets, bounded_broadcast, flag_reference, materialize
from tablekit.operators.keys import key_losers
from tablekit.operators.rules import CODES, INPUT, ROW_ID, TableSpec, conform, typed_value

REASONS = "reasons"
DUPLICATE_KEY = "duplicate_key"


@dataclass
class LoadResult:
    """Accepted rows in the table's types, rejected input rows with their reasons, and the input of accepted rows."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_input: DataFrame | None = None


def check_references(
    rows: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame],
    codes: str = CODES,
    shared_keys: SharedKeySets | None = None,
) -> DataFrame:
    """Append the code of every foreign key a row breaks to its code list.

    ``parents`` are accepted tables; each foreign key refers to its parent's key.
    ``shared_keys`` lets several loads of one job reuse the parents' materialised key sets.
    """
    shared_keys = shared_keys or SharedKeySets()
    for i, fk in enumerate(spec.foreign_keys):
        if fk.parent not in parents:
            raise ValueError(f"{spec.name}: parent table {fk.parent!r} is required for {fk.column}")
        # The parent is an accepted table keyed on the referenced column, so its values are
        # already distinct and need no extra aggregation.
        keys = shared_keys.lookup(fk.parent, parents[fk.parent], fk.parent_column, f"_parent_{i}", distinct=False)
        flag = f"_ref_ok_{i}"
        rows = flag_reference(rows, fk.column, keys, flag)
        rows = rows.withColumn(
            codes, F.when(F.col(flag), F.col(codes)).otherwise(F.concat(F.col(codes), F.array(F.lit(fk.code))))
        ).drop(flag)
    return rows


def block_existing_keys(rows: DataFrame, spec: TableSpec, existing_keys: DataFrame) -> DataFrame:
    """Refuse rows whose key an existing table already holds (code ``duplicate_key``)."""
    key = list(spec.key)
    held = existing_keys.select(*key).distinct().withColumn("_held", F.lit(True))
    joined = rows.join(held, key, "left")
    return joined.withColumn(
        CODES,
        F.when(F.col("_held").isNull() | (F.size(CODES) > 0), F.col(CODES)).otherwise(
            F.array(F.lit(DUPLICATE_KEY))
        ),
    ).drop("_held")


def checked_rows(
    raw: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    existing_keys: DataFrame | None = None,
    shared_keys: SharedKeySets | None = None,
) -> DataFrame:
    """Store every row typed, with its input values and the codes of all rules it breaks but the key rule."""
    rows = conform(raw, spec)
    if spec.foreign_keys:
        rows = check_references(rows, spec, parents or {}, shared_keys=shared_keys)
    if existing_keys is not None:
        rows = block_existing_keys(rows, spec, existing_keys)
    # Input values are stored once. Typed values that follow from them by a cast are made by each reader.
    given = {c: f"_input_{c}" for c in raw.columns}
    made = {f.name for f in spec.fields if f.parse is not None or f.name not in given}
    stored = materialize(rows.select(*[F.col(f"{INPUT}.{c}").alias(to) for c, to in given.items()], *made, CODES, ROW_ID))
    typed = [
        F.col(f.name) if f.name in made else typed_value(f, spec, F.col(given[f.name]), raw.schema[f.name].dataType).alias(f.name)
        for f in spec.fields
    ]
    return stored.select(*typed, F.struct(*[F.col(to).alias(c) for c, to in given.items()]).alias(INPUT), CODES, ROW_ID)


def validated_split(
    raw: DataFrame,
    spec: TableSpec,
    parents: dict[str, DataFrame] | None = None,
    existing_keys: DataFrame | None = None,
    shared_keys: SharedKeySets | None = None,
) -> LoadResult:
    """Load ``raw`` under ``spec``: returns the accepted rows and the quarantine.

    ``parents`` maps parent table names to their accepted rows. ``existing_keys`` holds the
    keys of a table being appended to; batch rows with those keys are refused.
    """
    rows = checked_rows(raw, spec, parents, existing_keys, shared_keys)
    # Padding hides differences between input values, so padded columns are compared as they came.
    padded = {f"_came_{f.name}": blank_to_null(F.col(f"{INPUT}.{f.name}")) for f in spec.fields if f.pad_to and f.name in raw.columns}
    rows, broken = rows.withColumns(padded), F.size(CODES) > 0
    refused = key_losers(rows, list(spec.key), [*spec.columns, *padded], spec.arrival, ROW_ID, broken)
    winners = rows.where(~broken).join(bounded_broadcast(refused.where(~broken).select(ROW_ID)), ROW_ID, "left_anti")

    reasons = F.when(broken, F.array_sort(CODES)).otherwise(F.array(F.lit(DUPLICATE_KEY)))
    return LoadResult(winners.select(*spec.columns), refused.select(f"{INPUT}.*", reasons.alias(REASONS)), winners.select(f"{INPUT}.*"))
