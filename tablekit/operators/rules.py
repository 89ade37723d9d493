"""Declared table rules and their evaluation as one narrow pass over a batch.

A ``TableSpec`` lists a table's columns with their output types and row rules (NOT NULL,
text length, decimal limits, parse rules, CHECK predicates, defaults, fixed width), its key,
its foreign keys and, optionally, an arrival-time column. ``conform`` turns a raw batch into
typed columns plus the list of rule codes each row breaks, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType, StructField, StructType, _parse_datatype_string

from tablekit.functions.numbers import fits_decimal
from tablekit.functions.text import blank_to_null

Predicate = Callable[[Column], Column]

INPUT = "_input"
CODES = "_codes"
ROW_ID = "_row_id"


@dataclass(frozen=True)
class Field:
    """One column of a constrained table.

    ``checks`` are (code, predicate) pairs evaluated on the input value; a NULL value passes
    them, as a SQL CHECK does. ``parse`` turns text into the output value and returns NULL for
    text it cannot read. ``default`` replaces a missing value; ``pad_to`` stores fixed-width text.
    """

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    decimal: tuple[int, int] | None = None
    parse: Callable[[Column], Column] | None = None
    checks: tuple[tuple[str, Predicate], ...] = ()
    default: object = None
    pad_to: int | None = None
    missing_code: str | None = None
    bad_code: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must be NULL or equal some ``parent_column`` of the accepted ``parent`` table."""

    column: str
    parent: str
    parent_column: str
    code: str


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns, key, foreign keys and arrival-time column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    arrival: str | None = None
    empty_text_is_null: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, _parse_datatype_string(f.dtype), True) for f in self.fields])

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


def _code(cond: Column, code: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))


def _fits(f: Field, value: Column, held: DataType) -> Column:
    """Whether a value fits the field's decimal type. What the input's own type ensures is not checked again."""
    precision, scale = f.decimal
    whole_digits = precision - scale
    if isinstance(held, IntegralType) and whole_digits <= 18:
        return value.isNull() | ((value > -(10**whole_digits)) & (value < 10**whole_digits))
    if isinstance(held, DecimalType) and held.scale <= scale and held.precision - held.scale <= whole_digits:
        return F.lit(True)
    return fits_decimal(value, precision, scale)


def _given_value(spec: TableSpec, column: Column, held: DataType) -> Column:
    return blank_to_null(column) if spec.empty_text_is_null and isinstance(held, StringType) else column


def _finished(f: Field, out: Column, held: DataType) -> Column:
    if f.default is not None:
        out = F.coalesce(out, F.lit(f.default))
    if f.pad_to is not None:
        out = F.rpad(out, f.pad_to, " ")
    return out.cast(f.dtype) if held.simpleString() != f.dtype or f.parse is not None or f.decimal is not None else out


def typed_value(f: Field, spec: TableSpec, column: Column, held: DataType) -> Column:
    """The output value of a field that is not parsed, from its input ``column`` of type ``held``."""
    out = _given_value(spec, column, held)
    if f.decimal is not None:
        out = F.when(_fits(f, out, held), out.cast(f.dtype))
    return _finished(f, out, held)


def conform(raw: DataFrame, spec: TableSpec, with_row_id: bool = True) -> DataFrame:
    """Type a raw batch and record the row rules each row breaks.

    Returns the typed columns of ``spec``, ``_input`` (a struct of the raw values, for the
    quarantine), ``_codes`` (array of broken rule codes, empty when the row passes) and, when
    asked, ``_row_id``, a per-row identifier assigned at the scan. Foreign keys and the key
    rule are not evaluated here; they need other tables or other rows. A column that the batch
    omits counts as NULL in every row, and so takes its default; a required one is refused.
    """
    given = raw.columns
    omitted = [f for f in spec.fields if f.name not in given]
    if missing := [f.name for f in omitted if f.required and f.default is None]:
        raise ValueError(f"{spec.name}: input lacks required columns {missing}")
    raw = raw.withColumns({f.name: F.lit(None).cast("string" if f.parse else f.dtype) for f in omitted}) if omitted else raw
    held = {f.name: raw.schema[f.name].dataType for f in spec.fields}
    values = {f.name: _given_value(spec, F.col(f.name), held[f.name]) for f in spec.fields}
    # In a projection of its own, so that a value is parsed once and not by every rule that looks at it.
    parsed = {f.name: f"_parsed_{f.name}" for f in spec.fields if f.parse is not None}
    raw = raw.withColumns({parsed[f.name]: f.parse(values[f.name]) for f in spec.fields if f.parse is not None}) if parsed else raw
    typed: list[Column] = []
    broken: list[tuple[Column, str]] = []
    for f in spec.fields:
        value = values[f.name]
        if f.required:
            code = f.missing_code or ("missing_key" if f.name in spec.key else f"missing_{f.name}")
            broken.append((value.isNull(), code))
        if f.max_length is not None:
            broken.append((F.length(value) > f.max_length, f"too_long_{f.name}"))
        if f.parse is not None:
            broken.append((value.isNotNull() & F.col(parsed[f.name]).isNull(), f.bad_code or f"bad_{f.name}"))
        if f.decimal is not None:
            broken.append((~_fits(f, value, held[f.name]), f.bad_code or f"bad_{f.name}"))
        for code, pred in f.checks:
            broken.append((value.isNotNull() & ~pred(value), code))
        if f.parse is not None:
            out = _finished(f, F.col(parsed[f.name]), held[f.name])
        else:
            out = typed_value(f, spec, F.col(f.name), held[f.name])
        typed.append(out.alias(f.name))
    input_struct = F.struct(*[F.col(c) for c in given]).alias(INPUT)
    # array_except drops the NULLs of rules that hold and keeps the pass in generated code.
    no_code = F.array(F.lit(None).cast("string"))
    code_array = F.array().cast("array<string>")
    if broken:
        # Most rows break no rule; only for the others is a list of codes put together.
        breaks = reduce(or_, [F.coalesce(cond, F.lit(False)) for cond, _ in broken])
        code_array = F.when(breaks, F.array_except(F.array(*[_code(*b) for b in broken]), no_code)).otherwise(code_array)
    cols = [*typed, input_struct, code_array.alias(CODES)]
    if with_row_id:
        # In the same projection as the rules: a filter on the codes then stays above it
        # instead of being pushed below and evaluating the rules twice.
        cols.append(F.monotonically_increasing_id().alias(ROW_ID))
    return raw.select(*cols)
