"""Jobs that change stored tables: copies, row changes, schema changes and guarded deletes.

Each job stores its inputs in a ``TableSpace`` (a fresh one under the shared work folder
unless one is passed in), makes its change there, and returns the stored result.
Changes are computed as one lazy plan and written once; a replaced table becomes visible
only after the new contents committed, so every change is all or nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.changes import delete_rows, insert_rows, update_rows
from tablekit.operators.schema_ops import drop_column, rename_column, to_fixed_width, too_long
from tablekit.plans.loads import load_result
from tablekit.sources.feeds import read_feed
from tablekit.sources.tables import TableSpace

FK_PREFIX = "tablekit.fk."


def _space(spark: SparkSession, space: TableSpace | None) -> TableSpace:
    return space or TableSpace(spark)


def _stored(spark: SparkSession, data_dir: str, name: str, space: TableSpace) -> DataFrame:
    if not space.exists(name):
        space.create(name, read_feed(spark, data_dir, name))
    return space.table(name)


# ---------------------------------------------------------------- copies


def snapshot_employees(spark: SparkSession, data_dir: str, space: TableSpace | None = None) -> DataFrame:
    """Store a full copy and a two-column copy (number, name) of the employees table.

    Copies keep column names and types only; no other rule travels with them. Returns the
    two-column copy.
    """
    space = _space(spark, space)
    e = read_feed(spark, data_dir, "employees")
    space.create("employees_copy", e)
    return space.create("employees_names", e.select("emp_no", "emp_name"))


def employee_archive_reshape(
    spark: SparkSession,
    data_dir: str,
    name: str = "Ogeerun",
    emp_no: int = 103,
    space: TableSpace | None = None,
) -> DataFrame:
    """Build a pay archive from employees.

    Steps: an empty table with the employee columns and types; the employees named ``name``
    appended; the table renamed to its final name; ``emp_name`` dropped and ``emp_sal``
    renamed to ``new_sal``; number, pay, commission and department of every employee
    appended; rows with ``emp_no`` deleted. The column changes, the second append and the
    delete form one plan written once. The employees table itself is not changed.
    """
    space = _space(spark, space)
    e = read_feed(spark, data_dir, "employees")
    space.create("pay_archive_draft", e.where(F.lit(False)))
    space.append("pay_archive_draft", e.where(F.col("emp_name") == name))
    space.rename("pay_archive_draft", "pay_archive")
    reshaped = rename_column(drop_column(space.table("pay_archive"), "emp_name"), "emp_sal", "new_sal")
    appended = insert_rows(
        reshaped, e.select("emp_no", "emp_sal", "emp_comm", "dept_no"), columns=["emp_no", "new_sal", "emp_comm", "dept_no"]
    )
    return space.replace("pay_archive", delete_rows(appended, F.col("emp_no") == emp_no))


# ---------------------------------------------------------------- row changes


def update_commission_by_dept(
    spark: SparkSession, data_dir: str, dept_no: int = 20, commission: float = 500, space: TableSpace | None = None
) -> DataFrame:
    """Set the commission of every employee of ``dept_no`` to ``commission``; nothing else changes."""
    space = _space(spark, space)
    e = _stored(spark, data_dir, "employees", space)
    return space.replace("employees", update_rows(e, {"emp_comm": F.lit(commission)}, F.col("dept_no") == dept_no))


def update_employee_names(
    spark: SparkSession,
    data_dir: str,
    old_name: str = "Ogeerun",
    new_name: str = "Velkor",
    emp_no: int = 103,
    name_for_emp_no: str = "RENAMED",
    space: TableSpace | None = None,
) -> DataFrame:
    """Replace ``old_name`` by ``new_name`` everywhere, then name employee ``emp_no``
    ``name_for_emp_no``. Both updates are applied in one pass, the second taking precedence."""
    space = _space(spark, space)
    e = _stored(spark, data_dir, "employees", space)
    renamed = update_rows(e, {"emp_name": F.lit(new_name)}, F.col("emp_name") == old_name)
    changed = update_rows(renamed, {"emp_name": F.lit(name_for_emp_no)}, F.col("emp_no") == emp_no)
    return space.replace("employees", changed)


def delete_employee_rows(
    spark: SparkSession, data_dir: str, emp_no: int = 103, dept_no: int = 30, space: TableSpace | None = None
) -> DataFrame:
    """Delete employee ``emp_no`` and every employee of ``dept_no``; rows for which the
    predicate is unknown (NULL department) stay."""
    space = _space(spark, space)
    e = _stored(spark, data_dir, "employees", space)
    return space.replace("employees", delete_rows(e, (F.col("emp_no") == emp_no) | (F.col("dept_no") == dept_no)))


def truncate_loans(spark: SparkSession, data_dir: str, branch: str = "THAIMA", space: TableSpace | None = None) -> DataFrame:
    """Empty the stored loans table, keeping its columns and types, then reload it with the
    loans of ``branch``."""
    space = _space(spark, space)
    _stored(spark, data_dir, "loans", space)
    space.truncate("loans")
    return space.append("loans", read_feed(spark, data_dir, "loans").where(F.col("bname") == branch))


def append_batch(space: TableSpace, table: str, batch: DataFrame) -> DataFrame:
    """Append a batch that may supply only some columns: omitted columns become NULL, and a
    batch naming a column the table lacks is refused as a whole."""
    target = space.table(table)
    merged = insert_rows(target.where(F.lit(False)), batch)
    return space.append(table, merged)


# ---------------------------------------------------------------- schema changes


def add_email_column(spark: SparkSession, data_dir: str, space: TableSpace | None = None) -> DataFrame:
    """Add a nullable text column ``email`` to the stored employees table.

    Only the table's schema changes; the data files are not rewritten, and existing rows
    read the new column as NULL. Adding a column that exists is refused.
    """
    space = _space(spark, space)
    _stored(spark, data_dir, "employees", space)
    return space.add_columns("employees", {"email": "string"})


@dataclass
class FixedWidthChange:
    """Outcome of a fixed-width change: whether it was applied, the table, and offending rows."""

    applied: bool
    table: DataFrame
    too_long: DataFrame


def change_to_fixed_width(space: TableSpace, table: str, column: str, width: int) -> FixedWidthChange:
    """Store ``column`` as text of exactly ``width`` characters (blank-padded on the right).

    When any value is longer, nothing is written and the offending rows are reported.
    """
    current = space.table(table)
    offending = too_long(current, column, width)
    if not offending.isEmpty():
        return FixedWidthChange(False, current, offending)
    changed = space.replace(table, to_fixed_width(current, column, width))
    space.set_properties(table, {f"tablekit.width.{column}": str(width)})
    return FixedWidthChange(True, changed, offending)


def modify_phone_char(spark: SparkSession, data_dir: str, width: int = 10, space: TableSpace | None = None) -> DataFrame:
    """Store the phone column of the employees whose phone fits ``width`` as fixed-width text."""
    space = _space(spark, space)
    e = read_feed(spark, data_dir, "employees")
    space.create("employees", e.where(F.col("phone").isNull() | (F.length("phone") <= width)))
    outcome = change_to_fixed_width(space, "employees", "phone", width)
    if not outcome.applied:
        raise ValueError("phone values longer than the fixed width; nothing was changed")
    return outcome.table


# ---------------------------------------------------------------- foreign keys between stored tables


def declare_foreign_key(space: TableSpace, child: str, column: str, parent: str, parent_column: str) -> None:
    """Record a foreign-key rule on the child table (as a table property)."""
    space.set_properties(child, {f"{FK_PREFIX}{column}": f"{parent}.{parent_column}"})


def foreign_keys_to(space: TableSpace, parent: str) -> dict[str, list[str]]:
    """Child tables and the property keys of their foreign keys that point at ``parent``."""
    found: dict[str, list[str]] = {}
    for t in space.tables():
        for k, v in space.properties(t).items():
            if k.startswith(FK_PREFIX) and v.split(".")[0] == parent:
                found.setdefault(t, []).append(k)
    return found


def drop_table_cascade(space: TableSpace, table: str) -> list[str]:
    """Drop ``table`` and the foreign-key rules of other tables that point at it.

    Child rows stay as they are; they are simply no longer checked against the dropped
    table. Returns the names of the children whose rules were removed.
    """
    children = foreign_keys_to(space, table)
    for child, keys in children.items():
        space.unset_properties(child, keys)
    space.drop(table)
    return sorted(children)


def reload_salespeople_cascade(spark: SparkSession, data_dir: str, space: TableSpace | None = None) -> DataFrame:
    """Drop the stored salespeople with the buyers' foreign key to it, and load it afresh.

    Buyers keep every row, orphans included. Returns the reloaded salespeople.
    """
    space = _space(spark, space)
    sp = load_result(spark, data_dir, "salespeople").accepted
    space.create("salespeople", sp)
    space.create("buyers", read_feed(spark, data_dir, "buyers"))
    declare_foreign_key(space, "buyers", "snum", "salespeople", "snum")
    drop_table_cascade(space, "salespeople")
    return space.create("salespeople", load_result(spark, data_dir, "salespeople").accepted)


@dataclass
class GuardedDelete:
    """Outcome of a delete that children may block."""

    refused: bool
    table: DataFrame
    blockers: DataFrame


def delete_salespeople_guarded(
    spark: SparkSession, data_dir: str, city: str, space: TableSpace | None = None
) -> GuardedDelete:
    """Delete the salespeople of ``city`` unless a customer or an order still refers to one
    of them; then nothing changes and the blocking child rows are reported."""
    space = _space(spark, space)
    sp = _stored(spark, data_dir, "salespeople", space)
    doomed = sp.where(F.col("city") == city).select(F.col("snum").alias("_doomed")).distinct()
    blockers = None
    for child in ("buyers", "purchase_orders"):
        rows = read_feed(spark, data_dir, child)
        hit = rows.join(doomed, rows["snum"] == doomed["_doomed"], "left_semi")
        part = hit.select(F.lit(child).alias("child_table"), F.col("snum"), F.to_json(F.struct(*rows.columns)).alias("row"))
        blockers = part if blockers is None else blockers.unionByName(part)
    if not blockers.isEmpty():
        return GuardedDelete(True, sp, blockers)
    kept = delete_rows(sp, F.col("city") == city)
    return GuardedDelete(False, space.replace("salespeople", kept), blockers)


def guarded_salesperson_delete(spark: SparkSession, data_dir: str, city: str = "Etreetrathoapur") -> DataFrame:
    """The salespeople table after deleting those of ``city``, or unchanged when refused."""
    return delete_salespeople_guarded(spark, data_dir, city).table


SNAPSHOT_EMPLOYEES_SQL = "SELECT emp_no, emp_name FROM employees"

EMPLOYEE_ARCHIVE_RESHAPE_SQL = """
SELECT emp_no, emp_sal AS new_sal, emp_comm, dept_no, job_id, phone, hire_date
FROM employees WHERE emp_name = 'Ogeerun' AND NOT coalesce(emp_no = 103, false)
UNION ALL
SELECT emp_no, emp_sal, emp_comm, dept_no, NULL, NULL, NULL FROM employees WHERE NOT coalesce(emp_no = 103, false)
"""

UPDATE_COMMISSION_BY_DEPT_SQL = """
SELECT emp_no, emp_name, emp_sal, CASE WHEN dept_no = 20 THEN CAST(500 AS DECIMAL(9,1)) ELSE emp_comm END AS emp_comm,
       dept_no, job_id, phone, hire_date
FROM employees
"""

UPDATE_EMPLOYEE_NAMES_SQL = """
SELECT emp_no, CASE WHEN emp_no = 103 THEN 'RENAMED' WHEN emp_name = 'Ogeerun' THEN 'Velkor' ELSE emp_name END AS emp_name,
       emp_sal, emp_comm, dept_no, job_id, phone, hire_date
FROM employees
"""

DELETE_EMPLOYEE_ROWS_SQL = "SELECT * FROM employees WHERE NOT coalesce(emp_no = 103 OR dept_no = 30, false)"

TRUNCATE_LOANS_SQL = "SELECT * FROM loans WHERE bname = 'THAIMA'"

ADD_EMAIL_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS email FROM employees"

MODIFY_PHONE_CHAR_SQL = """
SELECT emp_no, emp_name, emp_sal, emp_comm, dept_no, job_id, rpad(phone, 10, ' ') AS phone, hire_date
FROM employees WHERE phone IS NULL OR length(phone) <= 10
"""

GUARDED_SALESPERSON_DELETE_SQL = """
WITH doomed AS (SELECT snum FROM salespeople WHERE city = 'Etreetrathoapur'),
blocked AS (
  SELECT count(*) > 0 AS refused FROM (
    SELECT snum FROM buyers WHERE snum IN (SELECT snum FROM doomed)
    UNION ALL SELECT snum FROM purchase_orders WHERE snum IN (SELECT snum FROM doomed)))
SELECT * FROM salespeople WHERE (SELECT refused FROM blocked) OR NOT coalesce(city = 'Etreetrathoapur', false)
"""
