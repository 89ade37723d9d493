"""Declared rules of the nine tables the loads produce.

Types and limits are the declared ones: text lengths count characters, numbers must fit
their declared decimal type, CHECK rules pass on NULL, and an empty string counts as NULL
unless a spec says otherwise.
"""

from __future__ import annotations


from tablekit.functions.dates import parse_day_month_year
from tablekit.operators.rules import Field, ForeignKey, TableSpec

JOBS = TableSpec(
    name="jobs",
    fields=(
        Field("job_id", "string", required=True, max_length=15),
        Field("job_title", "string", required=True, max_length=30),
        Field("min_sal", "decimal(7,2)", required=True, decimal=(7, 2)),
        Field("max_sal", "decimal(7,2)", required=True, decimal=(7, 2)),
    ),
    key=("job_id",),
)

EMPLOYEES = TableSpec(
    name="employees",
    fields=(
        Field("emp_no", "bigint", required=True),
        Field("emp_name", "string", required=True, max_length=30),
        Field(
            "emp_sal", "decimal(8,2)", required=True, decimal=(8, 2),
            checks=(("emp_sal_positive", lambda c: c > 0),),
        ),
        Field(
            "emp_comm", "decimal(6,1)", decimal=(6, 1),
            checks=(("emp_comm_not_negative", lambda c: c >= 0),),
        ),
        Field("dept_no", "decimal(3,0)", required=True, decimal=(3, 0)),
        Field("job_id", "string", max_length=30),
        Field("phone", "string", max_length=10, pad_to=10),
        Field("hire_date", "date"),
    ),
    key=("emp_no",),
)

DEPOSITS = TableSpec(
    name="deposits",
    fields=(
        Field("a_no", "string", required=True, max_length=15),
        Field("cname", "string", required=True, max_length=15),
        Field("bname", "string", required=True, max_length=15),
        Field("amount", "decimal(10,2)", required=True, decimal=(10, 2)),
        Field("a_date", "date", required=True, parse=parse_day_month_year),
        Field("entered_at", "timestamp_ntz"),
    ),
    key=("a_no",),
    arrival="entered_at",
)

LOANS = TableSpec(
    name="loans",
    fields=(
        Field("loanno", "string", required=True, max_length=15),
        Field("cname", "string", required=True, max_length=15),
        Field("bname", "string", required=True, max_length=15),
        Field("amount", "decimal(10,2)", required=True, decimal=(10, 2)),
    ),
    key=("loanno",),
)

SALESPEOPLE = TableSpec(
    name="salespeople",
    fields=(
        Field("snum", "bigint", required=True),
        Field("sname", "string", required=True, max_length=100),
        Field("city", "string", max_length=100),
        Field("comm", "decimal(5,2)", decimal=(5, 2)),
    ),
    key=("snum",),
)

BUYERS = TableSpec(
    name="buyers",
    fields=(
        Field("cnum", "bigint", required=True),
        Field("cname", "string", required=True, max_length=100),
        Field("city", "string", max_length=100),
        # A rating the feed did not supply takes the declared default.
        Field("rating", "bigint", default=10),
        Field("snum", "bigint"),
    ),
    key=("cnum",),
    foreign_keys=(ForeignKey("snum", "salespeople", "snum", "no_salesperson"),),
)

PURCHASE_ORDERS = TableSpec(
    name="purchase_orders",
    fields=(
        Field("order_no", "bigint", required=True),
        Field("amount", "decimal(18,2)", decimal=(18, 2), bad_code="bad_amount"),
        Field("odate", "date", parse=parse_day_month_year, bad_code="bad_date"),
        Field("cnum", "bigint"),
        Field("snum", "bigint"),
        Field("received_at", "timestamp_ntz"),
    ),
    key=("order_no",),
    foreign_keys=(
        ForeignKey("cnum", "buyers", "cnum", "no_customer"),
        ForeignKey("snum", "salespeople", "snum", "no_salesperson"),
    ),
    arrival="received_at",
    # Order dates are typed text: an empty string is text that does not parse.
    empty_text_is_null=False,
)

ORDER_DETAILS = TableSpec(
    name="order_details",
    fields=(
        Field("detorder_no", "string", required=True, max_length=10),
        Field("product_no", "string", required=True, max_length=10),
        Field(
            "qty_order", "decimal(10,0)", decimal=(10, 0),
            checks=(("qty_order_positive", lambda c: c > 0),),
        ),
    ),
    key=("detorder_no", "product_no"),
)

EMPLOYMENTS = TableSpec(
    name="employments",
    fields=(
        Field("ename", "string", required=True, max_length=50),
        Field("cname", "string", required=True, max_length=50),
        Field("salary", "bigint", required=True, checks=(("salary_positive", lambda c: c > 0),)),
    ),
    key=("ename",),
)

# Parents come before the tables that refer to them.
LOAD_ORDER = (
    JOBS, EMPLOYEES, DEPOSITS, LOANS, SALESPEOPLE, BUYERS, PURCHASE_ORDERS, ORDER_DETAILS, EMPLOYMENTS,
)
SPECS = {s.name: s for s in LOAD_ORDER}

__all__ = ["SPECS", "LOAD_ORDER"]
