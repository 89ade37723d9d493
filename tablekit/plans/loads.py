"""Constrained loads of the raw feeds, one job per table plus the whole load in order.

Each ``load_<table>`` returns the accepted rows of that table; ``load_result`` returns both
the accepted rows and the quarantine. ``run_load`` writes both outputs and ``load_all_tables``
runs every load in dependency order as one restartable job. With an ``out_dir``, a job keeps its
tables there (``<table>`` and ``<table>_rejected``) and a rerun goes on where a stopped one ended.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import SharedKeySets
from tablekit.operators.validate import LoadResult, validated_split
from tablekit.plans.specs import LOAD_ORDER, SPECS
from tablekit.plans.sqltext import dmy_date_sql
from tablekit.sources.feeds import read_feed
from tablekit.sources.store import is_published, new_run_folder, publish_parquet, published_under

# Parent tables each load needs, by table name.
PARENTS = {
    "buyers": ("salespeople",),
    "purchase_orders": ("buyers", "salespeople"),
}


def load_result(
    spark: SparkSession,
    data_dir: str,
    name: str,
    parents: dict[str, DataFrame] | None = None,
    shared_keys: SharedKeySets | None = None,
) -> LoadResult:
    """Accepted rows and quarantine of table ``name``; parents are loaded first when not given.

    Pass one ``shared_keys`` to several loads of a job so that parent key sets are computed once.
    """
    spec = SPECS[name]
    shared_keys = shared_keys or SharedKeySets()
    if parents is None:
        # Each ancestor is loaded once, in dependency order, and shared by the loads above it.
        loaded: dict[str, DataFrame] = {}
        for ancestor in _ancestors(name):
            needs = {q: loaded[q] for q in PARENTS.get(ancestor, ())}
            raw = read_feed(spark, data_dir, ancestor)
            loaded[ancestor] = validated_split(raw, SPECS[ancestor], needs, shared_keys=shared_keys).accepted
        parents = {p: loaded[p] for p in PARENTS.get(name, ())}
    return validated_split(read_feed(spark, data_dir, name), spec, parents, shared_keys=shared_keys)


def accepted_rows(spark: SparkSession, data_dir: str, name: str, loaded_dir: str | None = None) -> DataFrame:
    """Accepted rows of table ``name``: from ``loaded_dir`` when it was loaded there, else loaded now."""
    if loaded_dir:
        return spark.read.parquet(accepted_path(loaded_dir, name))
    return load_result(spark, data_dir, name).accepted


def accepted_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def rejected_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}_rejected"


def run_load(
    spark: SparkSession, data_dir: str, out_dir: str, name: str, shared_keys: SharedKeySets | None = None
) -> DataFrame:
    """Write table ``name`` and its quarantine under ``out_dir``; return the stored table.

    Parents are read from ``out_dir`` and must have been written before. Each output is
    published only when complete, and an output that is already published is not written
    again, so a rerun after a stop finishes the remaining work without repeating rows.
    """
    acc, rej = accepted_path(out_dir, name), rejected_path(out_dir, name)
    if not is_published(spark, acc):
        parents = {p: spark.read.parquet(accepted_path(out_dir, p)) for p in PARENTS.get(name, ())}
        result = validated_split(read_feed(spark, data_dir, name), SPECS[name], parents, shared_keys=shared_keys)
        if not is_published(spark, rej):
            publish_parquet(result.rejected, rej)
        publish_parquet(result.accepted, acc)
    return spark.read.parquet(acc)


def _stored_load(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_folder(spark, "load")
    shared = SharedKeySets()
    for parent in _ancestors(name):
        run_load(spark, data_dir, out_dir, parent, shared)
    return run_load(spark, data_dir, out_dir, name, shared)


def _ancestors(name: str) -> list[str]:
    seen: list[str] = []
    for p in PARENTS.get(name, ()):
        for a in [*_ancestors(p), p]:
            if a not in seen:
                seen.append(a)
    return seen


def load_all_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every feed into its constrained table, parents before children.

    Writes each accepted table and its quarantine under ``out_dir`` (a fresh folder under
    the shared work root when not given). Rerunning with the same ``out_dir`` after a stop
    skips the tables that were published and finishes the rest. Returns one row per table
    with its input, accepted and rejected row counts.
    """
    out_dir = out_dir or new_run_folder(spark, "load-all")
    parts = []
    shared = SharedKeySets()
    for spec in LOAD_ORDER:
        run_load(spark, data_dir, out_dir, spec.name, shared)
        for kind, df in (
            ("input", read_feed(spark, data_dir, spec.name)),
            ("accepted", spark.read.parquet(accepted_path(out_dir, spec.name))),
            ("rejected", spark.read.parquet(rejected_path(out_dir, spec.name))),
        ):
            parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(spec.name).alias("table_name"), F.lit(kind).alias("kind"), "n"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n"))).cast("bigint").alias(f"{k}_rows")
          for k in ("input", "accepted", "rejected")]
    )


def load_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job catalogue under its rules, stored; rule-breaking rows go to the quarantine."""
    return _stored_load(spark, data_dir, "jobs", out_dir)


def load_employees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employees under NOT NULL, key, CHECK and length rules, stored with a quarantine."""
    return _stored_load(spark, data_dir, "employees", out_dir)


def load_deposits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deposits with leniently parsed dates and unique account numbers, stored with a quarantine."""
    return _stored_load(spark, data_dir, "deposits", out_dir)


def load_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loans with unique loan numbers, stored with a quarantine."""
    return _stored_load(spark, data_dir, "loans", out_dir)


def load_salespeople(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Salespeople under their primary key; the parent of buyers and orders."""
    return _stored_load(spark, data_dir, "salespeople", out_dir)


def load_buyers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales customers with the rating default and a foreign key to the loaded salespeople."""
    return _stored_load(spark, data_dir, "buyers", out_dir)


def load_purchase_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders under a primary key and foreign keys to loaded buyers and salespeople."""
    return _stored_load(spark, data_dir, "purchase_orders", out_dir)


def load_order_details(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines under the composite key and the positive-quantity check."""
    return _stored_load(spark, data_dir, "order_details", out_dir)


def load_employments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employee-to-company records under the unique-name and positive-salary rules."""
    return _stored_load(spark, data_dir, "employments", out_dir)


def order_rejections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order row the load sets aside, with the sorted codes of the rules it breaks.

    Runs the order load (parents first), which writes the quarantine with all input values,
    and reads the quarantine back.
    """
    out_dir = out_dir or new_run_folder(spark, "orders")
    _stored_load(spark, data_dir, "purchase_orders", out_dir)
    rejected = spark.read.parquet(rejected_path(out_dir, "purchase_orders"))
    return rejected.select("order_no", "received_at", "reasons")


LOAD_JOBS_SQL = """
WITH t AS (
  SELECT NULLIF(job_id, '') AS job_id, NULLIF(job_title, '') AS job_title, min_sal, max_sal FROM jobs
), ok AS (
  SELECT * FROM t
  WHERE job_id IS NOT NULL AND length(job_id) <= 15 AND job_title IS NOT NULL AND length(job_title) <= 30
    AND min_sal IS NOT NULL AND abs(min_sal) < 100000 AND max_sal IS NOT NULL AND abs(max_sal) < 100000
), g AS (
  SELECT job_id FROM ok GROUP BY job_id HAVING count(DISTINCT (job_title, min_sal, max_sal)) = 1
)
SELECT DISTINCT job_id, job_title, CAST(min_sal AS DECIMAL(7,2)) AS min_sal, CAST(max_sal AS DECIMAL(7,2)) AS max_sal
FROM ok JOIN g USING (job_id)
"""

EMPLOYEES_PASSING_SQL = """
  SELECT emp_no, NULLIF(emp_name, '') AS emp_name, emp_sal, emp_comm, dept_no, NULLIF(job_id, '') AS job_id,
         NULLIF(phone, '') AS phone, hire_date
  FROM employees
  WHERE emp_no IS NOT NULL AND NULLIF(emp_name, '') IS NOT NULL AND length(emp_name) <= 30
    AND emp_sal IS NOT NULL AND emp_sal > 0 AND abs(emp_sal) < 1000000
    AND (emp_comm IS NULL OR (emp_comm >= 0 AND abs(emp_comm) < 100000))
    AND dept_no IS NOT NULL AND abs(dept_no) < 1000
    AND (NULLIF(job_id, '') IS NULL OR length(job_id) <= 30)
    AND (NULLIF(phone, '') IS NULL OR length(phone) <= 10)
"""

LOAD_EMPLOYEES_SQL = f"""
WITH ok AS ({EMPLOYEES_PASSING_SQL}
), g AS (
  SELECT emp_no FROM ok GROUP BY emp_no
  HAVING count(DISTINCT (emp_name, emp_sal, emp_comm, dept_no, job_id, phone, hire_date)) = 1
)
SELECT DISTINCT emp_no, emp_name, CAST(emp_sal AS DECIMAL(8,2)) AS emp_sal, CAST(emp_comm AS DECIMAL(6,1)) AS emp_comm,
       CAST(dept_no AS DECIMAL(3,0)) AS dept_no, job_id, rpad(phone, 10, ' ') AS phone, hire_date
FROM ok JOIN g USING (emp_no)
"""

LOAD_DEPOSITS_SQL = f"""
WITH t AS (
  SELECT NULLIF(a_no, '') AS a_no, NULLIF(cname, '') AS cname, NULLIF(bname, '') AS bname, amount,
         {dmy_date_sql("NULLIF(a_date, '')")} AS a_date, entered_at
  FROM deposits
), ok AS (
  SELECT * FROM t
  WHERE a_no IS NOT NULL AND length(a_no) <= 15 AND cname IS NOT NULL AND length(cname) <= 15
    AND bname IS NOT NULL AND length(bname) <= 15 AND amount IS NOT NULL AND abs(amount) < 100000000
    AND a_date IS NOT NULL
), first AS (
  SELECT a_no, min(entered_at) AS t0 FROM ok GROUP BY a_no
), cand AS (
  SELECT ok.* FROM ok JOIN first ON ok.a_no = first.a_no AND ok.entered_at = first.t0
), g AS (
  SELECT a_no FROM cand GROUP BY a_no HAVING count(DISTINCT (cname, bname, amount, a_date)) = 1
)
SELECT DISTINCT a_no, cname, bname, CAST(amount AS DECIMAL(10,2)) AS amount, a_date, entered_at
FROM cand JOIN g USING (a_no)
"""

LOAD_LOANS_SQL = """
WITH t AS (
  SELECT NULLIF(loanno, '') AS loanno, NULLIF(cname, '') AS cname, NULLIF(bname, '') AS bname, amount FROM loans
), ok AS (
  SELECT * FROM t
  WHERE loanno IS NOT NULL AND length(loanno) <= 15 AND cname IS NOT NULL AND length(cname) <= 15
    AND bname IS NOT NULL AND length(bname) <= 15 AND amount IS NOT NULL AND abs(amount) < 100000000
), g AS (
  SELECT loanno FROM ok GROUP BY loanno HAVING count(DISTINCT (cname, bname, amount)) = 1
)
SELECT DISTINCT loanno, cname, bname, CAST(amount AS DECIMAL(10,2)) AS amount FROM ok JOIN g USING (loanno)
"""

SALESPEOPLE_ACCEPTED_SQL = """
  WITH sp_t AS (
    SELECT snum, NULLIF(sname, '') AS sname, NULLIF(city, '') AS city, comm FROM salespeople
  ), sp_ok AS (
    SELECT * FROM sp_t
    WHERE snum IS NOT NULL AND sname IS NOT NULL AND length(sname) <= 100
      AND (city IS NULL OR length(city) <= 100) AND (comm IS NULL OR abs(comm) < 1000)
  ), sp_g AS (
    SELECT snum FROM sp_ok GROUP BY snum HAVING count(DISTINCT (sname, city, comm)) = 1
  )
  SELECT DISTINCT snum, sname, city, CAST(comm AS DECIMAL(5,2)) AS comm FROM sp_ok JOIN sp_g USING (snum)
"""

LOAD_SALESPEOPLE_SQL = SALESPEOPLE_ACCEPTED_SQL

BUYERS_ACCEPTED_SQL = f"""
  WITH sp_acc AS ({SALESPEOPLE_ACCEPTED_SQL}
  ), by_t AS (
    SELECT cnum, NULLIF(cname, '') AS cname, NULLIF(city, '') AS city, COALESCE(rating, 10) AS rating, snum
    FROM buyers
  ), by_ok AS (
    SELECT * FROM by_t
    WHERE cnum IS NOT NULL AND cname IS NOT NULL AND length(cname) <= 100 AND (city IS NULL OR length(city) <= 100)
      AND (snum IS NULL OR snum IN (SELECT snum FROM sp_acc))
  ), by_g AS (
    SELECT cnum FROM by_ok GROUP BY cnum HAVING count(DISTINCT (cname, city, rating, snum)) = 1
  )
  SELECT DISTINCT cnum, cname, city, rating, snum FROM by_ok JOIN by_g USING (cnum)
"""

LOAD_BUYERS_SQL = BUYERS_ACCEPTED_SQL

_CHECKED_ORDERS = f"""
  WITH po_sp AS ({SALESPEOPLE_ACCEPTED_SQL}
  ), po_by AS ({BUYERS_ACCEPTED_SQL}
  ), po_t AS (
    SELECT order_no, amount, {dmy_date_sql("odate")} AS pdate, odate, cnum, snum, received_at FROM purchase_orders
  ), po_ok AS (
    SELECT order_no, amount, pdate AS odate, cnum, snum, received_at FROM po_t
    WHERE order_no IS NOT NULL AND (odate IS NULL OR pdate IS NOT NULL)
      AND (cnum IS NULL OR cnum IN (SELECT cnum FROM po_by))
      AND (snum IS NULL OR snum IN (SELECT snum FROM po_sp))
  )"""

# Orders that keep every rule but that of the key.
PASSING_ORDERS_SQL = f"{_CHECKED_ORDERS} SELECT * FROM po_ok"

PURCHASE_ORDERS_ACCEPTED_SQL = f"""{_CHECKED_ORDERS}, po_first AS (
    SELECT order_no, min(received_at) AS t0 FROM po_ok GROUP BY order_no
  ), po_cand AS (
    SELECT po_ok.* FROM po_ok JOIN po_first ON po_ok.order_no = po_first.order_no AND po_ok.received_at = po_first.t0
  ), po_g AS (
    SELECT order_no FROM po_cand GROUP BY order_no HAVING count(DISTINCT (amount, odate, cnum, snum)) = 1
  )
  SELECT DISTINCT order_no, CAST(amount AS DECIMAL(18,2)) AS amount, odate, cnum, snum, received_at
  FROM po_cand JOIN po_g USING (order_no)
"""

LOAD_PURCHASE_ORDERS_SQL = PURCHASE_ORDERS_ACCEPTED_SQL

LOAD_ORDER_DETAILS_SQL = """
WITH t AS (
  SELECT NULLIF(detorder_no, '') AS detorder_no, NULLIF(product_no, '') AS product_no, qty_order FROM order_details
), ok AS (
  SELECT * FROM t
  WHERE detorder_no IS NOT NULL AND length(detorder_no) <= 10 AND product_no IS NOT NULL AND length(product_no) <= 10
    AND (qty_order IS NULL OR (qty_order > 0 AND abs(qty_order) < 10000000000))
), g AS (
  SELECT detorder_no, product_no FROM ok GROUP BY detorder_no, product_no HAVING count(DISTINCT qty_order) <= 1
     AND count(DISTINCT coalesce(CAST(qty_order AS VARCHAR), '<null>')) = 1
)
SELECT DISTINCT detorder_no, product_no, CAST(qty_order AS DECIMAL(10,0)) AS qty_order
FROM ok JOIN g USING (detorder_no, product_no)
"""

LOAD_EMPLOYMENTS_SQL = """
WITH t AS (
  SELECT NULLIF(ename, '') AS ename, NULLIF(cname, '') AS cname, salary FROM employments
), ok AS (
  SELECT * FROM t
  WHERE ename IS NOT NULL AND length(ename) <= 50 AND cname IS NOT NULL AND length(cname) <= 50
    AND salary IS NOT NULL AND salary > 0
), g AS (
  SELECT ename FROM ok GROUP BY ename HAVING count(DISTINCT (cname, salary)) = 1
)
SELECT DISTINCT ename, cname, salary FROM ok JOIN g USING (ename)
"""


# ---------------------------------------------------------------- appending a batch to a loaded table


def blocked_order_keys(existing: LoadResult) -> DataFrame:
    """Order numbers a loaded table has used up: those it holds, and those whose passing rows
    all tied and were refused (a whole-table load refuses later rows of such keys too)."""
    held = existing.accepted.select("order_no")
    tied = existing.rejected.where(F.col("reasons") == F.array(F.lit("duplicate_key"))).select("order_no")
    return held.unionByName(tied).distinct()


def append_orders(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    batch_id: str,
    parents: dict[str, DataFrame],
    shared_keys: SharedKeySets | None = None,
) -> DataFrame:
    """Append a batch of raw orders to the stored orders table at ``table_dir``.

    The table is a folder of batches (``batch_id=<id>`` partitions of accepted rows, with
    the quarantine beside it). Batch rows are refused when their key is already used by the
    other batches; the rest are resolved as in a whole load. A batch whose partition is
    already published is not appended again, so rerunning a batch appends nothing twice.
    Returns the rows this batch appended.
    """
    table_dir = table_dir.rstrip("/")
    acc = f"{table_dir}/accepted/batch_id={batch_id}"
    rej = f"{table_dir}/rejected/batch_id={batch_id}"
    if not is_published(spark, acc):
        blocked = None
        if earlier := published_under(spark, f"{table_dir}/accepted"):
            refused = [path.replace(f"{table_dir}/accepted/", f"{table_dir}/rejected/") for path in earlier]
            blocked = blocked_order_keys(LoadResult(accepted=spark.read.parquet(*earlier), rejected=spark.read.parquet(*refused)))
        result = validated_split(batch, SPECS["purchase_orders"], parents, existing_keys=blocked, shared_keys=shared_keys)
        if not is_published(spark, rej):
            publish_parquet(result.rejected, rej)
        publish_parquet(result.accepted, acc)
    return spark.read.parquet(acc)


def append_orders_batch(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = datetime.datetime(2024, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the orders received before ``cutoff`` as the existing table, then append the
    orders received at or after it as a new batch; returns the appended rows.

    The existing table plus the appended rows equal a whole load of the orders feed.
    """
    out_dir = (out_dir or new_run_folder(spark, "orders-append")).rstrip("/")
    shared = SharedKeySets()
    sp = load_result(spark, data_dir, "salespeople", {}, shared).accepted
    parents = {"salespeople": sp, "buyers": load_result(spark, data_dir, "buyers", {"salespeople": sp}, shared).accepted}
    po = read_feed(spark, data_dir, "purchase_orders")
    ts = F.lit(cutoff).cast("timestamp_ntz")
    append_orders(spark, po.where(F.col("received_at") < ts), out_dir, "before", parents, shared)
    return append_orders(spark, po.where(F.col("received_at") >= ts), out_dir, "after", parents, shared)


APPEND_ORDERS_BATCH_SQL = f"""
WITH whole AS ({PURCHASE_ORDERS_ACCEPTED_SQL})
SELECT * FROM whole WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00'
"""

LOAD_ALL_TABLES_SQL = f"""
WITH counts AS (
  SELECT 'jobs' AS table_name, (SELECT count(*) FROM jobs) AS input_rows, (SELECT count(*) FROM ({LOAD_JOBS_SQL})) AS accepted_rows
  UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM ({LOAD_EMPLOYEES_SQL}))
  UNION ALL SELECT 'deposits', (SELECT count(*) FROM deposits), (SELECT count(*) FROM ({LOAD_DEPOSITS_SQL}))
  UNION ALL SELECT 'loans', (SELECT count(*) FROM loans), (SELECT count(*) FROM ({LOAD_LOANS_SQL}))
  UNION ALL SELECT 'salespeople', (SELECT count(*) FROM salespeople), (SELECT count(*) FROM ({LOAD_SALESPEOPLE_SQL}))
  UNION ALL SELECT 'buyers', (SELECT count(*) FROM buyers), (SELECT count(*) FROM ({LOAD_BUYERS_SQL}))
  UNION ALL SELECT 'purchase_orders', (SELECT count(*) FROM purchase_orders), (SELECT count(*) FROM ({LOAD_PURCHASE_ORDERS_SQL}))
  UNION ALL SELECT 'order_details', (SELECT count(*) FROM order_details), (SELECT count(*) FROM ({LOAD_ORDER_DETAILS_SQL}))
  UNION ALL SELECT 'employments', (SELECT count(*) FROM employments), (SELECT count(*) FROM ({LOAD_EMPLOYMENTS_SQL}))
)
SELECT table_name, input_rows, accepted_rows, input_rows - accepted_rows AS rejected_rows FROM counts
"""

ORDER_REJECTIONS_SQL = f"""
WITH sp AS ({SALESPEOPLE_ACCEPTED_SQL}
), b AS ({BUYERS_ACCEPTED_SQL}
), acc AS ({PURCHASE_ORDERS_ACCEPTED_SQL}
), t AS (
  SELECT *, row_number() OVER () AS rid, {dmy_date_sql("odate")} AS pdate FROM purchase_orders
), coded AS (
  SELECT rid, order_no, amount, pdate, cnum, snum, received_at,
         list_sort(list_filter([
           CASE WHEN order_no IS NULL THEN 'missing_key' END,
           CASE WHEN odate IS NOT NULL AND pdate IS NULL THEN 'bad_date' END,
           CASE WHEN cnum IS NOT NULL AND cnum NOT IN (SELECT cnum FROM b) THEN 'no_customer' END,
           CASE WHEN snum IS NOT NULL AND snum NOT IN (SELECT snum FROM sp) THEN 'no_salesperson' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM t
), kept AS (
  SELECT min(c.rid) AS rid FROM coded c JOIN acc a
    ON c.order_no = a.order_no AND c.amount IS NOT DISTINCT FROM a.amount AND c.pdate IS NOT DISTINCT FROM a.odate
   AND c.cnum IS NOT DISTINCT FROM a.cnum AND c.snum IS NOT DISTINCT FROM a.snum AND c.received_at = a.received_at
  WHERE len(c.reasons) = 0
  GROUP BY a.order_no
)
SELECT order_no, received_at, reasons FROM coded WHERE len(reasons) > 0
UNION ALL
SELECT order_no, received_at, ['duplicate_key'] FROM coded WHERE len(reasons) = 0 AND rid NOT IN (SELECT rid FROM kept)
"""


# ---------------------------------------------------------------- quarantine overview


def rejection_reason_counts(spark: SparkSession, data_dir: str, loaded_dir: str | None = None) -> DataFrame:
    """Rows each load sets aside, per table and rule code (a row with several codes counts
    under each). One small aggregate over the quarantine of every table, read from ``loaded_dir``
    when the tables were loaded there."""
    parts = []
    accepted: dict[str, DataFrame] = {}
    shared = SharedKeySets()
    for spec in LOAD_ORDER:
        if loaded_dir:
            rejected = spark.read.parquet(rejected_path(loaded_dir, spec.name))
        else:
            parents = {p: accepted[p] for p in PARENTS.get(spec.name, ())}
            result = load_result(spark, data_dir, spec.name, parents, shared)
            accepted[spec.name] = result.accepted
            rejected = result.rejected
        parts.append(rejected.select(F.lit(spec.name).alias("table_name"), F.explode("reasons").alias("reason")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
