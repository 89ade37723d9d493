"""Named jobs over the HR, banking and sales-order tables, built from tablekit's operators.

Each job takes ``(spark, data_dir, ...)`` with keyword parameters that have defaults and
returns a lazy DataFrame. Where a job's answer can be stated in SQL, the SQL sits beside it
as a module-level constant named ``<JOB>_SQL``; the tests run it with DuckDB over the same
tables and compare.
"""
