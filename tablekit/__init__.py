"""tablekit: constrained loads, row and schema changes, and relational queries as Spark jobs.

The library turns raw, unvalidated feeds into typed tables under declared rules (NOT NULL,
keys, CHECK, foreign keys, type limits), sets rule-breaking rows aside with reasons, and
answers filters, aggregates, sorts, set operations and text, number and calendar questions
over the tables. Everything is expressed with DataFrames and Column expressions, so Spark
plans, partitions and runs the work.

Layout:
    sources    reading feeds and publishing tables
    functions  Column -> Column helpers (text, numbers, dates)
    operators  reusable DataFrame transforms (rules, keys, checks, changes, ranking, sets)
    plans      the named jobs built from those pieces
    streaming  incremental loads with Structured Streaming
"""

__version__ = "0.1.0"
