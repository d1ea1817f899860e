"""Last-paid-click marketing attribution on Apache Spark.

The library credits site visitors to their most recent paid advertising
click, attaches the sales lead that followed, joins daily advertising spend
and reports funnel conversion and unit economics.  Operators are
``DataFrame`` or ``Column`` transformations built from Spark's own operators,
so Catalyst prunes columns, pushes filters into the Parquet scan and plans
shuffles.  A few, such as ``recency_rank``, run small jobs while they are
built, to find visitors with very many rows.

Layout:

* ``sources``   - typed readers for the input tables and the CSV report sink.
* ``functions`` - column expressions: paid and purchase predicates, calendar
  labels and guarded ratios.
* ``operators`` - relational building blocks: paid clicks, recency ranking,
  click-to-lead matching, the two attribution rules, funnel and spend.
* ``plans``     - report and maintenance jobs composed from the operators,
  each callable as ``job(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the maintained tables.
"""

__version__ = "0.1.0"
