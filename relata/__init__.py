"""relata: relational analytics and data-integrity jobs on Spark DataFrames.

The package is organised by role:

* ``sources``   -- declared table schemas, readers and writers (parquet, JDBC).
* ``functions`` -- column expressions: date parsing, the payroll raise rule, text keys.
* ``operators`` -- reusable DataFrame-to-DataFrame operators (joins with SQL NULL
  rules, quantified comparisons, constraint checks, referential actions, change
  processing, graph analyses, ordered folds).
* ``plans``     -- the named queries and batch jobs over the HR, bank, film and
  social tables, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs that keep tables current from feeds.
"""

__version__ = "0.1.0"
