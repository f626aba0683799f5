"""tallyframe: word counts, order validation and windowed order counts on Spark.

Operators are plain functions over DataFrames or Columns built from Spark's
built-in functions, so Catalyst plans, prunes and code-generates them:

* ``functions``  column expressions (tokenizing, trimming, typed parsing)
* ``operators``  DataFrame -> DataFrame steps (counts, checks, windows, ids)
* ``sources``    readers and writers (text, CSV, Parquet tables, JDBC, topics)
* ``streaming``  Structured Streaming jobs with checkpoints and watermarks
* ``plans``      end-to-end jobs and the named reports over a table folder
"""

__version__ = "0.1.0"
