"""quarry: batch and streaming analytics jobs written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers and writers (Parquet tables, delimited text, JSON lines,
  archives, JDBC) and the shared work folder.
* ``functions`` -- column expressions: parsing, scaling, labels, dates, text cleaning, UDFs.
* ``operators`` -- reusable table operators: grouping, arg-max with ties, top-k,
  heavy hitters, repeatable sampling, dense row numbering, text features, model metrics.
* ``plans``     -- the end-to-end jobs over the weather, post, sentiment, wine and
  student tables.
* ``streaming`` -- Structured Streaming versions of the weather and post jobs.
"""

__version__ = "0.1.0"
