"""Rated-catalogue, comment-text and digit-image analytics on PySpark.

Subpackages:

* ``sources``   - table scans, the in-table CSV parser, CSV folders, digit examples
* ``functions`` - column expressions: number parsing, white space, exact rounding
* ``operators`` - DataFrame-to-DataFrame building blocks (clean, explode, rank, count)
* ``plans``     - the named queries, each a function of ``(spark, tables_dir)``
* ``streaming`` - restartable Structured Streaming jobs and batch merges
* ``training``  - the digit classifier, its data-parallel training and scoring
"""

__version__ = "0.1.0"
