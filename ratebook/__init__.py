"""ratebook: rate-change analytics for a personal-auto book, built on Spark DataFrames.

The library snapshots versioned policy, vehicle, coverage and driver history as of an
evaluation date, recodes the rows into the inputs a state rater expects, lays them out as
the Situations and Premium tables, and reconciles the factors of two rating systems.

Sub-packages:

* ``sources``   declared table schemas, loading and landing with quarantine
* ``functions`` column-level rating rules and conversions (``Column -> Column``)
* ``operators`` generic DataFrame operators: version matching, skew-safe numbering,
  pivots and template layouts
* ``plans``     the book's queries and scheduled jobs, each ``DataFrame -> DataFrame``
* ``streaming`` incremental landing of history files with Structured Streaming
* ``queries``   one ``(spark, path)`` entry point per named query
"""

DEFAULT_EVAL_DATE = "2023-05-31"
