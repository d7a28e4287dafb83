"""shoplens: clickstream and conversion analytics on Spark.

The package cleans shop events (view, cart, purchase) coming from a message
log or from dropped CSV files, quarantines bad records with a reason, loads
the rest idempotently into a daily-partitioned fact table, keeps mergeable
rollups, and answers funnel, revenue, session and customer questions over
them. It also profiles raw files, audits its own tables and repairs them.

Layout:

* ``functions``  column expressions shared by every job (parsing, ratios).
* ``sources``    readers, writers and envelope conversion.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, rollups,
                 KPIs, profiling, checks).
* ``plans``      multi-step jobs with side effects (streaming load, audit,
                 rebuild, compaction, retention).
* ``streaming``  windowed stream aggregates and progress reporting.
* ``run``        one function per named report, taking ``(spark, folder)``.
"""

__version__ = "0.1.0"
