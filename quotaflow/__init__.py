"""quotaflow: sales-operations analytics on Spark DataFrames.

The package turns CRM exports (accounts, contacts, activities, prospects, a
dialer call log, opportunities, the rep roster and the pay plan) into the
tables a sales-operations team works from: a cleaned account master with a
data-quality report, scored and capped call sheets, ranked leads with next
actions, monthly commission statements, and daily, weekly and monthly
performance reports, in batch or as streams.

Layout:

* ``functions``  column expressions (rounding, date parsing, scores, rates)
* ``sources``    readers, validators and writers of the exports
* ``operators``  reusable DataFrame transforms (dedup, top-k, dense rank, ...)
* ``plans``      the business jobs composed from the operators
* ``streaming``  Structured Streaming forms of the ingest and live reports
* ``jobs``       one runner per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
