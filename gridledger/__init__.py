"""Spark-native tracking of revised daily grid-demand series.

The package turns landed API response pages into dated snapshots, detects the
values that change between snapshots, keeps per-timezone and per-operator daily
series current, cleans those series and computes the reports a demand dashboard
shows.  Every step is a DataFrame transformation that Spark plans and runs.

Layout:

* ``functions``  column expressions (strict dates, lenient numbers, calendar buckets)
* ``sources``    table readers and writers (payloads, snapshot and series stores, CSV files)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch jobs and the named queries built from them
* ``streaming``  restartable Structured Streaming jobs
"""

__version__ = "0.1.0"
