"""pollwise: vote counting on Spark, in batch or as a live stream.

The package turns landed profile pages into voter and candidate tables,
decodes raw vote records, joins them to the candidate roster, keeps
restartable running totals and publishes them as changelogs, and derives
result tables (scoreboard, leader, gender splits, turnout) from either the
raw votes or the published changelogs.

Layout:

* ``functions``  column expressions (JSON decoding, time parsing, hashing).
* ``sources``    readers and writers for tables, CSV files, topics.
* ``operators``  DataFrame-to-DataFrame building blocks, shared by batch and
                 streaming.
* ``streaming``  Structured Streaming jobs: ingestion, running tallies,
                 changelog publishing, live result tables.
* ``plans``      one function per named job, taking ``(spark, tables_dir)``.
"""

__all__ = ["session"]
