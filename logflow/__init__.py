"""logflow: keyed event logs and changelog tables as Spark DataFrame jobs.

A log is a table of records ``(key, value, timestamp, partition, offset)`` as a
log consumer sees them.  The package decodes and validates payloads, keeps the
latest value per key, joins streams with tables as of a time, counts records in
tumbling, hopping and sliding event-time windows with per-partition stream time,
and runs the same jobs incrementally on Structured Streaming.

Subpackages:

* ``sources``   -- reading logs (batch and stream) and writing logs and tables
* ``functions`` -- column helpers: text, time zones, strict JSON decoding
* ``operators`` -- reusable DataFrame operators (tables, scans, windows, joins)
* ``plans``     -- the named jobs over the order, store, greeting, word and
  abbreviation logs, each a function ``(spark, data_dir) -> DataFrame``
* ``streaming`` -- incremental versions of the jobs with checkpoints
"""

__version__ = "0.1.0"
