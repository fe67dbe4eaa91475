"""Clickstream and commerce event analytics on Spark DataFrames and streams.

The package turns raw shop event tables (storefront behaviour, web server
lines, ad clicks, app marketing, logins, orders, payment receipts and a
message feed) into trending rankings, traffic totals, fraud caps, login
warnings, order timeouts and payment reconciliation.

Layout:

* ``sources``   - fixed-schema readers, text parsers, ingest merges and
  message-topic encoders.
* ``functions`` - column expressions: event time, UTC rendering, slot hash,
  filters and message text.
* ``operators`` - reusable DataFrame operators: windowed counts, top-N,
  ordered per-key sequences, interval joins and distinct counts.
* ``plans``     - one function per job, taking ``(spark, data_dir)`` and
  returning the result DataFrame.
* ``streaming`` - the same jobs on Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
