"""The jobs on Structured Streaming: checkpointed, restartable, exactly-once sinks.

Every function here takes one or more *streaming* DataFrames with the raw
table schemas (``spark.readStream`` over a folder of arriving files, or a
message topic mapped with ``sources.topic``), an output folder and a
checkpoint folder, and starts a query.  Results are written to Parquet
folders that are safe to replay:

* plain appends go through the file sink, whose metadata log makes each
  micro-batch visible exactly once;
* micro-batches handled in ``foreachBatch`` are written to a folder per
  batch id with overwrite, so replaying a batch after a failure rewrites the
  same files instead of adding rows (``core.BatchTable``).

Event time, watermarks and window boundaries follow the batch jobs in
``plans``; given the same input and no rows dropped for lateness, the final
contents of a stream's output equal the batch job's result.

A bounded input is closed by a row whose event time lies past every window
(``end of input``): the watermark then passes every open window and timer.
"""
