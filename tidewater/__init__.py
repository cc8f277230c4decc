"""tidewater: stream and table analytics for sensor feeds, message logs and change feeds on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark SQL expressions,
so the same code plans through Catalyst for batch input and, where the operator allows it, for
Structured Streaming input. Subpackages:

- ``sources``    readers: text folders, topic logs, delimited lines, generators, change envelopes
- ``sinks``      writers: hourly text archives, topic records, JDBC, per-task writers, catalog tables
- ``functions``  column expressions and SQL functions (tokenizer, UTF-16 hash, strict numbers, JSON)
- ``operators``  transforms, running aggregates, windows, top-N, event time, joins, cells, CDC
- ``streaming``  stateful stream processors and restartable streaming jobs
- ``plans``      ready jobs that read the input tables and run the operators end to end
"""

__version__ = "0.1.0"
