"""Structured Streaming jobs that keep warehouse tables up to date.

Data from loggers and offices can arrive weeks late and must not be dropped, so no job uses a watermark.
Each job keeps its state in one of two places:

* Spark's state store, if key cardinality stays low: one key per date or per machine.
* Otherwise, the job's output table. Micro-batches append without rewriting existing rows, however late the
  data is. Rows with the same key are merged on read and during compaction.

Every job can be stopped at any point, because replaying a micro-batch is idempotent.
"""
