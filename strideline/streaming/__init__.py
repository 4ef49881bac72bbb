"""Structured Streaming versions of the incremental jobs.

All three jobs use ``foreachBatch`` sinks that write one folder per batch id.
A micro-batch replayed after a failure writes the same folder again with the
same rows, so together with the query checkpoint every input file or row is
applied exactly once.  Final tables are read back from the batch folders.
"""
