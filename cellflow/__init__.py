"""cellflow: keyed, sparse and versioned wide-column data processing on Spark.

The library works on DataFrames.  A wide-column table is held as *cells*
(``row_key, family, qualifier, ts, value``), a batch of mutations as
*changes*, and a secondary index as ``(index_value, row_key)`` pairs.
Every operator is a function from DataFrames (and plain parameters) to a
DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
