"""Operators: functions from DataFrames (and plain parameters) to a DataFrame.

``cells`` (current versions, gets, scans, records <-> cells), ``filters``, ``mutations``
(log validation, upserts, appends, increments, ordered conditional changes), ``index``,
``relational`` (joins, set operations, lookups), ``aggregates``, ``ordering`` (positions,
first rows, explicit partitions), ``text``, ``loads``, ``tables`` (family-partitioned
storage) and ``custom`` (caller-supplied Python functions).
"""
