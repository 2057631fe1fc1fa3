"""End-to-end jobs over the student-records tables.

Every job is ``job(spark, data_dir) -> DataFrame`` over ``<data_dir>/<table>.parquet``;
where SQL can state the result, a DuckDB statement named ``<JOB>_SQL`` sits beside it.
Functions ending in ``_job`` also write their results (quarantines, published versions).
"""
