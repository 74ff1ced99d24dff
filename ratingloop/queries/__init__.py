"""Predefined queries over a snapshot, which is a directory with one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The snapshot is never modified. Queries that
run a job use a scratch store layered over the snapshot, so they act as a dry run of that job.
Each module has a matching ``<module>_sql.py`` that defines the expected results in DuckDB SQL.
"""
