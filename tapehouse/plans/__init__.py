"""Predefined jobs: functions that take `(spark, data_dir)` and run on an export of the tables.

Jobs that read only stored tables can also run on a warehouse directory. Jobs never modify their
input: those that load or publish data work on copies written to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module defines the same results in plain DuckDB SQL, as an
independent reference implementation for the tests.
"""
