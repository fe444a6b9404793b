"""Entry points that run each job and report on a snapshot: `query(spark, snapshot_dir) -> DataFrame`.

Reports read the snapshot directly. Jobs that write data run in a sandbox restored from the
snapshot, then read back and return their output. Each module has a `<module>_sql` counterpart with
equivalent DuckDB SQL, which the tests use as a reference.
"""
