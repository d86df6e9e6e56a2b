"""Runnable jobs and queries: each binds operators to a folder of tables.

Every query function takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per
table, plus keyword parameters whose defaults describe the bundled example scenario. Jobs that
change tables work on a fresh folder under the session's ``spark.checkpoint.dir`` and return
what they wrote, read back. Module-level ``*_SQL`` constants state the same results in plain
SQL over the tables registered as views; the test suite compares the two.
"""
