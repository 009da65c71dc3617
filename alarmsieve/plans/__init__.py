"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries pin settings that are configurable in the jobs: a fixed as-of date for reproducibility, and
small training budgets. Queries that write accept an ``output`` directory, which defaults to a new
scratch directory. The ``*_sql`` modules provide equivalent DuckDB SQL for the tests.
"""
