"""End-to-end jobs that read the input tables and return a result.

Each job is a function `(spark, data_dir)` in the `jobs` module of its subject area. Jobs that write
tables or models also take `work_dir`, the warehouse directory; rerunning with the same directory
resumes from the previous run. Where a job's result can be expressed in SQL, a DuckDB reference
query of the same name is stored in the same package, and the tests compare the two.
"""
