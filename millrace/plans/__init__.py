"""Predefined plans that run the jobs on a data directory (see `sources.tables`).

Every plan is a function that takes a SparkSession and that directory. Plans that write create a new store in the shared
directory, or new tables in the configured database, and return the data read back from there. The `*_sql` module next
to each group of plans defines their expected results in DuckDB SQL, for the tests to compare against.
"""
