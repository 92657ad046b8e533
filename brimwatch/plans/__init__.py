"""Jobs that apply operators to stored tables.

Every job takes a Spark session and a directory of input tables, and returns a DataFrame. Jobs that
write tables also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A job module's companion `_sql` module computes the same results in DuckDB SQL, as an independent
reference implementation that the tests compare the jobs against.
"""
