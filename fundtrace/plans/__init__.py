"""Complete jobs.  Each takes a Spark session and the folder holding the
input tables (``transfers``, ``accounts``, ``pattern_lines`` as Parquet) and
returns its result as a DataFrame.  Modules also hold the DuckDB SQL that
states what a job returns, used by the tests as an independent check."""
