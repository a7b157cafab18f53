"""Predefined queries. Each takes a SparkSession and the folder of input tables, and returns a DataFrame.

Queries use the parameters in `presets`, which `presets.running_with` can override. Queries that wrap a job
run it, write its output to the shared folder and return the stored result. The `sql` folder computes the same
results month by month in plain DuckDB SQL, and the tests compare the two implementations.
"""
