"""Predefined queries over a folder of input tables, each a function of `(spark, data_dir)`.

Queries that run a job use a new scratch lake and return the output written there. To persist the
output, call the job directly with your own `Lake`. Each `*_sql` module defines the expected
results of the corresponding query module in DuckDB SQL.
"""
