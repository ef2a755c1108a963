"""Ready-to-run queries over a snapshot folder. Each takes (spark, folder) and returns a DataFrame.

A query only binds a job or report to the snapshot's tables. Intermediate results are written to a
scratch folder on shared storage. Where the result can be expressed in SQL, a constant next to the
query holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
