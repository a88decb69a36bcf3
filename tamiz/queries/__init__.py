"""Predefined queries over a data folder, each a function of `(spark, folder)` that returns a DataFrame.

They apply the generic operators and jobs to the audited data estate described in `estate`. Queries
that write data also take an `output` folder and resume from any earlier output there; it defaults
to a new folder under the session's shared folder.

Where a query's result can be specified exactly, an equivalent plain DuckDB SQL query (`<NAME>_SQL`)
is defined next to it and used by the tests as a reference.
"""
