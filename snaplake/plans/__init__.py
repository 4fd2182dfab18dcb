"""Data lake jobs and reports, organized by domain.

Each domain's modules take DataFrames and directories, and its `queries` module runs them on the
standard tables in a data directory. Queries that write data accept an `output` directory, which
defaults to a new directory in the shared scratch space.

Queries that can be expressed in plain SQL have a `.sql` file of the same name alongside them.
These files use the DuckDB dialect, and the tests compare each query with its reference SQL.
"""
