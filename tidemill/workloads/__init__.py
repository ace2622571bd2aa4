"""The library's workloads, one package per data domain.

Every package has the same structure:

- transform modules, which map DataFrames to DataFrames and never read the system clock;
- ``jobs``, the entry points that read and write storage, exposed through the CLI;
- ``queries``, which run a job or transform on the raw tables in a folder and return the result;
- ``sql``, the equivalent DuckDB queries, which the tests use as a reference.
"""
