"""The warehouse jobs and reports, composed from the operators.

Each module holds DataFrame-to-DataFrame builders, ``run_*`` functions that read a root of
extracts and build one result, and reference SQL for DuckDB that states the same result.
"""
