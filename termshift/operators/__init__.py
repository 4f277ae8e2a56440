"""DataFrame transformations used by the jobs and reports. None of them publishes output.

Operators that take ``tables`` also accept a plain dict mapping table names to DataFrames.
"""
