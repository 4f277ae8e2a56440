"""Read-only reports on the billing tables, for use before and after campaigns.

Each report is called as ``report(spark, data_dir, ...)``. ``data_dir`` is either a directory of
Parquet tables or a warehouse, in which case the current version is read.
"""
