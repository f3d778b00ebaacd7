"""Storage layer: plain Parquet or text on any Hadoop-compatible file system.

Data is always written to a new, uniquely named directory and published by one small commit. Nothing that a reader may
be using is overwritten or deleted, and a failed job leaves only unreferenced directories.
"""
