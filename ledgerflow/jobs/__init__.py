"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  They read the stored tables,
apply the library's plans with the standard parameters (reporting day
2024-12-31, a five-year calendar, the standard thresholds) and return the
result as a lazy DataFrame.  Jobs that write (loads, sinks, streams) write
under the cluster's shared folder (``spark.checkpoint.dir``).
"""
