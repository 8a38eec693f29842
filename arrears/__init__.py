"""Collections-outreach analytics on Spark.

Snapshots operational tables into a bronze layer, models silver dimensions
and facts, publishes per-viewer gold marts, and ingests call-report workbooks
file by file. See the README for the jobs and how to run them.
"""
