"""Data catalog governance analytics on Apache Spark.

Given catalog snapshots and activity logs as ordinary tables, the library reports on ownership,
permissions, access history, lineage and cost.
"""
