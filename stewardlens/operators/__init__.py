"""Analyses implemented as DataFrame transformations.

Operators never read files or the system clock. Most are lazy; those that traverse the lineage graph or reuse a
large intermediate result trigger Spark jobs when called and document this. String comparisons are always exact.
"""
