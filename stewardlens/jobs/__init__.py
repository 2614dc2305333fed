"""Batch jobs that write their results under an output directory.

Jobs are idempotent: rerunning one after an interruption at any point produces the same state as a single clean run.
"""
