"""Readers for the declared input tables, and storage for results and intermediate state."""
