"""Ready-to-run reports and jobs: functions that take `(spark, source)`, read their tables and return a DataFrame.

`source` is a folder of tables or a catalog schema. Settings are keyword arguments, with defaults defined
in `presets`. Every public function here is also exposed as a `python -m stewardlens` command.

Where a result can be expressed in SQL, a `<NAME>_SQL` constant next to the function holds a DuckDB reference
query that uses the default settings and reads the tables as views. The tests check that both results match.
"""
