"""Named analyses and jobs over the labelled URL records.

Every public function here whose signature is ``(spark, base_dir)`` reads the
tables in ``base_dir`` and returns one result DataFrame. Where a DuckDB query
can state the same result, it sits beside the function as ``<NAME>_SQL`` and
the tests compare the two.
"""
