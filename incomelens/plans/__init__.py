"""Named jobs. Each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the survey tables as ``<name>.parquet``.
Reference SQL beside a job (an ``*_SQL`` constant) states the same result in
plain SQL over those tables, registered as views under their table names; the
tests compare the two.
"""
