"""Every job exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` follows the layout described in ``sources.tables`` and is read-only. Jobs that write output
use scratch space; the functions in ``plans`` and ``streaming`` accept persistent output locations.

A ``<NAME>_SQL`` constant next to a function is its reference query in plain DuckDB SQL, over views
named after the tables. It is written for clarity rather than speed, and tests check that the results match.
"""
