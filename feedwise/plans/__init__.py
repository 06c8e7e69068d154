"""Jobs over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

Constants ending in ``_SQL`` state the same results in DuckDB SQL over the
source tables registered as views under their names; the tests compare the
two.
"""
