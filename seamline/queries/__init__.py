"""Predefined queries over a directory of datasets, each a function that takes ``(spark, data_dir)``.

No setup is required: any data a query stores goes to a new warehouse in the shared scratch directory. To
persist the results in your own warehouse, call the jobs in ``seamline.plans``.

Each module has a matching ``<module>_sql.py`` with reference implementations in DuckDB SQL, written for
clarity rather than scale. The tests compare the results of the two.
"""
