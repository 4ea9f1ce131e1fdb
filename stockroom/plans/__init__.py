"""Jobs: each reads the shop's tables from a base folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` holds one ``<table>.parquet``
per table, plus optional parameters with the documented defaults.
"""
