"""Jobs: read a folder of raw tables, run operators, store or return results.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` for
the five raw inputs; dated jobs also take ``as_of``.
"""
