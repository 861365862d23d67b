"""Jobs: read the stored tables from a folder and run one report or operator.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as ``<name>.parquet``, and returns a lazy DataFrame.
"""
