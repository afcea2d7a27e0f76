"""Ready-to-run jobs over a folder of stored tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.  Jobs that write tables
write them under the session's ``spark.checkpoint.dir``.
"""
