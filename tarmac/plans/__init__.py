"""Whole jobs. Each takes ``(spark, tables_dir)``, reads the named tables from that folder
and returns a DataFrame; jobs that keep state write it under the session's checkpoint
folder (``spark.checkpoint.dir``)."""
