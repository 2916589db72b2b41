"""tarmac: keep keyed airport lookup tables current from landed files and a keyed
message topic, and report on them, with Spark DataFrames and Structured Streaming.

Layout:

* ``tarmac.spec``       the declared record spec (wire names, typed columns, rules, widths)
* ``tarmac.functions``  column expressions: typing casts, JSON decoding, text widths, labels
* ``tarmac.sources``    readers: parquet tables, the message topic, landed CSV / ZIP files, JDBC
* ``tarmac.operators``  DataFrame -> DataFrame building blocks (decode, validate, upsert, reports)
* ``tarmac.plans``      whole jobs taking ``(spark, tables_dir)`` and returning a DataFrame
* ``tarmac.streaming``  micro-batch ingest with quarantine, audit counts, resume and gauges
"""

__version__ = "0.1.0"
