"""millrace: batch and streaming data jobs on Apache Spark.

Text statistics, model scoring over feature vectors, validated and keyed table
loads, and jobs that move JSON, Avro and binary records between files, tables
and message topics. Every job is a plain DataFrame function built on Spark SQL
and Structured Streaming.
"""

__version__ = "0.1.0"
