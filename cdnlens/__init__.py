"""cdnlens: CDN edge access-log analytics on Spark.

Raw edge log lines become a typed, day-partitioned access table; reports rank
URLs, clients and referers by requests and bytes; small table utilities read
JSON, CSV, text and Parquet. Every function takes and returns Spark
DataFrames (or reads and writes paths) so that the work runs on the cluster.
"""

__version__ = "0.1.0"
