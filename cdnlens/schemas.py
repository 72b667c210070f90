"""Schemas shared by the log jobs and the table utilities."""

from pyspark.sql import types as T

# The typed access-log record, in stored column order.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("hit", T.StringType()),
        T.StructField("responseTime", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("referer", T.StringType()),
        T.StructField("ua", T.StringType()),
    ]
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG_SCHEMA.fields]

# The day of records whose time could not be read.
NO_TIME_DAY = "19700101"

# Shipped text lines: where each line came from and its text.
SHIPPED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The two fields the people examples use; other JSON keys are ignored.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.DoubleType()),
    ]
)

# Rejected input lines with the first reason that applies.
REJECT_COLUMNS = ["file", "line_no", "value", "reason"]
